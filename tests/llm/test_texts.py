import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import boosting, byte_model, html_text, mixing, packing, quality_model, quality_rules


def words_of(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(n)]


def test_repetition_measures_match_a_plain_count(spark):
    part = words_of(1, 12)
    texts = [None, "", "a b", " ".join(words_of(2, 60)), " ".join(part + words_of(3, 40) + part), "x y\nx y\n\n\nx y \nété # $", " ".join(["na"] * 50), " ".join(words_of(4, 30_000))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in quality_rules.with_quality(docs).collect():
        text, q = texts[row.doc_id] or "", row.quality
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert (q.n_symbols, q.n_dup_lines, row.n_words) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), "own")
        assert q.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words)) and not (q.kept and q.base_failed)
        assert q.kept == (row.doc_id in (3, 7) or (row.doc_id == 4 and q.repeated_share <= 0.1))


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder with byte_bpe_50k.json")
    return packing.default_tokenizer()


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    texts = [None, "", "one", " two  spaces \n and\tmore ", "<|endoftext|> it's 12 é 漢字", "one <|endoftext|><|endoftext|>two <|endoftext", "tail ", " ".join(words_of(5, 3000))] + [" ".join(words_of(i, i * 7)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, tokenizer, with_ids=True).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in pieces for x in r.ids]
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in filled.values())


def test_mix_meets_its_targets(spark):
    draw = random.Random(8)
    rows = [(i, source, " ".join(["w"] * draw.randrange(0, 200))) for i, source in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 300 + [None] * 20)]
    found = mixing.with_copies(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in found:
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        targets[r.source] = r.mix.target
        assert 0 <= r.mix.copies <= 3 and r.mix.size == len(r.text.split())
    # Weights 5, 2, 1, 5; only the source without a name is too small for its share.
    assert targets[None] == 3 * sizes[None]
    rest = sum(sizes.values()) - 3 * sizes[None]
    for source, weight in (("a", 5), ("b", 2), ("c", 1)):
        assert math.isclose(targets[source], min(rest * weight / 8, 3 * sizes[source]))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 100)


def test_boosted_trees_learn_and_translate_to_sql(spark):
    random_ = np.random.default_rng(4)
    rows = random_.normal(size=(2000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(int)
    trees = boosting.fit(rows[:1500], labels[:1500], trees=30)
    scores = trees.scores(rows[1500:])
    assert ((scores >= 0.5) == labels[1500:]).mean() > 0.9
    table = spark.createDataFrame(rows[1500:1550].tolist(), "a double, b double, c double")
    assert np.allclose([r[0] for r in table.select(trees.column([F.col("a"), F.col("b"), F.col("c")])).collect()], scores[:50])
    assert boosting.fit(np.zeros((0, 3)), np.zeros(0)).scores(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_model_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_model.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_word_model_and_end_tokens(spark):
    rows = [(1, "The cat the CAT"), (2, None), (3, "dog"), (3, "dog"), (4, "the new")]
    found = byte_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 4").collect()
    counts = Counter({"the": 2, "cat": 2, "dog": 2, "": 4})
    for r, text in ((r, dict(rows)[r.doc_id]) for r in found):
        tokens = [*(text or "").lower().split(), ""]
        want = sum(math.log10((counts[t] + 0.1) / (10 + 0.1 * 5)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), 10)
        assert math.isclose(r.base_score, want) and r.score < 0
    assert len(found) == 5


def _weighted_plainly(choices: Counter, path: tuple, byte: int) -> float:
    """Probability of a byte after the contexts in ``path``, by recursion over the tree of each binary choice."""

    def tree(node: tuple, seen: list) -> tuple[float, float]:
        ones, zeros = (sum(n for _, bit, n in seen if bit == wanted) for wanted in (1, 0))
        own, chance = math.gamma(zeros + 0.5) * math.gamma(ones + 0.5) / math.gamma(zeros + ones + 1) / math.pi, (ones + 0.5) / (zeros + ones + 1)
        if len(node) == len(path):
            return own, chance
        depth = len(node) + 1
        children = {p[:depth]: [s for s in seen if s[0][:depth] == p[:depth]] for p, _, _ in seen}
        below = math.prod(tree(child, rows)[0] for child, rows in children.items())
        weight = own / (own + below)
        following = tree(path[:depth], children.get(path[:depth], []))[1] if node == path[: len(node)] else 0
        return (own + below) / 2, weight * chance + (1 - weight) * following

    total = 1.0
    for level in range(8):
        seen = [(p, b >> 7 - level & 1, n) for (p, b), n in choices.items() if b >> 8 - level == byte >> 8 - level]
        one = tree((), seen)[1]
        total *= one if byte >> 7 - level & 1 else 1 - one
    return total


def test_byte_model_equals_plain_recursion_and_prefers_what_it_has_seen():
    words, counts = [b"the", b"then", b"bathe", b""], np.array([5, 2, 1, 3])
    cells, _, starts = byte_model.choices_in(words)
    table = byte_model.weighted_model(*_counted(cells, np.repeat(counts, np.diff(np.append(starts, len(cells))))))
    assert np.allclose((10.0 ** table.reshape(-1, 256)[::97]).sum(1), 1, atol=1e-3)

    def steps(word: bytes) -> list:
        classes = byte_model.CLASS[np.frombuffer(b"   " + word, np.uint8)].tolist()
        return [(tuple(classes[i : i + 3][::-1]), (word + b" ")[i]) for i in range(len(word) + 1)]

    choices = Counter()
    for word, n in zip(words, counts.tolist(), strict=True):
        for step in steps(word):
            choices[step] += n
    begun = lambda start: sum(n for word, n in zip(words, counts.tolist(), strict=True) if (word + b" ").startswith(start))
    plainly = lambda word: sum(math.log10((begun((word + b" ")[: i + 1]) + _weighted_plainly(choices, *step)) / (begun(word[:i]) + 1)) for i, step in enumerate(steps(word)))
    asked = [*words, b"bath", b"xthe", b"teh", b"xyzq"]
    score = dict(zip(asked, byte_model.word_logs(asked, np.append(counts, [0] * 4), table, (np.zeros(0, np.uint64), np.zeros(0, np.int64))), strict=True))
    for word in (b"the", b"then", b"bath", b"xthe", b""):
        assert math.isclose(score[word], plainly(word), rel_tol=1e-4)
    assert score[b"the"] > score[b"teh"] and score[b"then"] > score[b"xyzq"]


def test_every_beginning_of_a_word_counts_however_many_there_are(spark, monkeypatch):
    # Words made up for this test: 20,000 with over 60,000 beginnings, some not ASCII.
    random_ = np.random.default_rng(5)
    words = sorted({"".join(word) for word in random_.choice(list("abcdefghijklmnopqrstuvwxyzéß"), (20_000, 7))})
    docs = spark.createDataFrame([(i, " ".join(words[i::500])) for i in range(500)] + [(500, words[7][:-1] + " zzzz")], "doc_id long, text string")
    monkeypatch.setattr(byte_model, "RANGE", 20_000)
    found = {r.doc_id: r.score for r in byte_model.score_texts(docs, "doc_id < 500").collect()}

    coded = [word.encode() for word in words] + [b""]
    counts = np.array([1] * len(words) + [500])
    cells, _, starts = byte_model.choices_in(coded)
    table = byte_model.weighted_model(*_counted(cells, np.repeat(counts, np.diff(np.append(starts, len(cells))))))
    begun = Counter()
    for word, n in zip(coded, counts.tolist(), strict=True):
        for i in range(len(word) + 2):
            begun[(word + b" ")[:i]] += n
    assert len(begun) > 60_000

    def plainly(word: bytes) -> float:
        chances = 10.0 ** table[byte_model.choices_in([word])[0]].astype(float)
        return sum(math.log10((begun[(word + b" ")[: i + 1]] + chance) / (begun[word[:i]] + 1)) for i, chance in enumerate(chances))

    for doc in (0, 7, 499):
        assert math.isclose(found[doc], sum(plainly(word.encode()) for word in [*words[doc::500], ""]), rel_tol=1e-6)
    assert math.isclose(found[500], sum(map(plainly, (words[7][:-1].encode(), b"zzzz", b""))), rel_tol=1e-6)


def _counted(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(cells, return_inverse=True)
    return found, np.bincount(at, counts)


def test_surroundings_decide_before_density():
    random_ = np.random.default_rng(6)
    rows = np.column_stack([random_.integers(1, 200, 500), random_.random(500), random_.integers(0, 200, 500), random_.random(500), random_.integers(0, 200, 500), random_.random(500)])
    score = lambda place: html_text.block_tree().scores(np.column_stack([rows, np.full(500, place)]))
    assert (score(html_text.MAIN) > 0.5).all() and (score(html_text.ASIDE) < 0.5).all() and (score(html_text.NEVER) < 0.5).all()


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies to improve this site</div>
<div class="page-with-sidebar"><main><h1>Title &amp; more</h1><!-- no --><p>First with <a href="x">a   link</a>.<p>Second<br>line.<aside>Also read</aside>
<form><label>Mail</label><input></form><div class='ad'>Buy</div></main><section id="comments"><article><p>I liked this article a lot</article></section></div>
<footer>&copy; someone</footer>"""


def test_text_in_a_form_or_a_wrapper_named_after_its_sidebar():
    text = "plain words in a row " * 12
    side = "<div class='sidebar'><p>" + "more to read elsewhere " * 6 + "</p></div><nav><a href='/'>Home</a></nav>"
    pages = [
        f"<body><form id='aspnetForm' action='/'>{side}<article><p>{text}</p><form>Your mail address</form></article></form>",
        f"<body><form action='/'>{side}<div><p>{text}</p></div></form>",
        f"<body><div class='layout-sidebar'>{side}<div><p>{text}</p></div></div><div id='comments'><p>{text * 5}</p></div>",
        f"<body><form><div class='layout-sidebar'>{side}<div class='content'><p>{text}</p></div></div></form>",
        f"<body>{side}<div><p>{text}</p></div><form><p>{text[:100]}</p></form>",
    ]
    assert html_text.main_texts(pages, html_text.block_tree()) == [text.strip()] * len(pages)


def test_longer_names_and_formulas_stay_in_the_article():
    text = "plain words in a row " * 12
    pages = [
        f"<article class='post comments-open'><p>{text}</p></article>",
        f"<article><h2 id='related-work'>Related work</h2><h2 id='comments'>Comments</h2><p>{text}</p></article>",
        f"<article><section id='search-algorithms'><p>{text}</p></section><div class='related-posts'>More</div><div id='post-comments'>Nice</div></article>",
        f"<article><p>{text} where <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1</annotation></semantics></math> holds</p></article>",
    ]
    plain = text.strip()
    assert html_text.main_texts(pages, html_text.block_tree()) == [plain, f"Related work\nComments\n{plain}", plain, f"{plain} where x=1 holds"]


def test_words_and_links_decide_where_nothing_is_named():
    text = "plain words in a row " * 12
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(9))
    page = f"<div><ul>{links}</ul><div><h1>A title</h1><p>{text}</p><p>{text}</p></div><ul>{links}</ul></div>"
    assert html_text.main_texts([page], html_text.block_tree()) == [f"A title\n{text.strip()}\n{text.strip()}"]


def test_main_text_of_pages(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<p>" + "plain words in a row " * 8, "old"), (5, "a < b <i>c", "old")]
    found = {r.page_id: r.text for r in html_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found[1] == "Title & more\nFirst with a link.\nSecond line."
    assert found[2] == found[3] == "" and found[4] == ("plain words in a row " * 8).strip()
