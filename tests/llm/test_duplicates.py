import random
from itertools import combinations

import numpy as np
import pytest

from dugout.llm import near_duplicates as texts
from dugout.llm import similar_embeddings as vectors


def components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def edited(words, share, seed):
    draw = random.Random(seed)
    return " ".join(f"new{draw.random()}" if draw.random() < share else w for w in words)


def test_text_groups_match_all_pairs(spark):
    draw = random.Random(3)
    bases = [[f"w{draw.randrange(3000)}" for _ in range(draw.choice([40, 150]))] for _ in range(5)]
    rows = [(n, edited(base, share, n), "x") for n, (base, share) in enumerate((b, s) for b in bases for s in [0, 0, 0.01, 0.01, 0.02, 0.03, 0.05, 0.1])]
    rows += [(100, None, "x"), (101, "", "x"), (102, "Two words", "x"), (103, "two WORDS", "x"), (104, "two", "x"), (105, " \t", "x")]
    sets = {i: shingles(t, 3) for i, t, _ in rows}
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert len(linked) > 10
    group = components(sets, linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in texts.near_duplicates(docs, 3, 85).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_one_row_of_each_text_group_stays(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(5, base), (5, base), (7, base + " more"), (7, "something else that is not like it at all"), (None, base), (9, None), (9, None)]
    kept = texts.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, (r.text or "")[:9]) for r in kept.collect()) == [(5, "w0 w1 w2 "), (7, "something"), (9, "")]


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert texts.near_duplicates(empty).count() == 0


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # so that crowded filters are cut into blocks
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(6, 32))
    data = [centres[i % 6] + random_.normal(size=32) * 0.1 * (i % 3) for i in range(180)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(data)] + [(i + 500, [float(x) for x in data[0]], 0) for i in range(40)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [1.0, None], 0), (903, [float("nan")] * 32, 1), (904, rows[0][1], None), (905, [], 1)]
    linked = [(a, b) for a, b in combinations(usable, 2) if usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98]
    links = {i: sum(i in pair for pair in linked) for i in usable}
    group = components(usable, linked)
    found = vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    want = {i: (links[i], group[i], group[i] == i) for i in usable} | {i: (0, i, True) for i, *_ in odd}
    assert len(found) == len(want)
    assert got == want


@pytest.mark.parametrize("words", [4, 16])
def test_filters_hold_close_neighbours(words):
    random_ = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(random_.normal(size=(3000, 64)))
    side = random_.normal(size=a.shape)
    b = 0.98 * a + np.sqrt(1 - 0.98**2) * unit(side - (side * a).sum(1, keepdims=True) * a)
    code = vectors.Directions(64, words)
    home = code.decode(a, vectors.MARGIN)[2]
    rows, found, _ = code.decode(b, vectors.MARGIN)
    assert len(set(rows[found == home[rows]])) >= 2999


def test_texts_that_spread_around_one_base_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(texts, "BLOCK_SHINGLES", 20_000)
    base = [f"w{i}" for i in range(80)]
    rows = [(n, edited(base, 0.002 * (n % 40), n)) for n in range(160)]
    sets = {i: shingles(t, 3) for i, t in rows}
    group = components(sets, [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])
    found = texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert len(set(group.values())) > 20
    assert {r.doc_id: r.component_id for r in found} == group
