import random
import re
from collections import Counter

import numpy as np
import pytest

from dugout.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(rows, least, most):
    """Every phrase counted as such."""
    words, counts = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts.update((lang or "und", tuple(found[i : i + n])) for n in range(1, 6) for i in range(len(found) - n + 1))
    common = {key: a for key, a in counts.items() if a >= least}
    inside = {(lang, p[i : i + n], a) for (lang, p), a in common.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)}
    rows = []
    for (lang, phrase), a in common.items():
        if len(phrase) > 1 and (lang, phrase, a) not in inside:
            cuts = [(common[lang, phrase[:k]], common[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (l, r) = min((1000 * a * words[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            rows.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("rank_bits", [3, 18])
def test_matches_counting_every_phrase(spark, rank_bits):
    draw = random.Random(1)
    vocabulary = ["New", "york", "CITY", "hall", "é", "Straße", "the", "a\x0bb", "\x1cx", "of", "and", "x.y", "sea"]
    sentence = lambda: draw.choice(["new York city hall", "the sea", "of the sea and the city"]) if draw.random() < 0.4 else " ".join(draw.choices(vocabulary, k=5))
    rows = [(draw.choice([" ", "\t", ", ", "! ", "\n", "  "]).join(sentence() for _ in range(8)), draw.choice(["en", "de", None, "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", "en"), ("only", "fr"), (rows[0][0], "en"), (rows[0][0], "en")]
    found = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least=8, most=60, rank_bits=rank_bits)
    expected = plainly(rows, 8, 60)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_tiles_and_coordinates_count_alike():
    draw = np.random.default_rng(2)
    left, right = (np.minimum(draw.zipf(1.5, 5000), 255).astype(np.int64) for _ in range(2))
    left[::50] += 1 << 40
    counted = collocations.count_pairs(left, right, rank_bits=8, tile_bits=4)
    assert {(l, r): n for l, r, n in zip(*counted)} == Counter(zip(left, right))


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
    assert collocations.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).isEmpty()


def test_runs_are_stored_in_short_rows_that_end_in_a_break():
    numbers = np.arange(6000) % 97
    numbers[np.arange(6000) % 700 == 699] = -1
    for run in (np.append(numbers, -1), np.array([-1]), np.append(np.arange(2000), -1)):
        rows = [row.values.to_numpy() for row in collocations.rows_of(run)]
        assert np.array_equal(np.concatenate(rows), run) and all(row[-1] == -1 for row in rows)
        assert all((row[collocations.ROW : -1] >= 0).all() for row in rows)
