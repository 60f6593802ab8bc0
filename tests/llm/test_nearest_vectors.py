import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, block int"


def all_pairs(rows, is_query, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in filter(is_query, usable):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [40, 8192])
def test_matches_all_pairs(spark, block):
    draw = random.Random(5)
    eighth = lambda x: round(8 * x) / 8
    centres = [[eighth(draw.gauss(0, 1)) for _ in range(6)] for _ in range(5)]
    rows = [(i, [eighth(x + draw.gauss(0, 0.2)) for x in centres[i % 5]], 0) for i in range(300)]
    rows += [(i, centres[0], 0) for i in range(300, 420)]  # more equal vectors than places
    rows += [(500, None, 0), (510, [1.0, None], 0), (520, [float("nan")] * 6, 0), (530, [float("inf")] * 6, 0), (540, [0.0] * 6, 0), (550, [], 0), (560, [2.0, -1.0], 0)]
    found = nearest_vectors.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block=block)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, lambda i: i % 10 == 0, 10)


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0], 0), (1, [0.5, 0.5], 0), (None, [1.0, 1.0], 0)]
    search = lambda some: nearest_vectors.top_inner_products(spark.createDataFrame(some, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in search(rows)] == [(0, 1, 1, 512 * 1024 + 512 * 2048)]
    assert search(rows[:1]) == search(rows[1:]) == search([]) == []


def test_bounds_hold():
    draw = np.random.default_rng(6)
    vectors = np.floor(draw.normal(0, 300, (400, 8)))
    table = nearest_vectors.PivotTable(vectors[:50], np.arange(50), 10)
    angles, norms = table.angles(vectors)
    bounds = table.bound(np.abs(angles[:, :, None] - angles[:, None, :]).max(axis=0), norms[:, None] * norms)
    assert (bounds >= vectors @ vectors.T).all()
