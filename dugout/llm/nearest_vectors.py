"""The k highest inner products of each query vector, exactly, by pivot tables.

A pivot table holds the angle between every vector and each of a few far apart
pivots.  Two vectors are at least as far apart as their angles to any pivot
differ, so the largest such difference bounds their inner product from above.
The bound works twice.  Vectors lie in cells around their nearest pivot, and a
query goes only to cells that may hold a score as high as the k-th among some
probes.  There, candidates are scored in order of their own bounds until the
next one is below the k-th score found.

Cells are cut into blocks and queries into groups of bounded size, and a task
compares one group with one block, so neither a crowded cell nor many queries
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.sources.tables import read_table

#: Components are scored as whole multiples of 1 / SCALE, rounded down.
SCALE = 1024
#: Vectors that the pivots and the first k-th score are taken from, and the number of pivots.
PROBES, PIVOTS = 2048, 24
#: Vectors in a block and queries in a group, about.
BLOCK = 8192
FOUND = "query_id long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows with an id and a vector of finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", odd))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class PivotTable:
    """Far apart pivots, taken from the probes, and the bounds they give."""

    def __init__(self, probes: np.ndarray, probe_ids: np.ndarray, count: int):
        self.probes, self.probe_ids = probes, probe_ids
        units = self.units(probes)[0]
        chosen, nearest = [0], units @ units[0]
        while len(chosen) < min(count, len(units)):
            chosen.append(int(np.argmin(nearest)))
            nearest = np.maximum(nearest, units @ units[chosen[-1]])
        self.pivots = units[chosen]

    @staticmethod
    def units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norms, 1)[:, None], norms

    def angles(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Angles to the pivots, one row for each pivot, and the lengths of the vectors."""
        units, norms = self.units(vectors)
        return np.arccos(np.clip(self.pivots @ units.T, -1, 1)), norms

    @staticmethod
    def bound(gap: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """The highest inner product at an angle of ``gap`` or more, with room for rounding."""
        return norms * (np.cos(gap) + 1e-6) + 1

    def sure_score(self, query: np.ndarray, own: int, k: int) -> float:
        """A score that at least k candidates reach."""
        scores = (self.probes @ query)[self.probe_ids != own]
        return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def best(table: PivotTable, queries: pa.Table, candidates: pa.Table, width: int, k: int) -> pa.Table:
    """The k best candidates of each query, equal scores by smaller id."""
    vectors, ids = matrix(candidates["embedding"], width), candidates["vec_id"].to_numpy()
    angles, norms = table.angles(vectors)
    asked, asked_ids = matrix(queries["embedding"], width), queries["vec_id"].to_numpy()
    asked_angles, asked_norms = table.angles(asked)
    found = []
    for i, own in enumerate(asked_ids):
        gap = np.zeros(len(ids))
        for pivot, angle in zip(angles, asked_angles[:, i]):
            np.maximum(gap, np.abs(pivot - angle), out=gap)
        bounds = table.bound(gap, norms * asked_norms[i])
        open_ = np.flatnonzero((bounds >= queries["least"][i].as_py()) & (ids != own))
        open_ = open_[np.argsort(-bounds[open_])]
        scores, places, start, size = np.empty(0), np.empty(0, np.int64), 0, 64
        while start < len(open_) and (len(scores) < k or bounds[open_[start]] >= scores[-1]):
            part = open_[start : start + size]
            scores, places = np.append(scores, vectors[part] @ asked[i]), np.append(places, part)
            order = np.lexsort((ids[places], -scores))[:k]
            scores, places = scores[order], places[order]
            start, size = start + size, 2 * size
        found.append((np.full(len(places), own), ids[places], scores.astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other vectors of each row that ``is_query`` marks.

    The score is the inner product of the vectors' components as whole
    multiples of 1/1024, exact up to 2**53.  Equal scores go to the smaller
    vec_id.  Rows without an id, and vectors that are null or hold null or
    non-finite components, take no part.  Of vectors of unequal length the
    shared components count.  A repeated vec_id is asked once, with its
    smallest vector; as candidates, repeated rows count each.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    total, n_asked, width = rows.agg(F.count(F.lit(1)), F.count_if(is_query), F.max(F.size("embedding"))).first()
    if not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    probes = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES).toArrow()
    table = PivotTable(matrix(probes["embedding"], width), probes["vec_id"].to_numpy(), PIVOTS)
    n_cells = len(table.pivots)

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((n_cells, n_cells), np.inf), np.full((n_cells, n_cells), -np.inf)
        norm, n = np.zeros(n_cells), np.zeros(n_cells, np.int64)
        for batch in batches:
            angles, norms = table.angles(matrix(batch.column("embedding"), width))
            cell = angles.argmin(axis=0)
            np.minimum.at(low, cell, angles.T)
            np.maximum.at(high, cell, angles.T)
            np.maximum.at(norm, cell, norms)
            n += np.bincount(cell, minlength=n_cells)
        names = ["cell", "pivot", "low", "high", "norm", "n"]
        square = np.indices((n_cells, n_cells), np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*square, low.ravel(), high.ravel(), norm.repeat(n_cells), n.repeat(n_cells))], names=names)

    # One row for each pair of pivots, however large the table.
    outlines = (
        rows.select("embedding").mapInArrow(outline, "cell int, pivot int, low double, high double, norm double, n long")
        .groupBy("cell", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("norm").alias("norm"), F.sum("n").alias("n"))
        .orderBy("cell", "pivot").toPandas()
    )
    low, high = (outlines[c].to_numpy().reshape(n_cells, n_cells) for c in ("low", "high"))
    norm, n = (outlines[c].to_numpy()[::n_cells] for c in ("norm", "n"))
    blocks = -(-n // block)
    first_block = np.cumsum(blocks) - blocks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = table.angles(matrix(batch.column("embedding"), width))[0].argmin(axis=0)
            drawn = batch.column("drawn").to_numpy().view(np.uint64) % blocks[cell].astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(first_block[cell] + drawn.astype(np.int64))], names=["vec_id", "embedding", "block"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = matrix(batch.column("embedding"), width)
            angles, norms = table.angles(asked)
            least = np.array([table.sure_score(q, own, k) for q, own in zip(asked, batch.column("vec_id").to_numpy())])
            gap = np.zeros((len(asked), n_cells))
            for pivot, angle in enumerate(angles):
                outside = np.maximum(low[:, pivot] - angle[:, None], angle[:, None] - high[:, pivot])
                np.maximum(gap, outside, out=gap)
            near = (table.bound(gap, norms[:, None] * norm) >= least[:, None]) & (n > 0)
            wanted = [np.flatnonzero(np.repeat(row, blocks)) for row in near]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(least), pa.array(wanted, pa.list_(pa.int64()))], names=["vec_id", "embedding", "least", "blocks"])

    vector = rows.schema["embedding"].dataType.simpleString()
    groups = -(-n_asked // block)
    placed = rows.withColumn("drawn", F.xxhash64("vec_id")).mapInArrow(place, f"vec_id long, embedding {vector}, block long")
    placed = placed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    routed = asked.mapInArrow(route, f"vec_id long, embedding {vector}, least double, blocks array<long>")
    routed = routed.select("vec_id", "embedding", "least", F.explode("blocks").alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"))
    compare = lambda queries, candidates: best(table, queries, candidates, width, k)
    found = routed.groupBy("block", "group").cogroup(placed.groupBy("block", "group")).applyInArrow(compare, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products with all embeddings, for every hundredth id."""
    return top_inner_products(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
