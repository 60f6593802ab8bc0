"""Find near-duplicate embeddings with spherical-cap filters.

A filter is a direction; it holds the vectors that lean towards it.  The
directions are products: a vector's halves (after a random rotation) are each
scored against a small random code, and every pair of codewords is one
direction, scored by the sum.  Each vector is listed under all directions
whose score comes within a margin of its best one, and lives under the best.
A close neighbour of a vector is then listed where the vector lives, so all
links of a vector are counted there, once, and checked exactly.

Equal vectors are compared once.  A crowded filter is cut into blocks that are
compared block by block in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.graph import connected_components
from dugout.session import shared_dir
from dugout.sources.tables import read_table

#: How far below its best direction's score a vector is still listed.  Of 20,000 random neighbours at a cosine
#: of exactly 0.98, one at most fell outside; closer ones lie further inside.
MARGIN = 0.125
#: Vectors of one filter that are compared in one go, and as many with each further block.
BLOCK = 2048
#: Vectors for each direction, on average, up to MOST_WORDS ** 2 directions.
PER_DIRECTION, MOST_WORDS = 200, 1024


class Directions:
    """Product code of ``words`` x ``words`` directions for vectors of one length."""

    def __init__(self, length: int, words: int):
        random = np.random.default_rng(length)
        self.half = (length + 1) // 2
        self.rotation = np.linalg.qr(random.normal(size=(length, length)))[0]
        self.codes = []
        for size in (self.half, length - self.half):
            code = random.normal(size=(words, size))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12) if size else np.zeros((1, 0)))

    def decode(self, unit: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and directions of all listings, and each row's best direction."""
        turned = unit @ self.rotation
        first, second = turned[:, : self.half] @ self.codes[0].T, turned[:, self.half :] @ self.codes[1].T
        best = first.argmax(1) * second.shape[1] + second.argmax(1)
        least = first.max(1) + second.max(1) - margin * np.sqrt(2)
        rows, words = np.nonzero(first >= (least - second.max(1))[:, None])  # only codewords that can reach it
        at, others = np.nonzero(first[rows, words][:, None] + second[rows] >= least[rows][:, None])
        return rows[at], words[at] * second.shape[1] + others, best


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision, scaled first so that no square over- or underflows."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _number(vectors: DataFrame) -> str:
    """How the numbers of the vectors are kept: as floats where they are floats."""
    return "f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "f8"


def _nodes(vectors: DataFrame) -> DataFrame:
    """``vec_id, node, label, vector``: usable vectors as bytes, equal ones of a label with the same node; else nulls."""
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    number = _number(vectors)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, data = [], []
            for label, values in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                row = np.array(values, float) if label is not None and values and None not in values else np.zeros(1)
                usable = np.isfinite(row).all() and row.any()
                data.append((row + 0.0).astype(number).tobytes() if usable else None)  # turns -0.0 into 0.0
                nodes.append(xxhash.xxh3_64_intdigest(data[-1] + repr(label).encode()) - 2**63 if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), batch.column(1), pa.array(data, pa.binary())], names=["vec_id", "node", "label", "vector"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(work, f"vec_id {id_type}, node long, label {label_type}, vector binary")


def _listings(nodes: DataFrame, words: int, number: str) -> DataFrame:
    """One row for each filter that a vector is listed under; ``home`` marks the one it lives under.

    ``cell`` is a hash of the label, the vector's length and the direction.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, Directions] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors, labels = part.column(2).to_pylist(), [repr(x) for x in part.column(1).to_pylist()]
                sizes = np.array([len(v) // int(number[1]) for v in vectors])
                for size in np.unique(sizes).tolist():
                    code = directions.setdefault(size, Directions(size, words))
                    chosen = np.flatnonzero(sizes == size)
                    rows, found, best = code.decode(_unit(np.frombuffer(b"".join(vectors[i] for i in chosen), number).reshape(-1, size)), MARGIN)
                    for a in range(0, len(rows), 4 * BLOCK):
                        r, f = rows[a : a + 4 * BLOCK], found[a : a + 4 * BLOCK]
                        cells = [xxhash.xxh3_64_intdigest(f"{labels[chosen[i]]} {size} {d}") - 2**63 for i, d in zip(r, f, strict=True)]
                        taken = part.take(pa.array(chosen[r]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cells, pa.int64()), taken.column(0), taken.column(3), taken.column(2), pa.array(f == best[r])],
                            names=["cell", "node", "copies", "vector", "home"],
                        )

    return nodes.select("node", "label", "vector", "copies").mapInArrow(work, "cell long, node long, copies long, vector binary, home boolean")


def _local_groups(linked: np.ndarray, own: np.ndarray, listed: np.ndarray, count: int) -> np.ndarray:
    """The smallest position that links lead to, for each position; ``linked`` is own x listed."""
    group = np.arange(count)
    while True:
        before = group.copy()
        lowest = np.where(linked, group[listed], count).min(1, initial=count)
        np.minimum.at(group, own, lowest)
        lowest = np.where(linked, group[own][:, None], count).min(0, initial=count)
        np.minimum.at(group, listed, lowest)
        group = group[group]
        if (group == before).all():
            return group


def _compare(cosine: float, number: str):
    """A task's work: the links inside each cell, for rows that come sorted by cell and block."""

    def cell(rows: list[tuple]) -> Iterator[tuple]:
        unit = _unit(np.frombuffer(b"".join(r[4] for r in rows), number).reshape(len(rows), -1))
        own, listed = (np.flatnonzero([r[i] for r in rows]) for i in (5, 6))
        if not len(own) or not len(listed):
            return
        linked = unit[own] @ unit[listed].T >= cosine
        linked |= own[:, None] == listed  # a vector's cosine with itself may round to less than 1
        counts = linked @ np.array([rows[i][3] for i in listed])
        for i, n in zip(own, counts.tolist(), strict=True):
            yield rows[i][2], n, None
        for i, first in enumerate(_local_groups(linked, own, listed, len(rows)).tolist()):
            if first != i and rows[first][2] != rows[i][2]:
                yield rows[i][2], None, rows[first][2]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ((), (), ()))], names=["node", "links", "root"])

        rows: list[tuple] = []
        found: list[tuple] = []
        for incoming in batches:
            for row in zip(*(c.to_pylist() for c in incoming.columns), strict=True):
                if rows and row[:2] != rows[0][:2]:
                    found.extend(cell(rows))
                    rows = []
                rows.append(row)
            if len(found) > 10_000:
                yield batch(found)
                found = []
        yield batch(found + (list(cell(rows)) if rows else []))

    return work


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, label, embedding``): its links and group.

    Two rows are linked when their labels are equal and not null and the
    cosine of their embeddings, in double precision, is at least ``cosine``
    (0.98 or more; the margin of the filters is made for that).  Returns
    ``vec_id, n_links`` (other rows linked with this one), ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether that is its
    own).  Null, empty and zero vectors and those with null or non-finite
    numbers are linked with nothing, as are vectors of different lengths.
    Repeated rows are linked with each other.
    """
    rows = _cut(_nodes(vectors))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    nodes = _cut(nodes)
    words = int(np.clip(np.sqrt(nodes.count() / PER_DIRECTION), 4, MOST_WORDS))
    listings = _cut(_listings(nodes, words, _number(vectors)))
    blocks = listings.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # In a cell of several blocks, each block of residents meets each block of listed vectors.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = listings.join(blocks, "cell").withColumn("block", block)
    as_listed = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    as_listed = as_listed.select("cell", (F.col("other") * F.col("blocks") + F.col("block")).alias("pair"), "node", "copies", "vector", (F.col("home") & (F.col("other") == F.col("block"))).alias("own"), F.lit(True).alias("listed"))
    as_own = met.where("home and blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("other <> block")
    as_own = as_own.select("cell", (F.col("block") * F.col("blocks") + F.col("other")).alias("pair"), "node", "copies", "vector", F.lit(True).alias("own"), F.lit(False).alias("listed"))
    dealt = as_listed.unionByName(as_own).repartition("cell", "pair").sortWithinPartitions("cell", "pair")
    found = _cut(dealt.mapInArrow(_compare(cosine, _number(vectors)), "node long, links long, root long"))

    counts = found.where("links is not null").groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.where("root is not null"), "node", "root").select("node", F.col("component").alias("group"))
    placed = rows.where("node is not null").select("vec_id", "node").join(counts, "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = placed.join(smallest, "group").select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.98 or more: links and groups."""
    return similar_vectors(read_table(spark, folder, "embeddings", ["vec_id", "label", "embedding"]))
