"""How text filters interact: what each removes in every order they can run in.

Every document gets one bit for each filter that it fails.  Documents with the
same bits behave alike in every order, so 32 counts (*cells*) describe any
part of the corpus under five filters.  A walk over all sets of filters in
Gray-code order switches one filter at a time: every cell counts the active
filters that it fails, and its documents leave or return when that count
leaves or reaches zero.  The survivors of all sets are kept; each figure of
each order is a difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.sources.tables import read_table

FILTERS = "ABCDE"
BLANKS = r"[\x20\x09-\x0D]+"
FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)
#: Parts whose orders are listed in one batch.
PARTS = 64


def text_failures(text: Column) -> list[Column]:
    """Filters A to D on one text: few words, repeated words, many capitals, symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    n_words = F.size(words).cast("long")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return [
        n_words < 50,
        100 * F.size(F.array_distinct(words)) < 65 * n_words,
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents of each source by the filters they fail (bit 0 for A).

    Filter E fails a document when one with a smaller doc_id, in any source,
    has the same text.  Null texts and null sources are empty ones.  A doc_id
    occurs once; of rows that repeat one with its text, one counts as the
    first.  Repeated labels of a document count if any of them does.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts fail A to D alike, so few rows are left of a text however often it occurs.
    alike = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"))
    first = (F.col("low") == F.min("low").over(Window.partitionBy("digest"))).cast("long")
    repeated = F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("first")).alias("n"))
    cells = alike.withColumn("first", first).select(
        "part", "good", "toxic", F.inline(F.array(repeated, F.struct("mask", F.col("first").alias("n"))))
    )
    return cells.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of ``cells`` (parts x masks x counts) under each set of filters (parts x sets x counts)."""
    masks = np.arange(cells.shape[1])
    left, active_failures = np.zeros_like(cells), np.zeros(len(masks), np.int64)
    current, active = cells.sum(axis=1), 0
    left[:, 0] = current
    for step in range(1, len(masks)):
        toggled = step & -step  # the lowest set bit of the step is the one in which neighbouring Gray codes differ
        active ^= toggled
        failing = (masks & toggled) > 0
        if active & toggled:
            current = current - cells[:, failing & (active_failures == 0)].sum(axis=1)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            current = current + cells[:, failing & (active_failures == 0)].sum(axis=1)
        left[:, active] = current
    return left


def order_steps(left: np.ndarray, filters: str) -> tuple[list[str], dict[str, np.ndarray]]:
    """All orders, and each figure as parts x orders x steps."""
    orders = list(permutations(range(len(filters))))
    letters = np.array(orders)
    after = np.cumsum(1 << letters, axis=1)
    before = after - (1 << letters)
    lost = left[:, before] - left[:, after]
    removed, everything = lost[..., 0], (1 << len(filters)) - 1
    failing = left[:, :1, 0] - left[:, 1 << np.arange(len(filters)), 0]
    unique = left[:, everything - (1 << np.arange(len(filters))), 0] - left[:, everything, :1]
    total = np.stack([removed[:, letters == f].sum(axis=1) for f in range(len(filters))], axis=1)
    figures = (left[:, after, 0], removed, failing[:, letters] - removed, unique[:, letters], lost[..., 1], lost[..., 2], total[:, letters])
    return ["".join(filters[f] for f in order) for order in orders], dict(zip(FIGURES, figures))


def order_effects(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, from ``failure_cells``; no cells give no rows."""
    # A part has at most one row for each mask.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PARTS):
                batch = whole.slice(start, PARTS)
                lists = batch.column("cells")
                flat, row = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                counts = np.zeros((len(lists), 1 << len(filters), 3), np.int64)
                counts[row, flat.field("mask").to_numpy()] = np.stack([flat.field(c).to_numpy() for c in ("n", "good", "toxic")], axis=1)
                orders, figures = order_steps(survivors(counts), filters)
                steps = len(orders) * len(filters)
                columns = [
                    batch.column("part").take(pa.array(np.repeat(np.arange(len(lists)), steps))),
                    pa.array(np.tile(np.repeat(orders, len(filters)), len(lists))),
                    pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(lists) * len(orders))),
                    *(pa.array(values.reshape(-1)) for values in figures.values()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "filter_order", "step", *FIGURES])

    return parts.mapInArrow(walk, SCHEMA)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes, loses and repeats in every order, by source."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return order_effects(failure_cells(docs, read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"])))
