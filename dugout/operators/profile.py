"""Column profiles kept as sketches, so that parts of a table add up to the whole.

:func:`sketch_columns` reads the rows once and keeps, per group and column, the
row and null counts, a sketch of the distinct values and a summary of the
frequent ones.  :func:`merge` adds such parts without their rows, and
:func:`profile` turns them into figures.

* Distinct values: HyperLogLog with 2^14 registers, a standard error of 0.8%.
* Frequent values: counts in a summary of 4,096 slots are wrong by at most
  0.09% of the values, merged or not.  A value is reported from 0.75% on, so
  that all of 1% or more are, and none below 0.5%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTER_BITS = 14
# Values tracked by a summary; it takes the next power of two above 4/3 of them as slots.
TRACKED_VALUES = 3000
FREQUENT_SHARE = 0.0075
SKETCHES = ("row_count", "null_count", "distinct_sketch", "frequent_sketch")


def sketch_columns(df: DataFrame, columns: Sequence[str], group: str | None = None) -> DataFrame:
    """``column_name, <group>`` and the sketches of each column, by group where one is named.

    Values are compared as text.  Blank text is a value: the distinct sketch
    would skip it, so every value goes in behind a sign.
    """
    names = [f"_{i}" for i in range(len(columns))]
    values = df.select(*([F.col(group).alias("_group")] if group else []), *[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(columns, names)])
    sketches = [
        F.expr(
            f"named_struct('row_count', count(*), 'null_count', count(*) - count({n}), "
            f"'distinct_sketch', hll_sketch_agg(concat('=', {n}), {REGISTER_BITS}), "
            f"'frequent_sketch', approx_top_k_accumulate({n}, {TRACKED_VALUES}) FILTER (WHERE {n} IS NOT NULL))"
        ).alias(n)
        for n in names
    ]
    wide = values.groupBy("_group").agg(*sketches) if group else values.agg(*sketches)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(n)[s].alias(s) for s in SKETCHES]) for c, n in zip(columns, names)])
    return wide.select(*([F.col("_group").alias(group)] if group else []), F.inline(cells))


def merge(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketches of the same ``keys`` added up."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.expr(f"approx_top_k_combine(frequent_sketch, {TRACKED_VALUES})").alias("frequent_sketch"),
    )


def profile(sketches: DataFrame, *keys: str) -> DataFrame:
    """``keys, row_count, null_count, distinct_values, frequent_values`` (sorted by code point)."""
    most = int(1 / FREQUENT_SHARE) + 1
    frequent = F.expr(
        f"filter(approx_top_k_estimate(frequent_sketch, {most}), x -> x.item IS NOT NULL AND x.count >= {FREQUENT_SHARE}D * (row_count - null_count)).item"
    )
    return sketches.select(
        *keys,
        "row_count",
        "null_count",
        F.hll_sketch_estimate("distinct_sketch").cast("double").alias("distinct_values"),
        F.array_sort(frequent).alias("frequent_values"),
    )
