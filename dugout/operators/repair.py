"""Record repair and normalisation operators.

General DataFrame functions with the columns and constants as parameters.
Row-local repairs are single expressions inside one projection, so they fuse
into one whole-stage-codegen span.  Repairs that need a per-group value
compute it with a grouped aggregate (partially aggregated before the shuffle,
so a hot key costs no more than a cold one) and join it back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def flag_repeated(df: DataFrame, cols: str | Sequence[str], out: str, ignore_nulls: bool = False) -> DataFrame:
    """Add boolean ``out``: the value of ``cols`` occurs on more than one row.

    Nulls equal each other (the columns are compared as one struct), unless
    ``ignore_nulls``, where a row with a null in ``cols`` is never repeated.
    Repeated values are found with a grouped count and joined back, so no
    window has to hold a hot value's rows in one task.
    """
    names = _cols(cols)
    key = F.struct(*[F.col(c) for c in names])
    source = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names])) if ignore_nulls else df
    repeated = (
        source.groupBy(key.alias("_rk"))
        .count()
        .where(F.col("count") > 1)
        .select("_rk", F.lit(True).alias(out))
    )
    return (
        df.withColumn("_rk", key)
        .join(repeated, "_rk", "left")
        .withColumn(out, F.coalesce(F.col(out), F.lit(False)))
        .drop("_rk")
    )


def disambiguate(df: DataFrame, label: str, suffix: str, exempt: str, out: str | None = None) -> DataFrame:
    """A label repeated anywhere in the table becomes ``label (suffix)``.

    Rows whose suffix equals ``exempt``, or is null, keep the label.
    """
    out = out or label
    flagged = flag_repeated(df, label, "_repeated")
    renamed = F.when(
        F.col("_repeated") & (F.col(suffix) != F.lit(exempt)),
        F.concat(F.col(label), F.lit(" ("), F.col(suffix), F.lit(")")),
    ).otherwise(F.col(label))
    return flagged.withColumn(out, renamed).drop("_repeated")


def offset_where(value: Column | str, condition: Column, by: int = 1) -> Column:
    """``value + by`` where the condition holds; a null condition leaves it alone."""
    v = _col(value)
    return F.when(condition, v + F.lit(by)).otherwise(v)


def fill_from(value: Column | str, source: Column | str, days: int = 0) -> Column:
    """A null value takes the source (a date shifted by ``days`` when given)."""
    s = _col(source)
    return F.coalesce(_col(value), F.date_add(s, days) if days else s)


def clamp_to(value: Column | str, bound: Column | str) -> Column:
    """A value later than the bound becomes the bound; null stays null."""
    v, b = _col(value), _col(bound)
    return F.when(v > b, b).otherwise(v)


def trim_overlap(end: Column | str, next_start: Column | str) -> Column:
    """An end after the next start becomes the day before it; equal dates stay."""
    e, s = _col(end), _col(next_start)
    return F.when(e > s, F.date_sub(s, 1)).otherwise(e)


def null_inverted(start: Column | str, end: Column | str) -> Column:
    """An end before its start becomes null; equal dates stay."""
    s, e = _col(start), _col(end)
    return F.when(e < s, F.lit(None)).otherwise(e)


def parent_labels(parent: DataFrame, key: str, label: str) -> DataFrame:
    """One label per parent key (the lowest when a key repeats), so lookups never fan out."""
    return parent.groupBy(F.col(key).alias("_pk")).agg(F.min(label).alias("_plabel"))


def label_from_parent(
    df: DataFrame, parent: DataFrame, on: str, parent_key: str, parent_label: str, id_col: str, label: str, out: str
) -> DataFrame:
    """``out`` = label, or if null the parent's label + '(' + id + ')'; null without a parent label."""
    lookup = parent_labels(parent, parent_key, parent_label)
    joined = df.join(lookup, F.col(on) == F.col("_pk"), "left")
    fallback = F.concat(F.col("_plabel"), F.lit("("), F.col(id_col).cast("string"), F.lit(")"))
    return joined.withColumn(out, F.coalesce(F.col(label), fallback)).drop("_pk", "_plabel")


def modal_labels(df: DataFrame, key: str, label: str, sep: str = " | ") -> DataFrame:
    """Per key: every most frequent label (null competes) and their joined form.

    Returns ``key, winners`` (number of winning values, null included) and
    ``joined`` (non-null winners sorted by code point, joined by ``sep``;
    '' when the only winner is null).  The window runs over one row per
    (key, label), so its partitions are bounded by distinct labels.
    """
    counts = df.groupBy(key, label).count()
    top = counts.withColumn("_top", F.max("count").over(Window.partitionBy(key)))
    winners = top.where(F.col("count") == F.col("_top"))
    return winners.groupBy(key).agg(
        F.count(F.lit(1)).alias("winners"),
        F.array_join(F.array_sort(F.collect_list(label)), sep).alias("joined"),
    )


def canonicalize(df: DataFrame, key: str, label: str, sep: str = " | ") -> DataFrame:
    """Overwrite every row's label with its key's joined modal labels."""
    modes = modal_labels(df, key, label, sep).select(F.col(key).alias("_ck"), F.col("joined").alias("_canon"))
    return (
        df.join(modes, F.col(key).eqNullSafe(F.col("_ck")), "left")
        .withColumn(label, F.col("_canon"))
        .drop("_ck", "_canon")
    )


def group_mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: the most frequent non-null value (ties: lowest) and its row count.

    Returns ``key, mode, votes``; keys with no non-null value are absent.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).count()
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(best.alias("_b")).select(
        key, F.col("_b.v").alias("mode"), (-F.col("_b.neg")).alias("votes")
    )


def impute_mode(df: DataFrame, key: str, value: str) -> DataFrame:
    """Fill only null values with the key's most frequent non-null value."""
    modes = group_mode(df, key, value).select(F.col(key).alias("_mk"), F.col("mode").alias("_mode"))
    return (
        df.join(modes, F.col(key) == F.col("_mk"), "left")
        .withColumn(value, F.coalesce(F.col(value), F.col("_mode")))
        .drop("_mk", "_mode")
    )


def split_history(df: DataFrame, entity_cols: Sequence[str], history_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct entity rows, and history rows kept one per input row.

    A 'stable' attribute that varies leaves several entity rows, which the
    entity table's key check then reports.
    """
    return df.select(*entity_cols).distinct(), df.select(*history_cols)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Column names holding a match of ``pattern`` anywhere in the name."""
    import re

    rx = re.compile(pattern)
    return [c for c in df.columns if rx.search(c)]
