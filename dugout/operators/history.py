"""Yearly snapshot history: settled seasons, changes between them, and intervals.

Snapshots are first reduced to one row per (entity, season) with a grouped
aggregate, which partially aggregates before the shuffle.  The windows that
follow therefore hold at most one row per season of one entity (a bounded
number, whatever the raw skew), never an entity's raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def settled_seasons(
    df: DataFrame, entity: str, season: str, cols: Sequence[str], require_values: bool = False
) -> DataFrame:
    """One row per (entity, season) whose rows all agree on ``cols`` (nulls equal).

    With ``require_values`` a season also needs every compared value non-null.
    Returns ``entity, season`` and the agreed ``cols``.
    """
    values = F.struct(*[F.col(c) for c in cols])
    grouped = df.groupBy(entity, season).agg(
        F.count_distinct(values).alias("_variants"), F.min(values).alias("_v")
    )
    agreed = grouped.where(F.col("_variants") == 1)
    if require_values:
        for c in cols:
            agreed = agreed.where(F.col(f"_v.{c}").isNotNull())
    return agreed.select(entity, season, *[F.col(f"_v.{c}").alias(c) for c in cols])


def changes(settled: DataFrame, entity: str, season: str, cols: Sequence[str]) -> DataFrame:
    """Seasons whose values differ from the entity's previous settled season (gaps allowed).

    Returns ``entity, season`` and ``from_<col>``, ``to_<col>`` per compared column.
    """
    w = Window.partitionBy(entity).orderBy(season)
    current = F.struct(*[F.col(c) for c in cols])
    prev = F.lag(current).over(w)
    marked = settled.select(entity, season, current.alias("_cur"), prev.alias("_prev"))
    moved = marked.where(F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_cur")))
    return moved.select(
        entity,
        season,
        *[F.col(f"_prev.{c}").alias(f"from_{c}") for c in cols],
        *[F.col(f"_cur.{c}").alias(f"to_{c}") for c in cols],
    )


def intervals(settled: DataFrame, entity: str, season: str, cols: Sequence[str]) -> DataFrame:
    """Maximal runs of consecutive settled seasons with equal values (nulls equal).

    A missing season ends a run.  Returns ``entity, from_season, to_season``
    and the run's ``cols``.
    """
    w = Window.partitionBy(entity).orderBy(season)
    current = F.struct(*[F.col(c) for c in cols])
    starts = (F.lag(season).over(w).isNull()) | (F.col(season) != F.lag(season).over(w) + 1) | (
        ~F.lag(current).over(w).eqNullSafe(current)
    )
    marked = settled.withColumn("_start", starts.cast("int"))
    runs = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(entity, "_run").agg(
        F.min(season).alias("from_season"),
        F.max(season).alias("to_season"),
        *[F.first(c).alias(c) for c in cols],
    ).drop("_run")
