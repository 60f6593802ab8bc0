"""Table contracts: declared columns, keys, limits and row rules, checked on Spark.

A :class:`Contract` names a table's columns in order with their type and
checks, its primary key and any cross-column row rules.  Checks are evaluated
as queries; nothing is enforced by storage.

Rule names are ``primary_key``, ``<column>:<check>`` (``nullability``,
``unique``, ``max_length``, ``regex``, ``range``, ``cast``) and the name of a
row rule.  A column parsed from text carries a companion boolean column
``_cast_<column>`` marking non-null text that did not parse, so a later repair
that fills the null cannot hide the failure.

* :func:`failure_counts` counts failing rows per rule in one pass over the
  table and one partially aggregated shuffle: key and uniqueness checks are
  grouped counts (no join), row rules are counted alongside them.
* :func:`validate` raises :class:`ContractViolation` listing every failed
  rule and its count, or returns the conformed table.
* :func:`flag` adds ``failed_rules`` to every row (key and uniqueness
  results joined back), and :func:`quarantine` splits on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.session import shared_dir

from dugout.functions.links import link_matches
from dugout.functions.numbers import I32_MAX, I32_MIN, U32_MAX, out_of_range

U32 = (0, U32_MAX)
I32 = (I32_MIN, I32_MAX)


@dataclass(frozen=True)
class Col:
    """One declared column and its checks."""

    name: str
    dtype: str
    nullable: bool = False
    unique: bool = False
    max_bytes: int | None = None
    link: bool = False
    bounds: tuple[int, int] | None = None
    parsed: bool = False


@dataclass(frozen=True)
class Contract:
    """A table's declared columns, primary key and row rules."""

    table: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    rules: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        return next(c for c in self.columns if c.name == name)


class ContractViolation(ValueError):
    """Strict validation failed; ``counts`` maps each failed rule to its row count."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = dict(counts)
        detail = ", ".join(f"{rule}: {n}" for rule, n in sorted(self.counts.items()))
        super().__init__(f"{table} failed validation ({detail})")


def cast_flag(name: str) -> str:
    return f"_cast_{name}"


def row_checks(df: DataFrame, contract: Contract) -> list[tuple[str, Column]]:
    """(rule, failing) pairs for checks judged on one row; ``failing`` is never null."""
    checks: list[tuple[str, Column]] = []
    for c in contract.columns:
        col = F.col(c.name)
        if not c.nullable:
            checks.append((f"{c.name}:nullability", col.isNull()))
        if c.max_bytes is not None:
            checks.append((f"{c.name}:max_length", F.coalesce(F.octet_length(col) > c.max_bytes, F.lit(False))))
        if c.link:
            checks.append((f"{c.name}:regex", F.coalesce(~link_matches(col), F.lit(False))))
        if c.bounds is not None:
            checks.append((f"{c.name}:range", F.coalesce(out_of_range(col, *c.bounds), F.lit(False))))
        if c.parsed and cast_flag(c.name) in df.columns:
            checks.append((f"{c.name}:cast", F.coalesce(F.col(cast_flag(c.name)), F.lit(False))))
    for name, rule in contract.rules:
        checks.append((name, ~F.coalesce(rule(), F.lit(True))))
    return checks


def group_checks(contract: Contract) -> list[tuple[str, list[str], bool]]:
    """(rule, columns, ignore_nulls) for checks judged across rows."""
    checks = [("primary_key", list(contract.key), False)]
    checks += [(f"{c.name}:unique", [c.name], True) for c in contract.columns if c.unique]
    return checks


def key_repeat_stats(df: DataFrame, checks: Sequence[tuple[str, Sequence[str], bool]]) -> DataFrame:
    """Per named key check: ``repeated`` (distinct keys held by several rows) and ``failing_rows``.

    ``checks`` holds (name, columns, ignore_nulls).  All checks share one pass
    over the table and one partially aggregated shuffle; every check is
    listed, with zeros when clean.  Nulls in a key compare equal unless the
    check ignores rows holding one.
    """
    cells = []
    for name, cols, ignore_nulls in checks:
        cell = F.struct(F.lit(name).alias("check"), F.array(*[F.col(c).cast("string") for c in cols]).alias("k"))
        if ignore_nulls:
            cell = F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]), cell)
        cells.append(cell)
    counted = (
        df.select(F.inline(F.array_compact(F.array(*cells))))
        .groupBy("check", "k")
        .count()
        .where(F.col("count") > 1)
        .groupBy("check")
        .agg(F.count(F.lit(1)).alias("repeated"), F.sum("count").alias("failing_rows"))
    )
    every = df.sparkSession.createDataFrame([(name,) for name, _, _ in checks], "check string")
    return every.join(counted, "check", "left").select(
        "check",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
    )


def failure_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """Per rule, the number of failing rows (zeros included): ``table_name, rule, failing_rows``.

    One pass over the table: each row emits one (rule, key) cell per key or
    uniqueness check (the key as text, nulls kept) and one cell per row rule
    it fails.  A single grouped count, combined map-side, then gives every
    rule: a key check counts the rows of keys seen more than once, a row rule
    counts its cells.
    """
    row = row_checks(df, contract)
    groups = group_checks(contract)
    cells = [
        F.when(fail, F.struct(F.lit(name).alias("rule"), F.lit(False).alias("keyed"), F.lit(None).cast("array<string>").alias("k")))
        for name, fail in row
    ]
    for name, cols, ignore_nulls in groups:
        key = F.array(*[F.col(c).cast("string") for c in cols])
        cell = F.struct(F.lit(name).alias("rule"), F.lit(True).alias("keyed"), key.alias("k"))
        if ignore_nulls:
            cell = F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]), cell)
        cells.append(cell)
    counted = (
        df.select(F.inline(F.array_compact(F.array(*cells))))
        .groupBy("rule", "keyed", "k")
        .count()
        .groupBy("rule")
        .agg(F.sum(F.when(~F.col("keyed") | (F.col("count") > 1), F.col("count"))).cast("bigint").alias("failing_rows"))
    )
    names = [name for name, _ in row] + [name for name, _, _ in groups]
    spark = df.sparkSession
    every = spark.createDataFrame([(n,) for n in names], "rule string")
    return every.join(counted, "rule", "left").select(
        F.lit(contract.table).alias("table_name"), "rule", F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows")
    )


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """The declared columns, in order, cast to their declared types."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in contract.columns])


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Strict validation: the conformed table, or :class:`ContractViolation`.

    Every rule is counted in one pass; nothing is cached, so a large table is
    not pinned in executor storage while it is checked.  A table that passes
    is computed again by whatever action consumes the returned DataFrame.
    """
    counts = failure_counts(df, contract).where(F.col("failing_rows") > 0).collect()
    if counts:
        raise ContractViolation(contract.table, {r["rule"]: r["failing_rows"] for r in counts})
    return conform(df, contract)


def flag(df: DataFrame, contract: Contract) -> DataFrame:
    """Add ``failed_rules`` (array of rule names, empty when the row passes).

    The table is written to the checkpoint folder first: every key check reads
    it again, and would otherwise build it again.
    """
    shared_dir(df.sparkSession)
    df = flagged = df.checkpoint(eager=True)
    names: list[tuple[str, Column]] = list(row_checks(df, contract))
    for i, (rule, cols, ignore_nulls) in enumerate(group_checks(contract)):
        marker = f"_rep{i}"
        key = F.struct(*[F.col(c) for c in cols])
        source = df
        if ignore_nulls:
            source = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        repeated = (
            source.groupBy(key.alias("_rk"))
            .count()
            .where(F.col("count") > 1)
            .select("_rk", F.lit(True).alias(marker))
        )
        flagged = flagged.withColumn("_rk", key).join(repeated, "_rk", "left").drop("_rk")
        names.append((rule, F.coalesce(F.col(marker), F.lit(False))))
    failed = F.array_compact(F.array(*[F.when(fail, F.lit(rule)) for rule, fail in names]))
    markers = [f"_rep{i}" for i in range(len(group_checks(contract)))]
    return flagged.withColumn("failed_rules", failed).drop(*markers)


def quarantine(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Split into (kept conformed rows, rejected rows with ``failed_rules``)."""
    flagged = flag(df, contract)
    passing = F.size("failed_rules") == 0
    kept = conform(flagged.where(passing), contract)
    rejected = flagged.where(~passing).select(*contract.names, "failed_rules")
    return kept, rejected
