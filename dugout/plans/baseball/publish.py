"""Curated tables published together, and brought up to date when leagues arrive late.

A publication holds the seven curated tables and, as ``<table>_rejected``, the
rows each of them lost, with the rules they failed.  Tables with a season are
laid out by it, so that reading some seasons opens only their files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.contracts import conform, flag, group_checks, row_checks
from dugout.operators.integrity import key_set, with_sentinel
from dugout.operators.repair import modal_labels
from dugout.plans.baseball import curated as C
from dugout.plans.baseball import raw as R
from dugout.plans.baseball.curate import CURATED_ORDER, LEAGUE_FILTER_RULE, curated_parts, load_raw
from dugout.plans.baseball.landing import land_all, responses
from dugout.session import fresh_location, shared_dir
from dugout.sources.landing import read_landed
from dugout.sources.publication import publish, published, read_parts, write_part

NAME_RULE = "division_name:unique"


def _layout(table: str) -> tuple[str, ...]:
    return ("season",) if "season" in C.CONTRACTS[table].names else ()


def _typed_rejects(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c.name).cast(c.dtype) for c in C.CONTRACTS[table].columns], "failed_rules")


def read_published(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All tables of the current publication by name, with ``<table>_rejected`` for what each lost.

    They come from one finished run, whatever is published while they are read.
    """
    places = published(spark, location)
    tables = {}
    for name in CURATED_ORDER:
        schema = ", ".join(f"{c.name} {c.dtype}" for c in C.CONTRACTS[name].columns)
        tables[name] = conform(read_parts(spark, location, places[name], schema), C.CONTRACTS[name])
        tables[f"{name}_rejected"] = read_parts(spark, location, places[f"{name}_rejected"], f"{schema}, failed_rules array<string>")
    return tables


def publish_curated(raw: dict[str, DataFrame], location: str) -> None:
    """Curate the raw tables and publish all results at once."""
    spark = next(iter(raw.values())).sparkSession
    kept, rejected = curated_parts(raw)
    places = {}
    for name in CURATED_ORDER:
        places[name] = [write_part(kept[name], location, name, _layout(name))]
        places[f"{name}_rejected"] = [write_part(_typed_rejects(rejected[name], name), location, f"{name}_rejected")]
    publish(spark, location, places)


def published_rows(spark: SparkSession, location: str) -> DataFrame:
    """``table_name, season, kept_rows, rejected_rows`` of a publication; season is null for tables without one."""
    tables, parts = read_published(spark, location), []
    for name in CURATED_ORDER:
        season = F.col("season") if _layout(name) else F.lit(None).cast("long")
        for kept, rows in ((True, tables[name]), (False, tables[f"{name}_rejected"])):
            parts.append(rows.select(F.lit(name).alias("table_name"), season.alias("season"), F.lit(kept).alias("kept")))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "season").agg(
        F.count_if("kept").alias("kept_rows"), F.count_if(~F.col("kept")).alias("rejected_rows")
    )


def publish_curated_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the raw tables from responses, curate them, and publish all seven tables at once at ``target``."""
    location = target or fresh_location(spark, "publication")
    landed = f"{location.rstrip('/')}/raw-{uuid.uuid4().hex[:12]}"
    land_all(responses(spark, folder), landed)
    publish_curated({f"raw_{name}": read_landed(spark, f"{landed}/{name}") for name in R.DATASETS}, location)
    return published_rows(spark, location)


def _rejudged_divisions(rows: DataFrame, raw_divisions: DataFrame, leagues: DataFrame, moved: DataFrame) -> DataFrame:
    """Divisions that the ``moved`` leagues can affect, judged again.

    ``rows`` are all divisions with ``failed_rules``.  A league gives its name
    to its unnamed divisions, so these are settled anew from their raw rows;
    that can free or take a name that other divisions hold.  Returns the
    affected rows with ``was`` (the rules failed before).
    """
    unnamed = raw_divisions.where(F.col("name").isNull()).join(moved.select("league_id"), "league_id", "left_semi").select("id").distinct()
    labels = C.division_labels(raw_divisions.join(unnamed, "id", "left_semi"), leagues, "league_id", "league_name")
    settled = modal_labels(labels, "id", "label").select(F.col("id").alias("division_id"), F.col("joined").alias("_name"))
    renamed = rows.join(settled, "division_id", "left").withColumn("_new", F.coalesce("_name", "division_name")).checkpoint()
    changed = renamed.where(F.col("_name").isNotNull())
    touched = changed.select(F.col("division_name").alias("_new")).union(changed.select("_new")).distinct()
    holders = renamed.join(touched, "_new", "left_semi").groupBy("_new").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    judged = renamed.join(holders, "_new", "left").join(moved.select("league_id", F.lit(True).alias("_moved")), "league_id", "left")
    known = with_sentinel(key_set(leagues, "league_id"), "league_id", C.NO_LEAGUE).withColumn("_known", F.lit(True))
    judged = judged.where("_shared IS NOT NULL OR _moved").join(known, "league_id", "left")

    fails_name = F.coalesce("_shared", F.array_contains("failed_rules", NAME_RULE))
    others = F.array_except("failed_rules", F.array(F.lit(NAME_RULE), F.lit(LEAGUE_FILTER_RULE)))
    order = [rule for rule, _ in row_checks(rows, C.DIVISIONS)] + [rule for rule, _, _ in group_checks(C.DIVISIONS)]
    failed = F.array_intersect(F.array(*map(F.lit, order)), F.when(fails_name, F.array_append(others, F.lit(NAME_RULE))).otherwise(others))
    failed = F.when((F.size(failed) == 0) & F.col("_known").isNull(), F.array(F.lit(LEAGUE_FILTER_RULE))).otherwise(failed)
    return judged.select(
        *[F.col("_new" if c == "division_name" else c).alias(c) for c in C.DIVISIONS.names],
        failed.alias("failed_rules"),
        F.col("failed_rules").alias("was"),
    )


def add_leagues(location: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Bring a publication up to date with ``raw["raw_leagues"]``, which holds more leagues than it was built from.

    Leagues are judged again as a whole, since a new one can change any
    other's abbreviation.  Of the rest, only rows are judged that a league
    which came or went can affect: members rejected for their league, members
    of leagues that went, and divisions whose name depends on one.  Tables
    without leagues keep their files, and readmitted members land beside
    those of their table.  Returns ``table_name, readmitted_rows,
    withdrawn_rows, rejected_rows``.
    """
    spark = raw["raw_leagues"].sparkSession
    shared_dir(spark)
    places, tables = published(spark, location), read_published(spark, location)
    moves = {name: (0, 0) for name in CURATED_ORDER}

    old, old_rejected = tables["leagues"], tables["leagues_rejected"]
    flagged = flag(C.leagues_table(raw["raw_leagues"]), C.LEAGUES).checkpoint()
    leagues = conform(flagged.where(F.size("failed_rules") == 0), C.LEAGUES)
    came = leagues.join(old, "league_id", "left_anti").select("league_id", F.lit(True).alias("came"))
    went = old.join(leagues, "league_id", "left_anti").select("league_id", F.lit(False).alias("came"))
    moved = came.unionByName(went).checkpoint()
    came, went = moved.where("came"), moved.where("NOT came")
    gone = went.count()
    # A kept league's id is unique, so an id that was rejected and is now kept names one and the same row.
    moves["leagues"] = (old_rejected.join(leagues, "league_id", "left_semi").count(), gone)
    places["leagues"] = [write_part(leagues, location, "leagues")]
    places["leagues_rejected"] = [write_part(_typed_rejects(flagged.where(F.size("failed_rules") > 0), "leagues"), location, "leagues_rejected")]

    for name in ("seasons", "team_seasons"):
        kept, rejected = tables[name], tables[f"{name}_rejected"]
        waiting = F.col("failed_rules") == F.array(F.lit(LEAGUE_FILTER_RULE))
        readmitted = rejected.where(waiting).join(came, "league_id", "left_semi").select(*kept.columns)
        withdrawn = kept.join(went, "league_id", "left_semi").withColumn("failed_rules", F.array(F.lit(LEAGUE_FILTER_RULE)))
        moves[name] = (readmitted.count(), withdrawn.count() if gone else 0)
        if moves[name] == (0, 0):
            continue
        if moves[name][1]:
            places[name] = [write_part(kept.join(went, "league_id", "left_anti").unionByName(readmitted), location, name, _layout(name))]
        else:
            places[name] = [*places[name], write_part(readmitted, location, name, _layout(name))]
        left = rejected.where(~waiting).unionByName(rejected.where(waiting).join(came, "league_id", "left_anti"))
        places[f"{name}_rejected"] = [write_part(left.unionByName(withdrawn) if gone else left, location, f"{name}_rejected")]

    kept = tables["divisions"].withColumn("failed_rules", F.array().cast("array<string>"))
    rows = kept.unionByName(tables["divisions_rejected"])
    judged = _rejudged_divisions(rows, raw["raw_divisions"], leagues, moved).checkpoint()
    passes, passed = F.size("failed_rules") == 0, F.size("was") == 0
    moves["divisions"] = tuple(judged.agg(F.count_if(passes & ~passed), F.count_if(~passes & passed)).first())
    # A division has one name, so its other columns tell its rows apart.
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in C.DIVISIONS.names if c != "division_name"]
    rest = rows.alias("a").join(judged.alias("b"), reduce(lambda x, y: x & y, same), "left_anti")
    divisions = rest.unionByName(judged.drop("was")).checkpoint()
    places["divisions"] = [write_part(divisions.where(passes).drop("failed_rules"), location, "divisions")]
    places["divisions_rejected"] = [write_part(divisions.where(~passes), location, "divisions_rejected")]

    publish(spark, location, places)
    tables = read_published(spark, location)
    counts = reduce(DataFrame.unionByName, [tables[f"{name}_rejected"].select(F.lit(name).alias("table_name")) for name in CURATED_ORDER])
    left = {row["table_name"]: row["count"] for row in counts.groupBy("table_name").count().collect()}
    return spark.createDataFrame(
        [(name, *moves[name], left.get(name, 0)) for name in CURATED_ORDER],
        "table_name string, readmitted_rows bigint, withdrawn_rows bigint, rejected_rows bigint",
    )


def readmit_quarantined_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish with the leagues that are not active, then add the active ones and readmit the rows that waited for them."""
    location = target or fresh_location(spark, "publication")
    raw = load_raw(spark, folder)
    early = raw["raw_leagues"].where(~F.coalesce("active", F.lit(False)))
    publish_curated({**raw, "raw_leagues": early}, location)
    return add_leagues(location, raw)
