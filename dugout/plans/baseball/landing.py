"""Response and landing jobs: decode, quarantine, audit, extract and land raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.baseball import raw
from dugout.session import fresh_location, shared_dir
from dugout.sources import responses as R
from dugout.sources.extract import scoped_records, typed_columns
from dugout.sources.fields import land_fields
from dugout.sources.landing import current_version, read_current, read_landed, write_once, write_version
from dugout.sources.revisions import revisions
from dugout.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def decode_responses(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One row per record of every accepted response, repeats kept, with the record id.

    Responses that are not accepted are written, with the reason, to
    ``quarantine`` or else to a new location under the shared folder.
    """
    write_once(R.rejected(responses(spark, folder)), quarantine or fresh_location(spark, "rejected_responses"))
    return R.decode(responses(spark, folder))


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot be decoded, each with its first failing reason."""
    return R.rejected(responses(spark, folder))


def latest_response_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """The current accepted response per request key, with attempt and acceptance counts."""
    return R.current_per_request(responses(spark, folder))


def response_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, attempts, failures and fetch window per dataset and season."""
    return R.fetch_audit(responses(spark, folder))


def wanted(spark: SparkSession) -> DataFrame:
    """Every request a full extract makes at default parameters."""
    plan: list[tuple[str, int | None, int | None]] = [("sports", None, None)]
    plan += [("sports", None, s) for s in raw.EXTRA_SPORT_IDS]
    plan += [("leagues", None, None), ("seasons", None, None)]
    plan += [("divisions", y, None) for y in raw.DIVISION_YEARS]
    plan += [("teams", y, None) for y in raw.TEAM_YEARS]
    return R.wanted_requests(spark, plan)


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests still to fetch: wanted with no accepted response, and keys tried but never accepted."""
    return R.pending(responses(spark, folder), wanted(spark))


def raw_schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and flattened field: records, season range and JSON kinds."""
    return R.schema_drift(responses(spark, folder))


def approx_body_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail sizes of accepted response bodies per dataset."""
    return R.body_size_quantiles(responses(spark, folder))


def _landed(spark: SparkSession, df: DataFrame, label: str, target: str | None) -> DataFrame:
    """The complete table at ``target``, written first if there is none; without a target, at a new location."""
    location = target or fresh_location(spark, label)
    write_once(df, location)
    return read_landed(spark, location)


def extract_sports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the raw sports table and read it back."""
    return _landed(spark, raw.extract_sports(responses(spark, folder)), "raw_sports", target)


def extract_leagues(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the raw league listing and read it back."""
    return _landed(spark, raw.extract_leagues(responses(spark, folder)), "raw_leagues", target)


def extract_divisions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land raw division snapshots for 1963-2026 and read them back."""
    return _landed(spark, raw.extract_divisions(responses(spark, folder)), "raw_divisions", target)


def extract_seasons(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land raw league-season calendars for 1894-2026 and read them back."""
    return _landed(spark, raw.extract_seasons(responses(spark, folder)), "raw_seasons", target)


def extract_teams(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land raw team snapshots for 1871-2026 and read them back."""
    return _landed(spark, raw.extract_teams(responses(spark, folder)), "raw_teams", target)


def field_limited_read(spark: SparkSession, folder: str) -> DataFrame:
    """Team snapshots at default scope, reading only the named team fields."""
    return raw.extract_teams(responses(spark, folder), columns=raw.LIMITED_TEAMS_COLUMNS)


def land_all(responses_df: DataFrame, target: str) -> DataFrame:
    """Land every raw table not already complete under ``target``; safe to rerun after a stop.

    Tables are built in the order sports, leagues, divisions, seasons, teams
    and each is marked complete only by its own finished write.  Returns
    ``dataset, written, row_count`` (rows of the complete table now there).
    """
    spark = responses_df.sparkSession
    target = target.rstrip("/")
    written: dict[str, bool] = {}
    parts = []
    for dataset in raw.DATASETS:
        location = f"{target}/{dataset}"
        written[dataset] = write_once(raw.extract(responses_df, dataset), location)
        parts.append(read_landed(spark, location).select(F.lit(dataset).alias("dataset")))
    landed = parts[0]
    for more in parts[1:]:
        landed = landed.unionByName(more)
    # One job counts every landed table; an empty table has no group and counts 0.
    counts = {r["dataset"]: r["n"] for r in landed.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(ds, written[ds], counts.get(ds, 0)) for ds in raw.DATASETS]
    return spark.createDataFrame(rows, "dataset string, written boolean, row_count bigint")


def extract_all_datasets(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land all five raw tables under ``target``, skipping complete ones; without one, in a new shared folder."""
    return land_all(responses(spark, folder), target or fresh_location(spark, "raw"))


def land_every_field(responses_df: DataFrame, target: str) -> DataFrame:
    """Land one table per dataset with every field its records carry, at ``<target>/<dataset>``.

    Returns ``dataset, row_count, field_names, filled_values``.
    """
    rows = []
    for dataset in raw.DATASETS:
        records = scoped_records(responses_df, dataset, *raw.default_scope(dataset)).select("record")
        names, row_count, filled = land_fields(records, f"{target.rstrip('/')}/{dataset}")
        rows.append((dataset, row_count, names, filled))
    return responses_df.sparkSession.createDataFrame(rows, "dataset string, row_count bigint, field_names array<string>, filled_values bigint")


def land_all_fields(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each dataset with all fields that come and go over the years, under ``target`` or a new shared folder."""
    return land_every_field(responses(spark, folder), target or fresh_location(spark, "all_fields"))


def response_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the source added, removed or altered between successive fetches of one request."""
    return revisions(responses(spark, folder))


def _contents(table: DataFrame) -> Column:
    """Aggregate that tells groups of rows apart by their values in the columns of ``table``, whatever their order.

    The number of rows and the sum of their 64-bit hashes.  Nulls leave a hash
    as it is, so where they stand is hashed too.
    """
    values = [F.col(f.name).cast(f.dataType) for f in table.schema]
    row = F.xxhash64(*values, *[value.isNull() for value in values])
    return F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")))


def changed_team_seasons(landed: DataFrame, rows: DataFrame) -> DataFrame:
    """``id, season, _source``: team seasons whose rows from the latest source are not those landed, and that source."""
    key = ["id", "season"]
    offered = rows.groupBy(*key, "_source").agg(_contents(landed).alias("new"))
    latest = offered.groupBy(*key).agg(F.max_by(F.struct("_source", "new"), "_source").alias("w")).select(*key, "w.*")
    present = landed.groupBy(*key).agg(_contents(landed).alias("old"))
    return latest.join(present, key, "left").where(~F.col("new").eqNullSafe(F.col("old"))).select(*key, "_source")


def refresh(location: str, responses_df: DataFrame, first: DataFrame | None = None) -> bool:
    """Bring the team snapshots at ``location`` up to date with newer team responses; True if anything changed.

    Where no table is there yet, ``first`` is the one to start from, and it is
    landed with the newer rows already in it.

    For each team and season, the rows of the accepted response fetched last
    (ties: highest id) replace all landed ones.  Other landed rows stay as
    they are.  Elements without an integer id or season are written to
    ``<location>/rejected``, by refresh.  The table is versioned: readers see
    the old one until the new one is complete, and responses that bring
    nothing new write nothing.
    """
    spark = responses_df.sparkSession
    new = first is not None and current_version(spark, location) is None
    landed = first if new else read_current(spark, location)
    acc = R.accepted(responses_df.where(F.col("dataset") == "teams"))
    shared_dir(spark)
    records = R.explode_records(acc, keep=("response_id", "fetched_at"))
    # Columns compress far better in a Parquet file than in a checkpoint's rows.
    decoded = fresh_location(spark, "decoded_teams")
    records.select(F.struct("fetched_at", "response_id").alias("_source"), "record_index", *typed_columns(raw.TEAMS_FIELDS)).write.parquet(decoded)
    rows = spark.read.parquet(decoded)
    keyed = F.col("id").isNotNull() & F.col("season").isNotNull()
    rejected = rows.where(~keyed)
    if not rejected.isEmpty():
        write_version(rejected.select("_source.response_id", "record_index", *landed.columns), f"{location.rstrip('/')}/rejected")
    key = ["id", "season"]
    # Whole rows move only for team seasons that differ.
    changed = changed_team_seasons(landed, rows.where(keyed)).checkpoint()
    if changed.isEmpty() and not new:
        return False
    newer = rows.join(changed, [*key, "_source"], "left_semi").select(*landed.columns)
    write_version(landed.join(changed, key, "left_anti").select(*landed.columns).unionByName(newer), location)
    return True


def refresh_team_snapshots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The team snapshots at ``target``, landed from ``raw_teams`` at first, with newer responses applied."""
    location = target or fresh_location(spark, "team_snapshots")
    refresh(location, responses(spark, folder), read_table(spark, folder, "raw_teams"))
    return read_current(spark, location)


def write_once_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw_teams, try a second write of season 2026 only, and read back what stayed."""
    table = read_table(spark, folder, "raw_teams")
    location = fresh_location(spark, "raw_teams")
    write_once(table, location)
    write_once(table.where(F.col("season") == 2026), location)
    return read_landed(spark, location)
