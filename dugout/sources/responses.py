"""Landed API responses: classify, pick, decode and audit them.

A response table holds one row per HTTP response landed:
``response_id, dataset, endpoint, season, sport_id, page_offset, status,
fetched_at, body``.  A response is *accepted* when its status is 200 and its
body is a JSON object whose ``endpoint`` key holds an array (possibly empty).
White space around the object is allowed; any other text is not.  An object
that repeats a key is malformed, since readers disagree on which value counts.
Every other response gets exactly one rejection reason.

Bodies are parsed once into Spark's VARIANT type; records stay VARIANT values
until a job reads typed fields from them, so no per-row Python runs here.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.json import json_int, json_kind, json_text
from dugout.functions.numbers import parse_signed_int
from dugout.session import shared_dir

# Columns that identify one request; nulls compare equal.
REQUEST_KEY = ("dataset", "season", "sport_id", "page_offset")

# Rejection reasons, in the order they are tested.
REASONS = ("status", "no_body", "malformed", "missing_key", "null_records")


def request_key() -> Column:
    """The request key as one struct; struct equality and grouping are null-safe."""
    return F.struct(*[F.col(c) for c in REQUEST_KEY])


def spread(responses: DataFrame) -> DataFrame:
    """Spread responses over every core before parsing when they arrive in fewer partitions.

    A landed response file can be a single split; parsing its bodies in one
    task would leave the cluster idle.  A large table already arrives in many
    splits and is left as it is, with no extra shuffle.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if not responses.isStreaming and responses.rdd.getNumPartitions() < cores:
        return responses.repartition(cores)
    return responses


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``records`` (array<variant>)."""
    responses = spread(responses)
    # The parser stops at the end of the first value, so the body is parsed as a member of a wrapper whose
    # other member is the body's checksum.  Text after the body breaks the wrapper, adds a member to it, or
    # closes it before a checksum that this text would have to know.
    seal = F.crc32("body")
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit(',"seal":'), seal, F.lit("}")))
    pair = F.try_variant_get(wrapped, "$", "map<string,variant>")
    whole = (F.size(pair) == 2) & (F.try_variant_get(wrapped, "$.seal", "bigint") == seal)
    # Only a JSON object casts to a map.
    df = responses.withColumn("_members", F.when(whole, F.try_variant_get(wrapped, "$.body", "map<string,variant>")))
    # The endpoint differs per row, so the key lookups take it as a column.
    has_key = F.expr("map_contains_key(_members, endpoint)")
    records = F.expr("try_cast(element_at(_members, endpoint) AS array<variant>)")
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("_members").isNull(), "malformed")
        .when(~has_key, "missing_key")
        .when(records.isNull(), "null_records")
    )
    # The outcome leaves through a one-row generator: filters on it then stay
    # above the parse instead of being pushed down and re-parsing each body.
    outcome = F.struct(reason.alias("reason"), F.when(reason.isNull(), records).alias("records"))
    return df.select(*responses.columns, F.inline(F.array(outcome)))


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted responses with their ``records`` array."""
    return classify(responses).where(F.col("reason").isNull()).drop("reason")


def rejected(responses: DataFrame) -> DataFrame:
    """One row per response that is not accepted, with its first failing reason."""
    return (
        classify(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "dataset", "status", "reason")
    )


def _pick_per_key(acc: DataFrame, earliest: bool) -> DataFrame:
    """Accepted rows that win their request key.

    The winner is found by a grouped min/max over narrow columns (partial
    aggregation copes with a hot key).  Bodies are then filtered by an anti
    join with the losers, the superseded retries: a narrow set of ids that is
    usually small enough for AQE to broadcast, so bodies are not shuffled.
    """
    order = F.struct("fetched_at", "response_id")
    pick = F.min(order) if earliest else F.max(order)
    # Both uses of the narrow rows read this copy instead of parsing every body again.
    shared_dir(acc.sparkSession)
    narrow = acc.select(*REQUEST_KEY, "fetched_at", "response_id").checkpoint(eager=True)
    winners = narrow.groupBy(*REQUEST_KEY).agg(pick.alias("w")).select(F.col("w.response_id").alias("response_id"))
    losers = narrow.select("response_id").join(winners, "response_id", "left_anti")
    return acc.join(losers, "response_id", "left_anti")


def first_accepted(responses: DataFrame) -> DataFrame:
    """Per request key, the accepted response fetched first (then lowest id)."""
    return _pick_per_key(accepted(responses), earliest=True)


def latest_accepted(responses: DataFrame) -> DataFrame:
    """Per request key, the accepted response fetched last (then highest id)."""
    return _pick_per_key(accepted(responses), earliest=False)


def explode_records(acc: DataFrame, keep: Sequence[str] = ("response_id", "dataset")) -> DataFrame:
    """One row per array element: ``keep`` columns, ``record_index`` and ``record``."""
    return acc.select(*keep, F.posexplode("records").alias("record_index", "record"))


def decode(responses: DataFrame) -> DataFrame:
    """Every accepted response's records, repeats included, with the record id."""
    return explode_records(accepted(responses)).select(
        "response_id",
        "dataset",
        F.col("record_index").cast("int").alias("record_index"),
        json_int("record", "id").alias("record_id"),
    )


def current_per_request(responses: DataFrame) -> DataFrame:
    """Per request key: the latest accepted response, attempts and accepted counts.

    The latest is by ``fetched_at`` (ties: highest response id), never by
    arrival, so a late-landing older fetch does not replace a newer one.
    """
    flagged = classify(responses).select(*REQUEST_KEY, "response_id", "fetched_at", F.col("reason").isNull().alias("ok"))
    latest = F.max(F.when(F.col("ok"), F.struct("fetched_at", "response_id")))
    return (
        flagged.groupBy(*REQUEST_KEY)
        .agg(latest.alias("w"), F.count(F.lit(1)).alias("attempts"), F.count_if("ok").alias("accepted"))
        .where(F.col("accepted") > 0)
        .select(
            *REQUEST_KEY,
            F.col("w.response_id").alias("response_id"),
            F.col("w.fetched_at").alias("fetched_at"),
            "attempts",
            "accepted",
        )
    )


def upsert_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge newly seen accepted responses into a current-response table.

    Both sides carry the request key, ``response_id`` and ``fetched_at``.  A
    key keeps the row with the latest ``fetched_at`` (ties: highest id), so an
    older fetch landing late never replaces the current one.
    """
    cols = [*REQUEST_KEY, "response_id", "fetched_at"]
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return (
        both.groupBy(*REQUEST_KEY)
        .agg(F.max(F.struct("fetched_at", "response_id")).alias("w"))
        .select(*REQUEST_KEY, F.col("w.response_id").alias("response_id"), F.col("w.fetched_at").alias("fetched_at"))
    )


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per (dataset, season): requests, attempts, accepted requests, failures, fetch window."""
    flagged = classify(responses).select(*REQUEST_KEY, "fetched_at", F.col("reason").isNull().alias("ok"))
    key = request_key()
    return flagged.groupBy("dataset", "season").agg(
        F.count_distinct(key).alias("requests"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.when(F.col("ok"), key)).alias("accepted_requests"),
        F.count_if(~F.col("ok")).alias("failed_attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def wanted_requests(spark: SparkSession, plan: Iterable[tuple[str, int | None, int | None]]) -> DataFrame:
    """A table of wanted requests from (dataset, season, sport_id) triples."""
    schema = T.StructType(
        [
            T.StructField("dataset", T.StringType()),
            T.StructField("season", T.IntegerType()),
            T.StructField("sport_id", T.LongType()),
        ]
    )
    return spark.createDataFrame(list(plan), schema)


def pending(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """Requests still to fetch.

    Wanted requests that no accepted response matches on (dataset, season,
    sport_id), with a null page offset; plus every request key that was
    tried but never accepted.
    """
    flagged = classify(responses).select(*REQUEST_KEY, F.col("reason").isNull().alias("ok"))
    short_key = F.struct("dataset", "season", "sport_id").alias("k")
    done = flagged.where("ok").select(short_key).distinct()
    missing = (
        wanted.select("dataset", "season", "sport_id", short_key)
        .join(done, "k", "left_anti")
        .select("dataset", "season", "sport_id", F.lit(None).cast("bigint").alias("page_offset"))
    )
    never = (
        flagged.groupBy(*REQUEST_KEY)
        .agg(F.count_if("ok").alias("n_ok"))
        .where(F.col("n_ok") == 0)
        .select(*REQUEST_KEY)
    )
    return missing.unionByName(never).distinct()


def body_size_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """q50/q90/q99 of accepted body sizes (code points) per dataset.

    ``percentile_approx`` keeps a mergeable summary per partition, so the
    estimate is one pass; its rank error is at most 1/accuracy and every
    returned value is a size that occurs.
    """
    sizes = accepted(responses).select("dataset", F.char_length("body").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (
        sizes.groupBy("dataset")
        .agg(q.alias("q"))
        .select(
            "dataset",
            F.col("q")[0].cast("int").alias("q50"),
            F.col("q")[1].cast("int").alias("q90"),
            F.col("q")[2].cast("int").alias("q99"),
        )
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Per (dataset, flattened field): records, season range and JSON kinds.

    Nested objects flatten to dotted paths and arrays are leaves.  An
    element's season is its own ``season`` value (integer or digit text),
    else the response's.  The flattening explodes one object level at a time,
    checkpointing each level, and stops at the first level with no objects left.
    """
    elements = explode_records(accepted(responses), keep=("dataset", "season")).select(
        "dataset",
        F.coalesce(parse_signed_int(json_text("record", "season")).try_cast("int"), F.col("season")).alias("season"),
        "record",
    )
    level = (
        elements.where(json_kind("record") == "object")
        .select("dataset", "season", F.explode(F.col("record").try_cast("map<string,variant>")).alias("field", "value"))
        .withColumn("kind", json_kind("value"))
    )
    shared_dir(responses.sparkSession)
    leaves = []
    while True:
        # Each level is written to the checkpoint folder once; its leaves and
        # the objects expanded into the next level both read it.
        level = level.checkpoint(eager=True)
        leaves.append(level.where(F.col("kind") != "object"))
        nested = level.where(F.col("kind") == "object")
        if nested.isEmpty():
            break
        level = nested.select(
            "dataset",
            "season",
            F.explode(F.col("value").try_cast("map<string,variant>")).alias("child", "value"),
            "field",
        ).select(
            "dataset",
            "season",
            F.concat_ws(".", "field", "child").alias("field"),
            "value",
            json_kind("value").alias("kind"),
        )
    flat = leaves[0]
    for more in leaves[1:]:
        flat = flat.unionByName(more)
    present = F.col("kind") != "null"
    return flat.groupBy("dataset", "field").agg(
        F.count_if(present).alias("records"),
        F.min(F.when(present, F.col("season"))).alias("first_season"),
        F.max(F.when(present, F.col("season"))).alias("last_season"),
        F.array_sort(F.collect_set(F.when(present, F.col("kind")))).alias("kinds"),
    )
