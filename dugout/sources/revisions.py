"""What the source changed between successive fetches of the same request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.json import json_int
from dugout.session import shared_dir
from dugout.sources.fields import comparable, with_leaves
from dugout.sources.responses import REQUEST_KEY, accepted, explode_records

#: Fields that tell records apart, and so are never reported as changed.
RECORD_KEY = ("id", "season")


def successive(responses: DataFrame) -> DataFrame:
    """``response_id, previous_response_id, dataset`` of accepted responses that follow another of their request."""
    order = Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at", "response_id")
    narrow = accepted(responses).select(*REQUEST_KEY, "fetched_at", "response_id")
    previous = narrow.withColumn("previous_response_id", F.lag("response_id").over(order))
    return previous.where(F.col("previous_response_id").isNotNull()).select("response_id", "previous_response_id", "dataset")


def revisions(responses: DataFrame) -> DataFrame:
    """Records added, removed or changed from each accepted response to the next of the same request.

    Records are matched by id and season (null where these are no integers).
    A field has changed when the set of its values in the matched records has;
    missing fields equal null ones.  Returns ``response_id,
    previous_response_id, dataset, record_id, record_season, change,
    changed_fields``.
    """
    shared_dir(responses.sparkSession)
    pairs = successive(responses).checkpoint()
    # A response is the newer one of one pair and the older one of another, at most.
    sides = pairs.select("response_id", F.col("response_id").alias("pair"), F.lit(True).alias("newer")).unionByName(
        pairs.select(F.col("previous_response_id").alias("response_id"), F.col("response_id").alias("pair"), F.lit(False).alias("newer"))
    )
    compared = responses.join(sides.select("response_id").distinct(), "response_id", "left_semi")
    records = explode_records(accepted(compared), keep=("response_id",)).select(
        "response_id", json_int("record", "id").alias("record_id"), json_int("record", "season").alias("record_season"), "record"
    )
    said = F.filter("leaves", lambda leaf: ~F.is_variant_null(leaf["value"]) & ~leaf["path"].isin(*RECORD_KEY))
    values = F.transform(said, lambda leaf: F.struct(leaf["path"].alias("path"), comparable(leaf["value"]).alias("text")))
    # A record without any value still counts as present, by a row without a path.
    present = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("text")))
    held = with_leaves(records).select("response_id", "record_id", "record_season", F.inline(F.concat(present, values)))
    record = ["pair", "record_id", "record_season"]
    value = held.join(sides, "response_id").groupBy(*record, "path", "text").agg(F.bool_or("newer").alias("now"), F.bool_or(~F.col("newer")).alias("before"))
    differs = F.when(F.col("now") != F.col("before"), F.col("path"))
    found = value.groupBy(*record).agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"), F.array_sort(F.collect_set(differs)).alias("fields"))
    change = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").when(F.size("fields") > 0, "changed")
    return (
        found.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(pairs.withColumnRenamed("response_id", "pair"), "pair")
        .select(
            F.col("pair").alias("response_id"), "previous_response_id", "dataset", "record_id", "record_season", "change",
            F.when(F.col("change") == "changed", F.col("fields")).alias("changed_fields"),
        )
    )
