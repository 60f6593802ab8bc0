"""Streaming response jobs: decode, quarantine, current response, hourly status counts.

Responses are read as a file stream in arrival order.  Every job keeps a
streaming checkpoint under its sink folder, so a restart resumes after the
last committed batch.  Sinks are exactly-once without deleting anything:

* the quarantine is a Parquet file sink, whose commit log already is;
* ``foreachBatch`` sinks write each batch's output once to a folder named by
  the batch id (a replayed batch finds it complete and skips it).  Keys
  already decoded and current responses are written as the changes of each
  batch; the hourly counts, which stay small, as one whole version per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.session import fresh_location
from dugout.sources import responses as R
from dugout.sources.landing import _fs, complete_attempt, is_complete, read_landed, write_once
from dugout.sources.tables import table_path

BATCH_PREFIX = "batch-"


def response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses under ``path`` (a Parquet file or folder) as a stream.

    A file stream watches a folder; a single landed file is watched through a
    glob that matches only that file.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = _fs(spark, path)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _batch_location(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_PREFIX}{batch_id:012d}"


def complete_batches(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Folders of complete per-batch outputs under ``root`` (ids below ``before``), in batch order."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith(BATCH_PREFIX):
            continue
        batch = int(name[len(BATCH_PREFIX) :])
        if before is not None and batch >= before:
            continue
        folder = complete_attempt(spark, f"{root}/{name}")
        if folder is not None:
            found.append((batch, folder))
    return [folder for _, folder in sorted(found)]


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    folders = complete_batches(spark, root, before)
    return spark.read.parquet(*folders) if folders else None


def _latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    folders = complete_batches(spark, root, before)
    return spark.read.parquet(folders[-1]) if folders else None


def _run(stream: DataFrame, sink: str, write: Callable[[DataFrame, int], None] | None = None, mode: str = "append") -> None:
    writer = stream.writeStream.option("checkpointLocation", f"{sink}/_checkpoint").outputMode(mode)
    if write is None:
        query: StreamingQuery = writer.format("parquet").option("path", f"{sink}/data").trigger(availableNow=True).start()
    else:
        query = writer.foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


# --- quarantine ---------------------------------------------------------------------


def run_rejected(stream: DataFrame, sink: str) -> None:
    """Append every response that cannot be decoded, with its reason, to ``<sink>/data``."""
    _run(R.rejected(stream), sink)


def read_rejected(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/data")


def stream_rejected_responses(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stream the landed responses through the quarantine and read back the result.

    A ``sink`` used before resumes after the responses it has seen.
    """
    sink = sink or fresh_location(spark, "stream-rejected")
    run_rejected(response_stream(spark, table_path(folder, "api_responses")), sink)
    return read_rejected(spark, sink)


# --- decode once per request key ------------------------------------------------------


def _decode_batch(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keys_root, records_root = f"{sink}/keys", f"{sink}/records"
        if is_complete(spark, _batch_location(keys_root, batch_id)) and is_complete(
            spark, _batch_location(records_root, batch_id)
        ):
            return
        acc = R.accepted(batch)
        key = R.request_key()
        winners = acc.groupBy(key.alias("k")).agg(F.min("response_id").alias("response_id"))
        seen = read_batches(spark, keys_root, before=batch_id)
        if seen is not None:
            winners = winners.join(seen.select("k"), "k", "left_anti")
        # Each batch writes only the keys that it is the first to decode.
        write_once(winners, _batch_location(keys_root, batch_id))
        chosen = read_landed(spark, _batch_location(keys_root, batch_id)).select("response_id")
        records = R.explode_records(acc.join(chosen, "response_id", "left_semi"), keep=("response_id", "dataset", "season"))
        out = records.select(
            "response_id",
            "dataset",
            "season",
            F.col("record_index").cast("int").alias("record_index"),
            R.json_int("record", "id").alias("record_id"),
        )
        write_once(out, _batch_location(records_root, batch_id))

    return write


def run_decode(stream: DataFrame, sink: str) -> None:
    """Decode the first accepted response of each request key, once, into ``<sink>/records``."""
    _run(stream, sink, _decode_batch(sink))


def read_decoded(spark: SparkSession, sink: str) -> DataFrame:
    records = read_batches(spark, f"{sink}/records")
    if records is None:
        return spark.createDataFrame([], "response_id bigint, dataset string, season int, record_index int, record_id bigint")
    return records


def stream_decode_responses(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stream the landed responses through the once-per-key decoder and read back the records.

    A ``sink`` used before resumes after the responses it has seen.
    """
    sink = sink or fresh_location(spark, "stream-decode")
    run_decode(response_stream(spark, table_path(folder, "api_responses")), sink)
    return read_decoded(spark, sink)


# --- current response per request key ---------------------------------------------------

CURRENT_SCHEMA = "dataset string, season int, sport_id bigint, page_offset bigint, response_id bigint, fetched_at timestamp_ntz"


def _upsert_batch(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = f"{sink}/current"
        if is_complete(spark, _batch_location(root, batch_id)):
            return
        incoming = R.accepted(batch).select(*R.REQUEST_KEY, "response_id", "fetched_at")
        nothing = spark.createDataFrame([], CURRENT_SCHEMA)
        write_once(R.upsert_current(nothing, incoming), _batch_location(root, batch_id))

    return write


def run_current(stream: DataFrame, sink: str) -> None:
    """Write each batch's current accepted response per request key under ``<sink>/current``.

    A batch reads no earlier state; reading merges the batches by request key.
    """
    _run(stream, sink, _upsert_batch(sink))


def read_current(spark: SparkSession, sink: str) -> DataFrame:
    nothing = spark.createDataFrame([], CURRENT_SCHEMA)
    changes = read_batches(spark, f"{sink}/current")
    return nothing if changes is None else R.upsert_current(nothing, changes)


def stream_latest_response_per_request(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stream the landed responses into the current-response table and read its final state.

    A ``sink`` used before resumes after the responses it has seen.
    """
    sink = sink or fresh_location(spark, "stream-current")
    run_current(response_stream(spark, table_path(folder, "api_responses")), sink)
    return read_current(spark, sink)


# --- hourly status counts -------------------------------------------------------------------


def hourly_status(stream: DataFrame) -> DataFrame:
    """Responses per fetch hour (by ``fetched_at``, not arrival) and status.

    No watermark: a late response still counts in its own hour.  The state
    holds one count per (hour, status), which stays small.
    """
    return (
        stream.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("responses"))
        .select(F.col("w.start").alias("window_start"), "status", "responses")
    )


def _snapshot_batch(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, _batch_location(f"{sink}/counts", batch_id))

    return write


def run_hourly_status(stream: DataFrame, sink: str) -> None:
    """Keep the full hourly counts table, one complete version per batch, under ``<sink>/counts``."""
    _run(hourly_status(stream), sink, _snapshot_batch(sink), mode="complete")


def read_hourly_status(spark: SparkSession, sink: str) -> DataFrame:
    counts = _latest_version(spark, f"{sink}/counts")
    return counts if counts is not None else spark.createDataFrame([], "window_start timestamp_ntz, status int, responses bigint")


def stream_fetch_status_by_hour(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Stream the landed responses into hourly status counts and read the final counts.

    A ``sink`` used before resumes after the responses it has seen.
    """
    sink = sink or fresh_location(spark, "stream-hourly")
    run_hourly_status(response_stream(spark, table_path(folder, "api_responses")), sink)
    return read_hourly_status(spark, sink)
