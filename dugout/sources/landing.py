"""Write-once table landing.

A landed table lives at a location folder.  Each write goes to a new attempt
folder inside it (``attempt-<time>-<id>``), and Spark's job commit writes the
``_SUCCESS`` marker there only after every file is in place.  A table is
*complete* when some attempt carries the marker; the earliest complete attempt
is the table, so a second write is skipped and the first contents stay.  An
unfinished attempt (a stopped job) counts as nothing: the next write lands a
new attempt beside it.  Nothing is ever deleted, and the same code works on
any Hadoop file system the cluster uses.

A *versioned* table is rewritten now and then.  Each version is a folder
``version-<number>-<id>``, and the highest complete one is current.  Readers
move to a new version at the moment its marker appears, and a stopped write
leaves the version before it current.  One job at a time writes versions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"
ATTEMPT_PREFIX = "attempt-"
VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _complete_folders(spark: SparkSession, location: str, prefix: str) -> list[str]:
    """Finished writes under ``location`` whose folder name starts with ``prefix``, by name."""
    fs, p = _fs(spark, location)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix))
    return [f"{location}/{name}" for name in names if path_exists(spark, f"{location}/{name}/{MARKER}")]


def complete_attempt(spark: SparkSession, location: str) -> str | None:
    """Folder holding the complete table at ``location``, or None."""
    location = location.rstrip("/")
    if path_exists(spark, f"{location}/{MARKER}"):
        return location
    return next(iter(_complete_folders(spark, location, ATTEMPT_PREFIX)), None)


def is_complete(spark: SparkSession, location: str) -> bool:
    """True when a finished table is at ``location``."""
    return complete_attempt(spark, location) is not None


def write_once(df: DataFrame, location: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` to ``location`` unless a complete table is already there.

    Returns True when this call wrote the table.
    """
    spark = df.sparkSession
    if is_complete(spark, location):
        return False
    attempt = f"{location.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    return True


def read_landed(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """Read the complete table at ``location``; raises if there is none.

    An empty table laid out by a column has no file to take its schema from; name it then.
    """
    folder = complete_attempt(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {location}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(folder)


def current_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the current version of the table at ``location``, or None."""
    return next(reversed(_complete_folders(spark, location.rstrip("/"), VERSION_PREFIX)), None)


def write_version(df: DataFrame, location: str) -> str:
    """Write ``df`` as the next version of the table at ``location``; returns its folder."""
    location, current = location.rstrip("/"), current_version(df.sparkSession, location)
    number = int(current.removeprefix(f"{location}/{VERSION_PREFIX}").split("-")[0]) + 1 if current else 1
    folder = f"{location}/{VERSION_PREFIX}{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """The current version of the table at ``location``; raises if there is none."""
    folder = current_version(spark, location)
    if folder is None:
        raise FileNotFoundError(f"no complete version of a table at {location}")
    return spark.read.parquet(folder)
