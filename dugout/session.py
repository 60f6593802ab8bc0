"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: AQE re-plans joins and
# shuffle partition counts at runtime, and timestamps are read without a zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "dugout", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    named = spark.sparkContext.getCheckpointDir()
    if named:
        return named
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job outputs.

    The cluster names it in ``spark.checkpoint.dir``.  Where the session sets
    none, a local session uses a ``dugout`` folder under the SQL warehouse and
    registers it as the checkpoint folder; on a cluster that is an error,
    because the warehouse may be one machine's disk.
    """
    named = checkpoint_dir(spark)
    if named:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(named)
        return named.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    folder = os.path.join(warehouse, "dugout-work") if "://" not in warehouse else warehouse.rstrip("/") + "/dugout-work"
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread_for_compute(df, *cols):
    """Hash-spread rows over every core before CPU-heavy per-row work.

    AQE sizes partitions by bytes, so a few megabytes of distinct texts can
    end up in one task even when each row costs thousands of hash
    evaluations.  An explicit partition count is kept by AQE.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *cols)
