"""Spark session and shared working folders.

Jobs that write intermediate tables (loaders, streams, the end-to-end forecast)
put them under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting, so every executor sees them and a lost
executor can recompute from stored files instead of a long lineage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and shuffle sizes from
# runtime statistics, and session time is UTC so timestamps never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove reliable checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "courtside",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored intermediate tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one. Only a local session may go without: it gets a private
    folder. Elsewhere executors could not share such a folder, so a missing
    setting raises an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a session without a local SparkContext
            root = None
    if not root:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share "
                             f"(master is {master or 'unknown'})")
        root = tempfile.mkdtemp(prefix="courtside-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one run; Spark's
    writers create the folder on whatever file system it lies."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Compute ``df`` once, store it as Parquet in a fresh folder under the
    shared checkpoint root, and continue from the stored table.

    Used where several passes read the same intermediate result (quantiles,
    then bucket sizes, then ranks; season means, then formulas; a model fit,
    then scoring). Parquet keeps column pruning and size statistics for the
    readers, and the stored table cuts the lineage, so a lost executor re-reads
    files instead of recomputing from the raw feeds.
    """
    path = f"{new_workspace(df.sparkSession, purpose)}/table"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
