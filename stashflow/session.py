"""Session helpers: a configured SparkSession and shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stashflow",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Times are handled in UTC; AQE re-plans joins and coalesces partitions at
    run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    It is the one set on the context or named by ``spark.checkpoint.dir``. Without
    either, a local session gets a new temporary folder; a cluster has no folder
    that all executors are known to share, so there it is an error.
    """
    context = spark.sparkContext
    held = context._jsc.sc().getCheckpointDir()
    if held.isDefined():
        return held.get()
    named = context.getConf().get("spark.checkpoint.dir", None)
    if not named:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("no shared folder: set spark.checkpoint.dir")
        named = tempfile.mkdtemp(prefix="stashflow-")
    context.setCheckpointDir(named)
    return context._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder.

    Jobs that write tables (loaders, streams) put them here when the caller
    gives no location. The folder is new for every call, so reruns never see
    each other's files.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/stashflow/{name}-{uuid.uuid4().hex[:12]}"
