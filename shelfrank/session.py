"""Spark session settings used by the jobs and the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution (runtime
# coalescing and skew splitting of shuffle partitions) and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (loan ids of the trailing window, counts, pools) can be
    # large: keep it in RocksDB, off the JVM heap, rather than in memory maps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shelfrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    It is the folder set with ``setCheckpointDir`` or named in
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets a
    folder of its own, which it keeps.
    """
    context = spark.sparkContext
    value = (context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
             or context.getConf().get("spark.checkpoint.dir", None))
    if value is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="shelfrank-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(value)
        value = context.getCheckpointDir()
    return value.rstrip("/")
