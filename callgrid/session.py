"""Session helpers: shared scratch space and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry.  They are suggestions for
# callers building their own session; library functions never change a
# running session's configuration except where noted.
RECOMMENDED_CONF = {
    # Batch jobs run without the web UI; pass extra_conf to turn it on.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Zoneless wall-clock times need no zone, but pin it so that any
    # zoned value printed by Spark is unambiguous.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "callgrid", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Session setting: how many tasks parse export lines.  Unset, lines are parsed
# where they are read; set it for tables stored in few splits.
PARSE_TASKS = "spark.callgrid.parseTasks"


def parse_tasks(spark: SparkSession) -> int | None:
    value = spark.conf.get(PARSE_TASKS, None)
    return int(value) if value else None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the session uses for checkpoints and outputs.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the SparkContext).  Only a local-mode session without either gets a
    fresh temporary folder; a cluster session must name a shared folder,
    because a machine-local one would not be visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="callgrid-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the session's shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` once as Parquet and return a reader of the written files.

    Later steps start from the files, so a lost executor costs no more than its
    running tasks, and nothing upstream is computed twice.
    """
    path = fresh_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
