"""Session construction and the shared working folder.

Jobs that write intermediate or final tables put them below the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes written data with it.  Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private folders made for local sessions that name no checkpoint folder.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "meteolake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Timestamps are interpreted in UTC, adaptive execution re-plans joins and
    partition counts at run time, skewed join partitions are split, and
    streaming state (repeat removal, open windows) lives in RocksDB, which
    keeps large state off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local session a
    private folder is created and registered; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write need a shared folder")
    context_id = spark.sparkContext.applicationId
    if context_id not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="meteolake-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
        _LOCAL_ROOTS[context_id] = root
    return _LOCAL_ROOTS[context_id]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/meteolake/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of input table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    """Read one Parquet input table; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_for_parallelism(df):
    """Round-robin a batch DataFrame when its scan yields fewer partitions than cores.

    Large inputs arrive in many file splits and are left alone; a small
    landed table in one Parquet row group would otherwise put CPU-heavy
    per-row work (JSON parsing) into a single task.  Streams are returned
    unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
