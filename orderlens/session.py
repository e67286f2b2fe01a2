"""Session helpers: building a session for command-line runs and finding the
shared folder that jobs use for checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "orderlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    On a cluster the master, memory and shuffle sizing come from
    ``spark-submit``; the values here only fill in what is unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Streaming state (one entry per order id) lives in RocksDB on
               # local disk rather than on the executor heap.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder (HDFS, S3, ...) there; jobs keep their
    checkpoints and intermediate tables beneath it. A local session without
    one gets a fresh local folder; on a cluster that is an error, because
    executors would not see each other's files.
    """
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, conf_dir)
    spark.sparkContext.setCheckpointDir(conf_dir)
    return jsc.getCheckpointDir().get()


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder for tables a job writes.

    ``unique=True`` adds a fresh component so concurrent runs never collide.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None) or ensure_checkpoint_dir(spark)
    base = base.rstrip("/")
    if unique:
        parts = parts + (uuid.uuid4().hex,)
    return "/".join([base, "orderlens-work", *parts])
