"""Session helpers: shared working folder and a local session for tests and tools."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local session with neither setting gets a fresh folder of its own; a cluster
    session without one is an error, since executors could not share a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def materialize(df: DataFrame, label: str = "frame") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    This cuts the lineage like ``checkpoint()`` (a lost executor re-reads the files
    instead of recomputing the plan) but stores columnar, compressed files, which is
    several times faster to write and read than a checkpointed RDD. The folder is
    deleted when the session's JVM ends, or by ``discard``.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.stored_at = folder
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete the files of frames from ``materialize`` that nothing will read again, and free the
    shuffle files of finished steps."""
    for df in stored:
        df.stored_at.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(df.stored_at, True)
    if stored:
        free_shuffles(stored[0].sparkSession)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once a step's objects are collected, so both collectors run here; a job of many
    steps then needs the disk of its largest step.
    """
    gc.collect()
    spark._jvm.System.gc()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name unique to one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, job: str) -> str:
    """The folder of the tables that each run of a job replaces, the same for every session
    with the same ``spark.checkpoint.dir``."""
    return f"{(spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)).rstrip('/')}/tables/{job}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A single-machine session with adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
