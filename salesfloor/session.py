"""Session and scratch-folder helpers.

Jobs never change session settings.  The only thing they need from the
session is a shared scratch folder for checkpoints, staged files and written
intermediate tables.  That folder is the cluster's ``spark.checkpoint.dir``;
only a local session without one gets a private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "salesfloor", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits the partitions of hot callers.  Streaming state
    (one entry per sale or call id for the de-duplicating streams) is kept in
    RocksDB on local disk rather than on the executor heap, with changelog
    checkpointing so each batch uploads only its changes.  The time zone is
    pinned to UTC for display; the jobs themselves compute calendar fields
    independently of it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the master is local, a private folder is made and
    registered, which is what a test or a laptop run wants.  On a cluster an
    unset folder is an error, because a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="salesfloor-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    It cuts the lineage: a lost executor does not bring earlier stages back,
    and several uses of the result do not compute it again.  Spark can also
    split a hot key in a join with the result, which it cannot do when that
    side of the join is itself a join or an aggregate.
    """
    spark = df.sparkSession
    folder = work_dir(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
