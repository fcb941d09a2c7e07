"""Session settings and the shared working folder.

Jobs that need room of their own (stream checkpoints, run lakes, lineage
cuts) take it under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only when that setting is unset, as on a
laptop or in tests, is a fresh local folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    app: str = "meterlake",
    shuffle_partitions: int = 8,
    rocksdb_state: bool = True,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time. Stream state (request de-duplication over the
    allowance, open windows) lives in RocksDB by default, so it can exceed
    executor memory; a checkpoint must keep the provider it was started with.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE).config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
        )
    return builder.getOrCreate()


class MissingSharedFolderError(RuntimeError):
    """A cluster session has no shared checkpoint folder to work in."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new local one only for a local master.

    On a cluster a machine-local folder would not be seen by the executors,
    so an unset ``spark.checkpoint.dir`` is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise MissingSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run under :func:`shared_dir`."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved as a reliable checkpoint in the shared folder.

    The result no longer depends on ``df``'s lineage, so it survives lost
    executors. It is kept in memory or on disk while the checkpoint is
    written, so the plan runs once rather than once to count and again to save.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint()
    finally:
        kept.unpersist()
