"""Reliable checkpointing to the cluster's shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextlib import ExitStack
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Opening a text file costs about as much as parsing this many bytes of it. Spark's default is 4 MB.
TEXT_OPEN_COST_BYTES = 2**15
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Spark's default 128 MB splits take so long to parse as text that most cores would sit idle waiting for stragglers.
TEXT_SPLIT_BYTES = 2**25

_materialized_dfs: WeakSet[DataFrame] = WeakSet()
_checkpoint_dir_lock = threading.Lock()
_file_split_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="hexbeat-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage, so that neither reuse nor executor loss triggers recomputation."""
    if df in _materialized_dfs:
        return df
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _materialized_dfs.add(checkpointed_df)
    return checkpointed_df


def with_fixed_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin the partitioning of a file scan so that it is identical on every read. No data is persisted.

    Spark otherwise recomputes file splits for every query, based on the number of cores available at the time.
    Unless the session configures a file open cost, small files are packed into tasks by size rather than by count.
    """
    spark = scan_df.sparkSession
    with _file_split_lock, ExitStack() as stack:
        for setting, size_bytes in (
            (OPEN_COST_SETTING, TEXT_OPEN_COST_BYTES),
            (SPLIT_SETTING, TEXT_SPLIT_BYTES),
        ):
            if spark.conf.get(setting, None) is None:
                spark.conf.set(setting, size_bytes)
                stack.callback(spark.conf.unset, setting)
        jrdd = scan_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            jrdd, scan_df._jdf.schema(), False
        ),
        spark,
    )
