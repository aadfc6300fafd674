"""Utilities for task execution and parallelism."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

TASK_BYTES = 128 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as intermediate arrays are many times larger than a batch."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` by ``keys`` to one partition per core, unless it is large enough for a full task per core.

    Otherwise, a few files would leave most cores idle, and many tiny files would each cost a task in every stage.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df
        if estimated_bytes >= n_cores * TASK_BYTES
        else df.repartition(n_cores, *keys)
    )


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently and wait for all, so small Spark jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
