"""Parquet folders in Spark's bucketed layout, which can be joined on the bucket column without a shuffle.

Spark only reads bucketing metadata from its catalog. A folder is therefore registered as an external table, which
does not own its files, just long enough to write or open it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.storage.files import Folder

# Target bucket size. Each bucket is sorted by a single task.
ROWS_PER_BUCKET = 250_000


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return a bucket count that keeps buckets small and uses every core, capped at the session's maximum."""
    target_count = max(
        n_rows // ROWS_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bucket_id(value: Column, n_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to ``value``, which must have the same type as the stored column."""
    return F.pmod(F.hash(value), n_buckets)


def write_buckets(df: DataFrame, folder: str, column: str, n_buckets: int) -> None:
    """Write a new folder with one file per bucket, sorted by ``column``."""
    writer = (
        df.repartition(n_buckets, column)
        .write.bucketBy(n_buckets, column)
        .sortBy(column)
    )
    with _temporary_table(df.sparkSession, folder) as (name, location):
        writer.saveAsTable(name, format="parquet", path=location)


def read_buckets(
    spark: SparkSession,
    folder: str,
    schema: str,
    column: str,
    n_buckets: int,
    bucket_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Read a folder written by ``write_buckets``. If ``bucket_ids`` is given, only those buckets' files are opened."""
    file_glob = (
        "*"
        if bucket_ids is None
        else "*_{" + ",".join(f"{bucket:05d}" for bucket in bucket_ids) + "}.*"
    )
    with _temporary_table(spark, folder) as (name, location):
        layout = (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {n_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (pathGlobFilter :files) {layout} LOCATION :location",
            {"files": file_glob, "location": location},
        )
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the folder's absolute path, and drop the table on exit.

    A relative path would be resolved against the warehouse directory.
    """
    name = f"spark_catalog.default.hexbeat_{uuid.uuid4().hex}"
    try:
        yield name, unquote(Folder(spark, folder).uri)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
