"""Streaming file sources over landing folders. Files must appear atomically, through a move or an upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hexbeat.sources.csv_records import read_text_lines
from hexbeat.sources.downloads import key_lines_by_file
from hexbeat.sources.tables import SCHEMAS

# A moved file keeps its old modification time, and by default Spark skips files a week older than the newest one.
UNLIMITED_FILE_AGE = "365000d"


def read_table_stream(
    spark: SparkSession, name: str, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``incidents`` or ``incident_updates`` table from Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(feed_dir)
    )


def read_download_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV downloads. A file is never split across micro-batches."""
    return key_lines_by_file(
        read_text_lines(_create_stream_reader(spark, files_per_batch), landing_dir)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Spark lists a batch's files with one task per file. Clone the session to lower that for this stream only.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        spark.sparkContext.defaultParallelism,
    )
    reader = session.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
