"""Read downloaded releases: CSV files named ``<file id>_<release date>_<publisher>.csv`` in a landing directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexbeat.functions.dates import parse_date
from hexbeat.plans.lineage import materialize
from hexbeat.sources.csv_records import (
    compute_split_metadata,
    add_split_keys,
    read_text_lines,
    parse_records,
)
from hexbeat.sources.landing import (
    SIDECAR_EXTENSION,
    scan_binary_files,
    resolve_file_names,
    try_url_decode,
    filter_by_extension,
)
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS

FILES_SCHEMA = "file_id bigint, publisher string, released_on date"
RELEASE_COLUMNS = ["file_id", "publisher", "released_on"]
# New file IDs are bucketed modulo this number, so that loaded files can be pruned without listing every ID.
MAX_FILES_PER_ID = 4096

_FILE_NAME_PATTERN = r"\A(-?\d+)_(\d{4}-\d\d-\d\d)_(.*)\.csv\z"


@dataclass(frozen=True)
class Downloads:
    """Downloaded files whose headers have been read. Their records are parsed lazily.

    ``splits`` has the ``FILES_SCHEMA`` columns plus the ``csv_records.compute_split_metadata`` columns for ``lines``,
    which are null for an empty file. ``misnamed`` has the ``name`` and ``reason`` of each file rejected for its name.
    """

    lines: DataFrame
    splits: DataFrame
    misnamed: DataFrame

    @classmethod
    def parse(cls, lines_df: DataFrame, listing_df: DataFrame) -> Downloads:
        """Parse ``key_lines_by_file`` output for only the files in ``listing_df``, a subset of ``list_downloads``."""
        valid_files_df = listing_df.filter("fault IS NULL").select(
            "file", *RELEASE_COLUMNS
        )
        splits_df = materialize(
            valid_files_df.join(compute_split_metadata(lines_df), "file", "left")
        )
        misnamed_df = listing_df.filter("fault IS NOT NULL").select(
            try_url_decode(F.col("file_name")), "fault"
        )
        return cls(lines_df, splits_df, misnamed_df.toDF("name", "reason"))

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, with the ``FILES_SCHEMA`` columns and ``readable``."""
        return self.splits.filter("is_first IS NOT FALSE").selectExpr(
            *RELEASE_COLUMNS, "readable IS TRUE AS readable"
        )

    @cached_property
    def records(self) -> DataFrame:
        """``csv_records.parse_records`` output with the ``FILES_SCHEMA`` columns. An empty file has one ``bad_file`` row."""
        return self._records(self.splits)

    def chosen_or_rejected(self, chosen_df: DataFrame) -> DataFrame:
        """Return all ``records`` of the files in ``chosen_df``, plus the rejected records of all other files.

        ``chosen_df`` must be unique on ``file_id``. It is joined to the file splits rather than to the records. Every
        line is validated, but only the returned rows have their values converted.
        """
        flagged_splits_df = self.splits.join(
            chosen_df.selectExpr("file_id", "true AS is_chosen"), "file_id", "left"
        )
        return (
            self._records(flagged_splits_df, "is_chosen")
            .filter("is_chosen OR status != 'ok'")
            .drop("is_chosen")
        )

    @property
    def incidents(self) -> DataFrame:
        """The valid records, with ``file_id``, ``record_no`` and the incident value columns."""
        return self.records.filter("status = 'ok'").select(
            "file_id", "record_no", *INCIDENT_VALUE_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        """The invalid records, with their ``raw`` text and the rejection reason in ``status``."""
        return self.records.filter("status != 'ok'").select(
            "file_id", "record_no", "status", "raw"
        )

    def _records(self, splits_df: DataFrame, *keep: str) -> DataFrame:
        empty_files_df = splits_df.filter("split IS NULL").selectExpr(
            *RELEASE_COLUMNS, *keep, "0L AS record_no", "'bad_file' AS status"
        )
        return parse_records(
            self.lines, splits_df, *RELEASE_COLUMNS, *keep
        ).unionByName(empty_files_df, allowMissingColumns=True)


def scan_download_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Scan the CSV downloads and their sidecars in a landing directory as binary files."""
    return scan_binary_files(spark, landing_dir, "csv", SIDECAR_EXTENSION)


def key_lines_by_file(
    lines_df: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Apply ``csv_records.add_split_keys`` with a hash of the file name as the file key."""
    return add_split_keys(lines_df, F.xxhash64("_metadata.file_name"), files_df)


def list_downloads(
    scan_df: DataFrame, loaded_files_df: DataFrame | None = None
) -> DataFrame:
    """List the files from ``scan_download_files`` that are not in ``loaded_files_df``.

    The result has ``file_name``, its hash ``file``, the ``FILES_SCHEMA`` columns and ``fault``, which holds the name's
    validation error, if any. Files that share an ID are all rejected, except one loaded before the others arrived.
    """
    name_parts = [
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    ]
    files_df = resolve_file_names(scan_df, name_parts[2], "publisher").select(
        "file_name",
        F.xxhash64("file_name").alias("file"),
        name_parts[0].try_cast("long").alias("file_id"),
        parse_date(name_parts[1], strict=False).alias("released_on"),
        "publisher",
    )
    if loaded_files_df is not None:
        files_df = files_df.join(
            loaded_files_df.selectExpr(*RELEASE_COLUMNS, "true AS loaded"),
            RELEASE_COLUMNS,
            "full",
        )
    has_valid_name = F.expr("file_id IS NOT NULL AND released_on IS NOT NULL")
    id_count = F.count("*").over(
        Window.partitionBy(
            F.when(has_valid_name, F.col("file_id")).otherwise(F.col("file"))
        )
    )
    name_error = F.when(
        ~has_valid_name, "not named <file id>_<yyyy-MM-dd>_<publisher>.csv"
    ).when(id_count > 1, "repeated file id")
    validated_df = files_df.withColumn("fault", name_error)
    return (
        validated_df
        if loaded_files_df is None
        else validated_df.filter("loaded IS NULL").drop("loaded")
    )


def get_non_empty_file_keys(scan_df: DataFrame) -> DataFrame:
    """Return the ``file`` key of each non-empty download from ``scan_download_files``, without opening any file."""
    return filter_by_extension(scan_df, "csv").select(
        F.xxhash64("_metadata.file_name").alias("file")
    )


def read_downloads(
    spark: SparkSession, landing_dir: str, loaded_files_df: DataFrame | None = None
) -> Downloads:
    """Read a landing directory, skipping the files in ``loaded_files_df``. Most skipped files are never opened."""
    # File names come from the first of the two listings, so a file that arrives in between is picked up by the next run.
    files_df = scan_download_files(spark, landing_dir)
    lines_df = read_text_lines(spark.read, landing_dir)
    listing_df = list_downloads(files_df, loaded_files_df)
    if loaded_files_df is not None:
        listing_df = materialize(listing_df)
        agg_exprs = (
            F.min("file_id"),
            F.max("file_id"),
            F.collect_set(F.col("file_id") % MAX_FILES_PER_ID),
        )
        min_id, max_id, buckets = (
            listing_df.filter("fault IS NULL").agg(*agg_exprs).first()
        )
        file_id_sql = "try_cast(substring_index(_metadata.file_name, '_', 1) AS BIGINT)"
        in_bucket = F.expr(
            f"{file_id_sql} % {MAX_FILES_PER_ID} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        lines_df, files_df = (
            df.filter(F.expr(file_id_sql).between(min_id, max_id) & in_bucket)
            for df in (lines_df, files_df)
        )
    return Downloads.parse(key_lines_by_file(lines_df, files_df), listing_df)
