"""Validate and compare releases. Each is a full snapshot of its publisher's history, and records have no primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero
from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.sources.downloads import Downloads
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS
from hexbeat.vocabulary import Vocabulary

_FIRST_COVERING_RELEASE_SQL = (
    "month_end <= covers AND (month_end <= covered_before) IS NOT TRUE"
)


def deduplicate_releases(files: DataFrame) -> DataFrame:
    """Return ``publisher``, ``released_on`` and ``file_id`` for the latest readable download of each release."""
    return (
        files.filter("readable")
        .groupBy("publisher", "released_on")
        .agg(F.max("file_id").alias("file_id"))
    )


def get_current_releases(files: DataFrame) -> DataFrame:
    """Return ``publisher``, ``released_on`` and ``file_id`` for each publisher's latest readable release."""
    latest = (
        files.filter("readable")
        .groupBy("publisher")
        .agg(F.max(F.struct("released_on", "file_id")).alias("newest"))
    )
    return latest.select("publisher", "newest.*")


def find_superseding_releases(
    new_files: DataFrame, known_files: DataFrame
) -> DataFrame:
    """Return the releases in ``new_files`` that become their publisher's current release, given ``known_files``."""
    return materialize(
        get_current_releases(new_files.unionByName(known_files)).join(
            new_files, "file_id", "left_semi"
        )
    )


def count_by_release_month(incidents: DataFrame) -> DataFrame:
    """Compute ``n`` and ``latest_date`` per ``file_id``, ``category`` (including null) and ``month_end``."""
    return (
        incidents.filter("event_date IS NOT NULL")
        .groupBy("file_id", "category", F.last_day("event_date").alias("month_end"))
        .agg(F.count("*").alias("n"), F.max("event_date").alias("latest_date"))
    )


def validate_releases(
    downloads: Downloads, vocabulary: Vocabulary, bounds: Bounds = SERVICE_AREA
) -> DataFrame:
    """Return data quality metrics per file: rejected records, unlocated incidents, unknown categories and sort order.

    A file is sorted by date if each date's records all come after those of the previous date. This check needs only
    one row per date, so a file's records never have to be shuffled to a single task.
    """
    daily_stats = materialize(
        downloads.records.groupBy(
            "file_id", F.expr("status = 'ok' AS ok"), "category", "event_date"
        ).agg(
            F.count("*").alias("n"),
            F.count_if(bounds.holds()).alias("n_located"),
            F.min("record_no").alias("first_record"),
            F.max("record_no").alias("last_record"),
        )
    )
    unknown_category = F.when(
        ~F.col("category").isin(vocabulary.terms()), F.col("category")
    )
    counts = (
        daily_stats.groupBy("file_id", "ok", "category")
        .agg(F.sum("n").alias("n"), F.sum("n_located").alias("n_located"))
        .groupBy("file_id")
        .agg(
            F.expr("sum(IF(ok, n, 0)) AS n_ok"),
            F.expr("sum(IF(ok, 0, n)) AS n_rejected"),
            F.expr("sum(IF(ok, n - n_located, 0)) AS n_unlocated"),
            F.count("category").alias("n_categories"),
            F.count(unknown_category).alias("n_unknown"),
        )
    )
    sort_checks = (
        daily_stats.filter("event_date IS NOT NULL")
        .groupBy("file_id", "event_date")
        .agg(
            F.min("first_record").alias("first_record"),
            F.max("last_record").alias("last_record"),
        )
        .withColumn(
            "before",
            F.lag("last_record", default=0).over(
                Window.partitionBy("file_id").orderBy("event_date")
            ),
        )
        .groupBy("file_id")
        .agg(
            F.max("event_date").alias("latest_date"),
            F.max_by("event_date", "last_record").alias("last_row_date"),
            F.expr("every(first_record > before) AS date_sorted"),
        )
    )
    readable = F.col("readable")
    return (
        downloads.files.join(counts, "file_id", "left")
        .join(sort_checks, "file_id", "left")
        .select(
            "file_id",
            readable,
            *[
                F.when(readable, count_or_zero(name)).alias(name)
                for name in counts.columns[1:]
            ],
            "latest_date",
            "last_row_date",
            F.when(readable, F.expr("date_sorted IS NOT FALSE")).alias("date_sorted"),
        )
    )


def release_diff(downloads: Downloads) -> DataFrame:
    """Return the records whose occurrence count differs between a release and the publisher's previous release.

    Each record is counted toward its own release and toward the next, so all comparisons share one aggregation.
    """
    release_window = Window.partitionBy("publisher").orderBy("released_on")
    releases = materialize(
        deduplicate_releases(downloads.files).withColumns(
            {
                "previous_id": F.lag("file_id").over(release_window),
                "next_id": F.lead("file_id").over(release_window),
            }
        )
    )
    old_side = releases.filter("next_id IS NOT NULL").selectExpr(
        "file_id", "next_id AS later_id", "true AS is_before"
    )
    new_side = releases.filter("previous_id IS NOT NULL").selectExpr(
        "file_id", "file_id AS later_id", "false"
    )
    return (
        lookup_join(downloads.incidents, old_side.union(new_side), ["file_id"])
        .groupBy("later_id", *INCIDENT_VALUE_COLUMNS)
        .agg(
            F.expr("count_if(is_before) AS n_before"),
            F.expr("count_if(NOT is_before) AS n_after"),
        )
        .filter("n_before != n_after")
        .join(releases.withColumnRenamed("file_id", "later_id"), "later_id")
        .select(
            "publisher", "released_on", *INCIDENT_VALUE_COLUMNS, "n_before", "n_after"
        )
    )


def series_restatement(downloads: Downloads) -> DataFrame:
    """Return monthly counts that differ between the first release to fully cover the month and the latest release."""
    monthly = materialize(count_by_release_month(downloads.incidents))
    release_window = Window.partitionBy("publisher").orderBy("released_on")
    preceding_window = release_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    releases = (
        deduplicate_releases(downloads.files)
        .join(
            monthly.groupBy("file_id").agg(F.max("latest_date").alias("covers")),
            "file_id",
            "left",
        )
        .withColumns(
            {
                "covered_before": F.max("covers").over(preceding_window),
                "covered_now": F.last("covers").over(full_window),
                "is_newest": F.col("file_id") == F.last("file_id").over(full_window),
            }
        )
    )
    return (
        monthly.join(releases, "file_id")
        .filter("category IS NOT NULL AND month_end <= covered_now")
        .withColumn("is_first", F.expr(_FIRST_COVERING_RELEASE_SQL))
        .groupBy("publisher", "category", "month_end")
        .agg(
            F.expr("sum(IF(is_first, n, 0)) AS n_first"),
            F.expr("sum(IF(is_newest, n, 0)) AS n_latest"),
        )
        .filter("n_first != n_latest")
        .join(releases, "publisher")
        .filter(_FIRST_COVERING_RELEASE_SQL)
        .selectExpr(
            "publisher",
            "category",
            "month_end",
            "released_on AS first_released_on",
            "n_first",
            "n_latest",
        )
    )
