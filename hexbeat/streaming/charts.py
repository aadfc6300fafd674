"""Monthly chart tables updated from a stream of incidents or CSV releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hexbeat.functions.dates import date_literal
from hexbeat.jobs.ingest import LOADED_FILES, QUARANTINED_RECORDS, mark_files_loaded
from hexbeat.operators.counting import filter_categorised
from hexbeat.operators.releases import count_by_release_month, find_superseding_releases
from hexbeat.plans.lineage import materialize
from hexbeat.sources.downloads import (
    Downloads,
    scan_download_files,
    get_non_empty_file_keys,
    list_downloads,
)
from hexbeat.storage.store import Commit, Store, Table
from hexbeat.streaming.feeds import read_download_stream
from hexbeat.streaming.sink import (
    advance_latest_date,
    start_store_sink,
    state_partitions,
)
from hexbeat.vocabulary import SHIFTS

# The (month, category) key has low cardinality regardless of incident volume, so the state needs few partitions.
MONTH_STATE_PARTITIONS = 8

COMPLETE_MONTHS = Table(
    "complete_months",
    "month_end date, category string, n bigint, "
    + ", ".join(f"n_{shift} bigint" for shift in SHIFTS),
    key=("month_end", "category"),
)
OPEN_MONTH = Table("open_month", COMPLETE_MONTHS.schema)
RELEASE_SERIES = Table(
    "release_series",
    "publisher string, category string, month_end date, file_id bigint, n bigint",
    key=("publisher",),
)


def start_chart_counts(
    incidents: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``COMPLETE_MONTHS``, the incident counts by month, category and shift.

    A month is staged in ``OPEN_MONTH`` until an incident is dated on or after its last day. There is no watermark, so
    late incidents update their month regardless of age; the state is one row per month and category.
    """
    monthly_counts = (
        incidents.filter("event_date IS NOT NULL")
        .groupBy(F.last_day("event_date").alias("month_end"), "category")
        .agg(
            F.count("*").alias("n"),
            *[
                F.count_if(F.col("shift") == shift).alias(f"n_{shift}")
                for shift in SHIFTS
            ],
            F.max("event_date").alias("latest_date"),
        )
    )

    def publish_batch(updated_counts: DataFrame, store: Store, commit: Commit) -> None:
        updated_counts = materialize(updated_counts)
        _, latest_date = advance_latest_date(
            store, commit, updated_counts.agg(F.max("latest_date")).first()[0]
        )
        pending_counts = store.read(OPEN_MONTH).join(
            updated_counts, list(COMPLETE_MONTHS.key), "left_anti"
        )
        counts = (
            filter_categorised(updated_counts)
            .drop("latest_date")
            .unionByName(pending_counts)
        )
        is_complete = F.col("month_end") <= date_literal(latest_date)
        commit.upsert(COMPLETE_MONTHS, counts.filter(is_complete))
        commit.replace(OPEN_MONTH, counts.filter(~is_complete))

    with state_partitions(monthly_counts, MONTH_STATE_PARTITIONS):
        return start_store_sink(
            monthly_counts, store_dir, publish_batch, interval, output_mode="update"
        )


def start_release_series(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream downloads into ``RELEASE_SERIES``, the monthly counts of each publisher's latest readable release."""

    def load_batch(lines: DataFrame, store: Store, commit: Commit) -> None:
        loaded_files = store.read(LOADED_FILES)
        landed_files = scan_download_files(store.spark, landing_dir)
        # An empty download produces no lines in the stream, so it is processed by the first batch that lists it.
        other_files = get_non_empty_file_keys(landed_files).join(
            lines.select("file").distinct(), "file", "left_anti"
        )
        is_deferred = F.expr("file = other AND fault IS NULL")
        listing = list_downloads(landed_files, loaded_files).join(
            other_files.toDF("other"), is_deferred, "left_anti"
        )
        downloads = Downloads.parse(lines, materialize(listing))
        newer_releases = find_superseding_releases(downloads.files, loaded_files)
        series = filter_categorised(count_by_release_month(downloads.incidents)).join(
            newer_releases, "file_id"
        )
        commit.upsert(RELEASE_SERIES, series, cleared=newer_releases)
        commit.append(QUARANTINED_RECORDS, downloads.rejected)
        mark_files_loaded(commit, downloads)

    return start_store_sink(
        read_download_stream(spark, landing_dir, files_per_batch),
        store_dir,
        load_batch,
        interval,
    )
