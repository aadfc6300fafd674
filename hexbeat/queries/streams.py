"""Queries that run the streaming jobs by replaying full tables in batches.

Each batch is written as files. The stream then starts, processes all available data and stops, so every batch after
the first also resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hexbeat.operators.corrections import summarize_daily_updates
from hexbeat.plans.lineage import new_scratch_path
from hexbeat.queries import inputs
from hexbeat.queries.changes import SIGNIFICANT_CHANGES_SQL
from hexbeat.queries.corrections import INCIDENT_UPSERT_SQL
from hexbeat.queries.ingest import RELEASE_REFRESH_SQL
from hexbeat.queries.inputs import ZONED_INCIDENTS_SQL
from hexbeat.sources.replay import land_downloads
from hexbeat.sources.tables import read_incidents, read_zones
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Store
from hexbeat.streaming import charts, updates, zones
from hexbeat.streaming.feeds import read_table_stream


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[[DataFrame, str], StreamingQuery],
) -> Store:
    source_dir = new_scratch_path(spark, "feed")
    store_dir = new_scratch_path(spark, "stream")
    for batch_df in inputs.split_into_batches(spark, data_dir, table):
        batch_df.write.mode("append").parquet(source_dir)
        start(read_table_stream(spark, table, source_dir), store_dir).awaitTermination()
    return Store(spark, store_dir)


def _replay_stream_with_zones(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, ShapeIndex, str], StreamingQuery],
) -> Store:
    zone_index = ShapeIndex(read_zones(spark, data_dir))
    return _replay_stream(
        spark,
        data_dir,
        "incidents",
        lambda stream_df, store_dir: start(stream_df, zone_index, store_dir),
    )


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by zone and category, updated incrementally from the incident stream."""
    return _replay_stream_with_zones(spark, data_dir, zones.start_zone_counts).read(
        zones.LIVE_COUNTS
    )


STREAM_ZONE_COUNTS_SQL = f"""
    SELECT zone_id, category, count(*) AS n, max(event_date) AS latest_date
    FROM {ZONED_INCIDENTS_SQL} WHERE category IS NOT NULL GROUP BY ALL
"""


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for significant year-over-year changes after the stream has processed all input."""
    return _replay_stream_with_zones(spark, data_dir, zones.start_change_alerts).read(
        zones.ALERTS
    )


STREAM_CHANGE_ALERTS_SQL = SIGNIFICANT_CHANGES_SQL


def stream_zone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the incident stream by zone and category, returning episodes of five or more incidents."""
    return _replay_stream_with_zones(spark, data_dir, zones.start_zone_episodes).read(
        zones.EPISODES
    )


STREAM_ZONE_EPISODES_SQL = f"""
    WITH daily AS (
        SELECT zone_id, category, event_date, count(*) AS n,
            event_date - lag(event_date) OVER (PARTITION BY zone_id, category ORDER BY event_date) AS gap
        FROM {ZONED_INCIDENTS_SQL} WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2, 3
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY zone_id, category ORDER BY event_date) AS run FROM daily
    )
    SELECT zone_id, category, min(event_date) AS first_date, max(event_date) AS last_date, CAST(sum(n) AS BIGINT) AS n
    FROM numbered GROUP BY zone_id, category, run HAVING sum(n) >= 5
"""


def stream_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart counts by month, category and shift, emitted once each month is complete."""
    return _replay_stream(spark, data_dir, "incidents", charts.start_chart_counts).read(
        charts.COMPLETE_MONTHS
    )


STREAM_CHART_COUNTS_SQL = """
    SELECT last_day(event_date) AS month_end, category, count(*) AS n, count(*) FILTER (shift = 'jour') AS n_jour,
        count(*) FILTER (shift = 'soir') AS n_soir, count(*) FILTER (shift = 'nuit') AS n_nuit
    FROM incidents WHERE category IS NOT NULL AND month_end <= (SELECT max(event_date) FROM incidents) GROUP BY ALL
"""


def stream_update_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily corrections, withdrawals and late arrivals after deduplicating redelivered updates."""
    return summarize_daily_updates(
        _replay_stream(
            spark, data_dir, "incident_updates", updates.start_update_intake
        ).read(updates.UPDATE_LOG)
    )


STREAM_UPDATE_INTAKE_SQL = """
    SELECT CAST(issued_at AS DATE) AS issued_on, count(*) FILTER (NOT late AND NOT withdrawn) AS n_changed,
        count(*) FILTER (NOT late AND withdrawn) AS n_withdrawn, count(*) FILTER (late) AS n_late
    FROM (SELECT DISTINCT ON (update_id) *, received_at > issued_at + INTERVAL 24 HOUR AS late FROM incident_updates)
    GROUP BY 1
"""


def stream_corrected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts before and after applying a stream of out-of-order corrections."""

    def start_query(updates_df: DataFrame, store_dir: str) -> StreamingQuery:
        return updates.start_corrected_series(
            read_incidents(spark, data_dir), updates_df, store_dir
        )

    return _replay_stream(spark, data_dir, "incident_updates", start_query).read(
        updates.CORRECTED_SERIES
    )


STREAM_CORRECTED_SERIES_SQL = f"""
    SELECT category, last_day(event_date) AS month_end, count(*) FILTER (original) AS n_original,
        count(*) FILTER (NOT original) AS n_corrected
    FROM (
        SELECT category, event_date, true AS original FROM incidents
        UNION ALL SELECT category, event_date, false FROM ({INCIDENT_UPSERT_SQL})
    ) WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""


def stream_release_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's monthly counts, overwritten whenever a newer CSV release arrives."""
    landing_dir = new_scratch_path(spark, "downloads")
    store_dir = new_scratch_path(spark, "stream")
    for files_df in inputs.split_into_batches(spark, data_dir, "incident_files"):
        land_downloads(files_df, landing_dir)
        charts.start_release_series(spark, landing_dir, store_dir).awaitTermination()
    return Store(spark, store_dir).read(charts.RELEASE_SERIES)


STREAM_RELEASE_SERIES_SQL = f"""
    SELECT publisher, category, last_day(event_date) AS month_end, file_id, count(*) AS n
    FROM ({RELEASE_REFRESH_SQL}) WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""
