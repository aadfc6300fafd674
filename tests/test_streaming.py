"""Check that each stream is correct on out-of-order edge-case data, with restarts before and after a commit."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hexbeat.jobs.ingest import QUARANTINED_RECORDS
from hexbeat.operators.corrections import summarize_daily_updates
from hexbeat.queries import streams
from hexbeat.queries.ingest import INCIDENT_CSV_INGEST_SQL
from hexbeat.sources.replay import land_downloads
from hexbeat.sources.tables import read_incidents, read_table, read_zones
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Store
from hexbeat.streaming import charts, updates, zones
from hexbeat.streaming.feeds import read_table_stream
from hexbeat.streaming.sink import LAST_BATCH_KEY
from tests.awkward import write_edge_case_dataset
from tests.builders import (
    make_incident,
    incidents,
    collect_sorted_rows,
    make_square_grid,
)
from tests.comparison import assert_tables_equal, run_duckdb_sql
from tests.stops import stopped_at_commit


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


def run_batches_with_restarts(df, source_dir, write_batch, start_query):
    """Stream ``df`` in three hash-partitioned batches, backdating each batch's files a year more than the last.

    The query is interrupted and restarted before the second batch's commit and after the third's.
    """
    for batch_id in range(3):
        existing_files = set(Path(source_dir).glob("*"))
        mtime = time.time() - batch_id * 365 * 86_400
        write_batch(
            df.filter(
                F.pmod(
                    F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(3)
                )
                == batch_id
            )
        )
        for path in set(Path(source_dir).glob("*")) - existing_files:
            os.utime(path, (mtime, mtime))
        if batch_id:
            with stopped_at_commit(after=batch_id == 2):
                start_query().awaitTermination()
        start_query().awaitTermination()


@pytest.fixture
def replayed(spark, awkward_dir, tmp_path):
    def replay(table_name, start_query):
        feed_dir = str(tmp_path / "feed")
        store_dir = str(tmp_path / "store")
        run_batches_with_restarts(
            read_table(spark, awkward_dir, table_name),
            feed_dir,
            lambda batch_df: batch_df.write.mode("append").parquet(feed_dir),
            lambda: start_query(
                read_table_stream(spark, table_name, feed_dir), store_dir
            ),
        )
        return Store(spark, store_dir)

    return replay


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (zones.start_zone_counts, zones.LIVE_COUNTS, streams.STREAM_ZONE_COUNTS_SQL),
        (zones.start_change_alerts, zones.ALERTS, streams.STREAM_CHANGE_ALERTS_SQL),
        (zones.start_zone_episodes, zones.EPISODES, streams.STREAM_ZONE_EPISODES_SQL),
    ],
    ids=["counts", "alerts", "episodes"],
)
def test_zone_streams(spark, awkward_dir, replayed, start, table, sql):
    index = ShapeIndex(read_zones(spark, awkward_dir))
    result = (
        replayed(
            "incidents", lambda stream_df, store_dir: start(stream_df, index, store_dir)
        )
        .read(table)
        .toArrow()
    )
    assert result.num_rows
    assert_tables_equal(result, run_duckdb_sql(sql, awkward_dir))


def test_chart_counts(awkward_dir, replayed):
    result_df = replayed("incidents", charts.start_chart_counts).read(
        charts.COMPLETE_MONTHS
    )
    assert_tables_equal(
        result_df.toArrow(),
        run_duckdb_sql(streams.STREAM_CHART_COUNTS_SQL, awkward_dir),
    )


def test_update_intake(awkward_dir, replayed):
    log_df = replayed("incident_updates", updates.start_update_intake).read(
        updates.UPDATE_LOG
    )
    assert_tables_equal(
        summarize_daily_updates(log_df).toArrow(),
        run_duckdb_sql(streams.STREAM_UPDATE_INTAKE_SQL, awkward_dir),
    )


def test_corrected_series(spark, awkward_dir, replayed):
    incidents_df = read_incidents(spark, awkward_dir)
    store = replayed(
        "incident_updates",
        lambda stream_df, store_dir: updates.start_corrected_series(
            incidents_df, stream_df, store_dir
        ),
    )
    result_df = store.read(updates.CORRECTED_SERIES)
    assert_tables_equal(
        result_df.toArrow(),
        run_duckdb_sql(streams.STREAM_CORRECTED_SERIES_SQL, awkward_dir),
    )


def test_release_series_and_quarantined_records(spark, awkward_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    run_batches_with_restarts(
        read_table(spark, awkward_dir, "incident_files"),
        landing_dir,
        lambda files_df: land_downloads(files_df, landing_dir),
        lambda: charts.start_release_series(spark, landing_dir, store_dir),
    )
    store = Store(spark, store_dir)
    assert_tables_equal(
        store.read(charts.RELEASE_SERIES).toArrow(),
        run_duckdb_sql(streams.STREAM_RELEASE_SERIES_SQL, awkward_dir),
    )
    rejected_sql = f"SELECT file_id, record_no, status FROM ({INCIDENT_CSV_INGEST_SQL}) WHERE status != 'ok'"
    quarantined_df = (
        store.read(QUARANTINED_RECORDS)
        .filter("status != 'bad_file' OR record_no = 0")
        .drop("raw")
    )
    assert_tables_equal(
        quarantined_df.toArrow(), run_duckdb_sql(rejected_sql, awkward_dir)
    )


@pytest.fixture
def after_batch(spark, tmp_path):
    """Return a function that runs a zone stream on one batch of incidents and collects the given output table."""
    index = ShapeIndex(make_square_grid(spark, 1))
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "store")

    def run_batch(start_query, table, rows):
        incidents(spark, rows).write.mode("append").parquet(feed_dir)
        start_query(
            read_table_stream(spark, "incidents", feed_dir), index, store_dir
        ).awaitTermination()
        return collect_sorted_rows(
            Store(spark, store_dir).read(table).drop("zone_id", "category")
        )

    return run_batch


def test_alerts_are_raised_updated_and_cleared(after_batch):
    steps = [
        (
            [make_incident(day="2023-01-10")] * 10
            + [make_incident(day="2024-03-05")] * 5,
            [(5, 10, -50.0)],
        ),
        ([make_incident(day="2024-01-02")] * 5, []),
        ([make_incident(day="2024-04-01")] * 10, [(20, 10, 100.0)]),
        ([make_incident(None, "2024-04-02")], []),
    ]
    for batch, expected_alerts in steps:
        assert (
            after_batch(zones.start_change_alerts, zones.ALERTS, batch)
            == expected_alerts
        )


def test_late_arriving_incident_merges_two_episodes(after_batch):
    first_day = date(2024, 3, 1)
    last_day = date(2024, 3, 7)
    initial_episodes = after_batch(
        zones.start_zone_episodes,
        zones.EPISODES,
        [make_incident(day=first_day), make_incident(day=last_day)] * 5,
    )
    assert initial_episodes == [(first_day, first_day, 5), (last_day, last_day, 5)]
    assert after_batch(
        zones.start_zone_episodes, zones.EPISODES, [make_incident(day="2024-03-04")]
    ) == [(first_day, last_day, 11)]


def test_month_is_published_once_any_incident_reaches_month_end(after_batch):
    def start_query(stream_df, _, store_dir):
        return charts.start_chart_counts(stream_df, store_dir)

    assert (
        after_batch(
            start_query, charts.COMPLETE_MONTHS, [make_incident(day="2024-03-30")]
        )
        == []
    )
    assert after_batch(
        start_query, charts.COMPLETE_MONTHS, [make_incident(None, "2024-03-31")]
    ) == [(date(2024, 3, 31), 1, 1, 0, 0)]


def test_running_stream_processes_new_files_and_compacts_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hexbeat.streaming.sink.COMPACTION_BATCHES", 3)
    feed_dir = str(tmp_path / "feed")
    store_dir = str(tmp_path / "store")
    single_file_writer = (
        incidents(spark, [make_incident()]).coalesce(1).write.mode("append")
    )
    single_file_writer.parquet(feed_dir)
    stream_df = read_table_stream(spark, "incidents", feed_dir, files_per_batch=1)
    query = zones.start_zone_counts(
        stream_df,
        ShapeIndex(make_square_grid(spark, 1)),
        store_dir,
        interval="100 milliseconds",
    )
    try:
        single_file_writer.parquet(feed_dir)
        single_file_writer.parquet(feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, store_dir)
    assert (
        store.note(LAST_BATCH_KEY),
        collect_sorted_rows(store.read(zones.LIVE_COUNTS), "n"),
    ) == (2, [(3,)])
    assert len(store.live_folders()) == 1
