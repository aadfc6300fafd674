import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from hexbeat.jobs import corrections, exports, ingest, report
from hexbeat.queries import exports as export_queries
from hexbeat.queries import inputs
from hexbeat.queries.charts import CATEGORY_LIST_SQL
from hexbeat.sources.replay import land_downloads, land_layers
from hexbeat.sources.tables import read_incidents, read_table
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Store
from hexbeat.storage.versions import get_published_path
from tests import builders
from tests.builders import (
    CSV_HEADER,
    VOCABULARY,
    to_lon_lat,
    make_box,
    make_csv_bytes,
    make_df,
    make_incident,
    collect_sorted_rows,
    update,
)
from tests.comparison import assert_tables_equal, get_physical_plan, run_duckdb_sql
from tests.stops import stopped_at_commit


def make_csv_record(category, day="2024-01-31", shift="jour", x=0.5):
    return f"{category},{day},{shift},1,{to_lon_lat(x, 0.5)[0]},{to_lon_lat(x, 0.5)[1]}"


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes (file ID, publisher, release month, lines) downloads and returns the landing directory."""

    def land_files(*files):
        rows = [
            (file_id, publisher, date(2024, month, 1), make_csv_bytes(*lines))
            for file_id, publisher, month, lines in files
        ]
        land_downloads(
            make_df(spark, "incident_files", rows), str(tmp_path / "downloads")
        )
        return str(tmp_path / "downloads")

    return land_files


def test_ingest_is_idempotent(spark, land, tmp_path):
    store_dir = str(tmp_path / "store")
    ingest.ingest_downloads(
        spark,
        land(
            (1, "a", 1, [CSV_HEADER, make_csv_record("x"), make_csv_record("x"), "?"]),
            (2, "a", 4, []),
        ),
        store_dir,
    )
    landing_dir = land((3, "a", 7, [CSV_HEADER, make_csv_record("y")]))
    with stopped_at_commit():
        ingest.ingest_downloads(spark, landing_dir, store_dir)
    for _ in range(2):
        store = ingest.ingest_downloads(spark, landing_dir, store_dir)
    assert collect_sorted_rows(store.read(ingest.RECORDS), "file_id", "record_no") == [
        (1, 1),
        (1, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(store.read(ingest.QUARANTINED_RECORDS)) == [
        (1, 3, "bad_fields", "?"),
        (2, 0, "bad_file", None),
    ]


def test_refresh_replaces_only_publishers_with_a_newer_readable_release(
    spark, land, tmp_path
):
    def refresh(*files):
        store = ingest.refresh_releases(spark, land(*files), str(tmp_path / "store"))
        return collect_sorted_rows(
            store.read(ingest.CURRENT_RECORDS), "publisher", "file_id", "category"
        )

    publishers = ["emptied", "failed", "renewed", "stale", "untouched"]
    initial_rows = refresh(
        *[
            (file_id, publisher, 4, [CSV_HEADER, make_csv_record("old")])
            for file_id, publisher in enumerate(publishers)
        ]
    )
    assert initial_rows == [
        (publisher, file_id, "old") for file_id, publisher in enumerate(publishers)
    ]
    refreshed_rows = refresh(
        (10, "emptied", 7, [CSV_HEADER]),
        (11, "failed", 7, ["<html>"]),
        (12, "renewed", 4, [CSV_HEADER, make_csv_record("new")]),
        (13, "stale", 1, [CSV_HEADER, make_csv_record("older")]),
    )
    assert refreshed_rows == [
        ("failed", 1, "old"),
        ("renewed", 12, "new"),
        ("stale", 3, "old"),
        ("untouched", 4, "old"),
    ]
    assert refresh() == refreshed_rows


def test_corrections_handle_out_of_order_duplicate_and_interrupted_batches(
    spark, tmp_path
):
    index = ShapeIndex(builders.make_square_grid(spark, 2))
    store = Store(spark, str(tmp_path))
    baseline_df = builders.incidents(
        spark,
        [make_incident("moved"), make_incident("withdrawn"), make_incident("kept")],
    )
    newer_batch = [
        update(5, 0, "2024-03-05", make_incident("moved", place=to_lon_lat(1.5, 0.5))),
        update(6, 1, "2024-03-06", None),
        update(7, 9, "2024-03-07", None),
    ]
    older_batch = [
        update(4, 0, "2024-03-05", make_incident("outdone")),
        update(8, 1, "2024-03-01", make_incident("revived")),
        update(2, 9, "2024-03-02", make_incident("never")),
        update(3, 8, "2024-03-03", make_incident("late")),
    ]
    for batch in (newer_batch, older_batch, newer_batch + newer_batch):
        corrections.load_incidents(store, baseline_df, index)
        if batch is older_batch:
            with stopped_at_commit():
                corrections.apply_updates(
                    store, make_df(spark, "incident_updates", batch), index
                )
        corrections.apply_updates(
            store, make_df(spark, "incident_updates", batch), index
        )

    current_rows = collect_sorted_rows(
        corrections.read_current_incidents(store), "seq", "category", "update_id"
    )
    assert current_rows == [(0, "moved", 5), (2, "kept", None), (8, "late", 3)]
    assert collect_sorted_rows(store.read(corrections.ZONE_COUNTS)) == [
        (0, "kept", 1),
        (0, "late", 1),
        (1, "moved", 1),
    ]
    with pytest.raises(ValueError, match="zones"):
        corrections.apply_updates(store, make_df(spark, "incident_updates", []))


def test_corrections_merge_on_read_without_shuffling_base_rows(sharded, tmp_path):
    store = Store(sharded, str(tmp_path))
    corrections.load_incidents(
        store, builders.incidents(sharded, [make_incident()] * 5_000)
    )
    corrections.apply_updates(
        store, make_df(sharded, "incident_updates", [update(1, 7, "2024-03-05", None)])
    )
    current_df = corrections.read_current_incidents(store)

    plan_above_base_scan = get_physical_plan(current_df).partition("FileScan")[0]
    assert (
        "SortMergeJoin" in plan_above_base_scan
        and "Exchange" not in plan_above_base_scan
    )
    assert collect_sorted_rows(current_df, "seq") == [
        (seq,) for seq in range(5_000) if seq != 7
    ]


@pytest.mark.parametrize("stored", [[], [None, -3, 1, 1, 2, 2, 3, 3]])
def test_corrections_handle_empty_table_and_null_negative_or_duplicate_keys(
    sharded, tmp_path, stored
):
    store = Store(sharded, str(tmp_path))
    null_fields = (None,) * 6
    corrections.load_incidents(
        store, make_df(sharded, "incidents", [(seq, *null_fields) for seq in stored])
    )
    for batch in (
        [update(5, 1, "2024-03-05", null_fields)] * 2,
        [],
        [update(6, 2, "2024-03-05", None)],
    ):
        corrections.apply_updates(store, make_df(sharded, "incident_updates", batch))

    expected = (
        [(None, None), (-3, None), (1, 5), (3, None), (3, None)] if stored else [(1, 5)]
    )
    assert (
        collect_sorted_rows(
            corrections.read_current_incidents(store), "seq", "update_id"
        )
        == expected
    )
    store.compact()
    corrections.apply_updates(
        store,
        make_df(
            sharded, "incident_updates", [update(4, 2, "2024-03-01", make_incident())]
        ),
    )
    assert (
        collect_sorted_rows(
            corrections.read_current_incidents(store), "seq", "update_id"
        )
        == expected
    )
    assert store.tables() == {"revisions": corrections.REVISIONS}


def test_corrections_apply_to_range_partitioned_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = replace(corrections.REVISIONS, bucketed=False)
    with store.commit() as commit:
        commit.replace(
            table,
            corrections.to_baseline_revisions(
                builders.incidents(spark, [make_incident()] * 2)
            ),
        )
    corrections.apply_updates(
        store,
        make_df(
            spark, "incident_updates", [update(5, 1, "2024-03-05", make_incident())]
        ),
    )
    assert collect_sorted_rows(
        corrections.read_current_incidents(store), "seq", "update_id"
    ) == [(0, None), (1, 5)]


def test_archive_is_sorted_by_date_and_range_reads_prune_partitions(
    sharded, small_dir, tmp_path
):
    incidents_df = read_incidents(sharded, small_dir)
    exports.publish_archive(incidents_df.limit(5), str(tmp_path))
    archive_dir = exports.publish_archive(incidents_df.repartition(7), str(tmp_path))
    assert get_published_path(sharded, str(tmp_path)) == archive_dir

    sorted_runs = sorted(
        pq.ParquetFile(path).read()["sort_pos"].to_pylist()
        for path in Path(archive_dir).rglob("*.parquet")
    )
    assert [sort_pos for run in sorted_runs for sort_pos in run] == list(
        range(1, incidents_df.count() + 1)
    )
    spring_df = exports.read_archive(
        sharded, archive_dir, date(2022, 3, 1), date(2022, 5, 31)
    )
    assert collect_sorted_rows(spring_df, "seq") == collect_sorted_rows(
        incidents_df.filter("event_date BETWEEN '2022-03-01' AND '2022-05-31'"), "seq"
    )
    assert "PartitionFilters: [isnotnull(event_year" in get_physical_plan(spring_df)


def test_sample_report_matches_reference_sql_on_ingested_tables(
    spark, small_dir, tmp_path
):
    record_store = ingest.refresh_releases(
        spark, inputs.stage_downloads(spark, small_dir), str(tmp_path / "records")
    )
    layer_store = ingest.ingest_layers(
        spark, inputs.stage_layers(spark, small_dir), str(tmp_path / "layers")
    )
    sorted_records = collect_sorted_rows(
        record_store.read(ingest.CURRENT_RECORDS).drop("publisher", "released_on")
    )
    ingested_dir = builders.write_data_folder(
        tmp_path,
        incidents=[(seq, *row[2:]) for seq, row in enumerate(sorted_records)],
        zones=collect_sorted_rows(
            layer_store.read(ingest.ZONES), "zone_id", "layer", "population", "polygons"
        ),
        vocabulary=collect_sorted_rows(read_table(spark, small_dir, "vocabulary")),
    )
    facts_sql = f"""
        WITH series AS ({export_queries.SERIES_PAYLOAD_SQL}), summary AS ({export_queries.SUMMARY_PAYLOAD_SQL}),
        listed AS (FROM summary JOIN ({CATEGORY_LIST_SQL}) USING (list_pos))
        SELECT lang, 'zone_count' AS measure, label, feature_id AS item, n AS value
        FROM ({export_queries.ZONE_MAP_EXPORT_SQL})
        UNION SELECT lang, 'month_count', title, month_end, n FROM series
        UNION SELECT lang, 'average_week', title, '', average_week FROM series
        UNION SELECT lang, 'average_month', title, '', average_month FROM series
        UNION SELECT lang, 'shift_share', title, shift_label, share FROM ({export_queries.SHARE_PAYLOAD_SQL})
        UNION SELECT lang, 'mean_per_hex', label, category, mean_per_hex FROM listed
        UNION SELECT lang, 'list_pos', label, category, list_pos FROM listed
        UNION SELECT lang, 'max', '', '', legend_max FROM summary
        UNION SELECT lang, 'min', '', '', legend_min FROM summary
        UNION SELECT lang, 'latest_date', '', latest_date, NULL FROM summary
    """
    assert_tables_equal(
        export_queries.localized_report(spark, small_dir).toArrow(),
        run_duckdb_sql(facts_sql, ingested_dir),
    )


def read_published_documents(report_dir, artifact, lang):
    files = Path(report_dir, artifact, f"lang={lang}").glob("part-*")
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def test_report_end_to_end(spark, land, tmp_path, caplog):
    grid = builders.make_shapefile(
        [([make_box(x, 0, x + 1, 1)[::-1]], "10", "") for x in range(2)]
        + [(None, "", "")]
    )
    layers = [("town", *grid, None, None), ("torn", b"", *grid[1:], None, None)]
    land_layers(make_df(spark, "zone_files", layers), str(tmp_path / "layers"))

    def run_job(*files):
        return report.run_report(
            spark,
            land(*files),
            str(tmp_path / "layers"),
            VOCABULARY,
            str(tmp_path / "out"),
        )

    previous_report_dir = run_job(
        (1, "a", 1, [CSV_HEADER, make_csv_record("Extorsion")])
    )
    assert "categories" not in caplog.text
    unknown_category_records = [make_csv_record(category, x=7) for category in "vwxyz"]
    release_lines = [
        CSV_HEADER,
        make_csv_record("Dégradation"),
        make_csv_record("Dégradation", "2024-02-05", "nuit"),
        make_csv_record("Damage", x=0.25),
        "?",
    ]
    with stopped_at_commit(under="out/report"):
        run_job(
            (10, "a", 4, release_lines + unknown_category_records),
            (9, "b", 4, [CSV_HEADER, make_csv_record("Effraction", x=1.5)]),
        )
    assert (
        get_published_path(spark, str(tmp_path / "out/report")) == previous_report_dir
    )

    report_dir = run_job()
    assert get_published_path(spark, str(tmp_path / "out/report")) == report_dir
    pointer = json.loads((tmp_path / "out/report/current.json").read_text())
    published_files = {
        tmp_path / "out/report" / unquote(url) for url in pointer["files"]
    }
    assert published_files == set(Path(report_dir).rglob("part-*"))
    assert "8 categories" in caplog.text
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "out/incidents")).read(ingest.QUARANTINED_RECORDS)
    ) == [(10, 4, "bad_fields", "?")]
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "out/zones")).read(ingest.QUARANTINED_LAYERS),
        "layer",
    ) == [("torn",)]

    assert {
        feature["id"]: feature["properties"]
        for feature in read_published_documents(report_dir, "map", "en")
    } == {
        "0": {"Damage": 3, "Forced entry": 0},
        "1": {"Damage": 0, "Forced entry": 1},
        "2": {"Damage": 0, "Forced entry": 0},
    }
    (series,), (shares,), (summary,) = (
        read_published_documents(report_dir, artifact, "en")
        for artifact in ("series", "shares", "summary")
    )
    assert series["labels"] == ["2024-01-31"]
    assert series["graphs"][3] == {
        "title": "Damage",
        "data": [1],
        "averageWeek": 1.0,
        "averageMonth": 1.0,
    }
    assert (shares["labels"], shares["graphs"][3]["data"]) == (
        ["day", "evening", "night"],
        [50.0, None, 50.0],
    )
    assert summary["crime_categories"] == ["Forced entry", "Damage", "Damage", *"vwxyz"]
    assert summary["mean_per_hex"] == {"Damage": 1.0, "Forced entry": 0.3}
    assert (summary["max"], summary["min"], summary["latest_date"]) == (
        2,
        1,
        "February 05, 2024",
    )

    facts = {
        tuple(row[1:4]): row.value
        for row in report.read_facts(spark, report_dir).filter("lang = 'fr'").collect()
    }
    assert len(facts) == 3 * 3 + 6 * (1 + 2 + 3) + 8 * 2 + 3
    assert (
        facts.items()
        >= {
            ("zone_count", "Dégradation", "0"): 2,
            ("month_count", "Extorsion", "2024-01-31"): 0,
            ("average_week", "Effraction", ""): 0.5,
            ("shift_share", "Dégradation", "soir"): None,
            ("mean_per_hex", "Dégradation", "Dégradation"): 0.7,
            ("mean_per_hex", "v", "v"): None,
            ("list_pos", "Damage", "Damage"): 3,
            ("max", "", ""): 2,
            ("latest_date", "", "05 février 2024"): None,
        }.items()
    )
