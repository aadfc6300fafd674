"""Tests for town reports, report diffs, site refreshes, wide tables and hexagon layers, using synthetic towns."""

import hashlib
import json
import math
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from hexbeat.jobs import ingest, report, town_reports
from hexbeat.operators.hexagons import build_hexagon_layer
from hexbeat.queries import exports, inputs
from hexbeat.sources.tables import read_vocabulary
from tests import builders
from tests.builders import (
    CSV_HEADER,
    MAP_UNIT_DEGREES,
    to_lon_lat,
    make_box,
    make_csv_bytes,
    make_df,
    make_incident,
    collect_sorted_rows,
    make_shapefile,
    write_data_folder,
)
from tests.comparison import get_physical_plan


def make_release(file_id, publisher, month, *records):
    lines = [
        f"{category},{day},jour,1,{to_lon_lat(x, 0.5)[0]},{to_lon_lat(x, 0.5)[1]}"
        for category, day, x in records
    ]
    return file_id, publisher, date(2024, month, 1), make_csv_bytes(CSV_HEADER, *lines)


def layer(name, *x_offsets):
    return (
        name,
        *make_shapefile(
            [([make_box(x, 0, x + 1, 1)[::-1]], "10", "") for x in x_offsets]
        ),
        None,
        None,
    )


@pytest.fixture
def folder(tmp_path_factory):
    return lambda **tables: write_data_folder(
        tmp_path_factory.mktemp("tables"), **tables
    )


def test_report_by_publisher_matches_standalone_reports(spark, folder, caplog):
    files = [
        make_release(
            1,
            "a/é",
            4,
            ("Extorsion", "2023-11-20", 0.5),
            ("Dégradation", "2024-02-05", 1.5),
            ("Damage", "", 1.5),
        ),
        make_release(2, "b", 4, *[(name, "2024-03-02", 1.5) for name in "tuvwxyz"]),
        make_release(3, "no layer", 4, ("Extorsion", "", 0.5)),
    ]
    layers = [layer("a/é", 0, 1, 2), layer("b", 1), layer("no records", 0)]
    combined_dir = folder(
        incident_files=[*files, make_release(4, "no records", 4)], zone_files=layers
    )
    actual = collect_sorted_rows(exports.report_by_publisher(spark, combined_dir))
    assert "of 'b' have 7 categories" in caplog.text

    expected = []
    for file in files:
        publisher_dir = folder(
            incident_files=[file],
            zone_files=[zone_file for zone_file in layers if zone_file[0] == file[1]],
        )
        expected += [
            (file[1], *fact)
            for fact in collect_sorted_rows(
                exports.localized_report(spark, publisher_dir)
            )
        ]
    assert actual == expected
    assert set(actual) >= {
        ("no layer", "fr", "average_week", "Extorsion", "", None),
        ("no layer", "fr", "mean_per_hex", "Extorsion", "Extorsion", None),
        ("no layer", "fr", "latest_date", "", None, None),
        ("no layer", "fr", "max", "", "", 0),
        ("b", "en", "average_month", "Damage", "", 0),
        ("a/é", "en", "zone_count", "Damage", "1", 2),
    }


def test_town_files_resolve_through_pointer_without_listing_all_towns(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(town_reports, "ZONES_PER_FILE", 2)
    files = [
        make_release(file_id, name, 4, ("Extorsion", "2023-11-20", 0.5))
        for file_id, name in enumerate(["a/é", "b"])
    ]
    data_dir = folder(incident_files=files, zone_files=[layer("a/é", 0, 1, 2)])
    landing_dirs = inputs.stage_downloads(spark, data_dir), inputs.stage_layers(
        spark, data_dir
    )
    town_reports.run_town_reports(
        spark, *landing_dirs, read_vocabulary(spark, data_dir), str(tmp_path)
    )

    pointer = json.loads((tmp_path / "towns/current.json").read_bytes())
    assert set(pointer) == {"version", "folder"}
    root = tmp_path / "towns" / pointer["folder"]
    town_key = hashlib.sha256("a/é".encode()).hexdigest()[:32]
    town_files = json.loads((root / town_key / "index.json").read_bytes())["files"]
    line_counts = [
        (
            file["artifact"],
            file["lang"],
            len((root / file["name"]).read_bytes().splitlines()),
        )
        for file in town_files
    ]
    expected = {"map": [2, 1], "series": [1], "shares": [1], "summary": [1]}
    assert line_counts == [
        (name, lang, count)
        for name in expected
        for lang in ("en", "fr")
        for count in expected[name]
    ]


def test_applying_diff_to_old_report_yields_new_report(spark, folder):
    first = make_release(
        1, "a", 1, ("Extorsion", "2023-12-31", 0.5), ("Autre", "2023-12-01", 0.5)
    )
    second = make_release(
        2,
        "a",
        4,
        *[
            ("Extorsion", day, 0.5)
            for day in ("2023-12-01", "2023-12-31", "2024-01-31")
        ],
    )
    old_dir, new_dir = (
        folder(incident_files=files, zone_files=[layer("a", 0)])
        for files in ([first], [first, second])
    )
    facts, expected = (
        {
            row[:4]: row[4]
            for row in collect_sorted_rows(exports.localized_report(spark, data_dir))
        }
        for data_dir in (old_dir, new_dir)
    )
    assert {
        row[:4]: row[4:]
        for row in collect_sorted_rows(exports.report_diff(spark, old_dir))
    } == {key: ("added", None, value) for key, value in facts.items()}
    for *key, change_type, before, after in collect_sorted_rows(
        exports.report_diff(spark, new_dir)
    ):
        assert change_type != "changed" or before != after
        assert facts.pop(tuple(key), "absent") == (
            "absent" if change_type == "added" else before
        )
        if change_type != "removed":
            facts[tuple(key)] = after
    assert facts == expected


def test_report_diff_reuses_layers_and_scans_each_source_once(
    spark, folder, monkeypatch
):
    for module, name in (
        (ingest, "zone_layer_scan"),
        (report, "ShapeIndex"),
        (report, "changed_facts"),
    ):
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    files = [
        make_release(1, "a", 1, *[("Extorsion", "2023-12-31", 0.5)] * 2, ("", "", 0.5)),
        make_release(2, "a", 4),
    ]
    actual = collect_sorted_rows(
        exports.report_diff(
            spark, folder(incident_files=files, zone_files=[layer("a", 0)])
        )
    )

    assert ("fr", "zone_count", "Extorsion", "0", "removed", 2.0, None) in actual
    assert {row[4] for row in actual} == {"removed"}
    assert (ingest.zone_layer_scan.call_count, report.ShapeIndex.call_count) == (1, 1)
    assert (
        get_physical_plan(report.changed_facts.call_args.args[0]).count("FileScan json")
        == 6
    )


def test_invalid_coordinates_affect_latest_date_but_not_percent_change(spark, tmp_path):
    located = (
        [make_incident(day="2023-03-05")] * 10
        + [make_incident(day="2024-03-05")] * 5
        + [make_incident(None, None, None)]
    )
    unlocated = [
        make_incident(day="2024-09-05", place=coords)
        for coords in ((None, None), (1.0, 1.0), (math.nan, 46.0))
    ]
    incidents_df = builders.incidents(spark, located + unlocated)
    report.publish_report(
        incidents_df,
        builders.make_square_grid(spark, 1),
        builders.VOCABULARY,
        str(tmp_path),
    )
    assert collect_sorted_rows(
        report.read_site(spark, str(tmp_path)).filter("lang = 'en'")
    ) == [("en", "0", "Forced entry", 15, -50.0, "September 05, 2024")]


def test_site_shows_only_latest_run_and_merges_shared_labels_for_change_flags(
    spark, folder
):
    old_release = make_release(
        1,
        "a",
        1,
        *[("Extorsion", "2022-12-05", 1.5)] * 10,
        ("Extorsion", "2023-12-05", 1.5),
    )
    same_label_records = [
        (name, "2023-03-05", 0.5) for name in ("Dégradation", "Damage")
    ] * 5
    new_release = make_release(
        2, "a", 4, *same_label_records, *[("Damage", "2024-03-05", 0.5)] * 5
    )
    assert collect_sorted_rows(
        exports.site_refresh(
            spark,
            folder(
                incident_files=[old_release, new_release], zone_files=[layer("a", 0, 1)]
            ),
        )
    ) == [
        ("en", "0", "Damage", 15, -50.0, "March 05, 2024"),
        ("en", "1", "Damage", 0, None, "March 05, 2024"),
        ("fr", "0", "Damage", 10, None, "05 mars 2024"),
        ("fr", "0", "Dégradation", 5, None, "05 mars 2024"),
        ("fr", "1", "Damage", 0, None, "05 mars 2024"),
        ("fr", "1", "Dégradation", 0, None, "05 mars 2024"),
    ]


def test_wide_tables_have_unique_column_per_category(spark, folder):
    categories = [
        "Larcin / dépôt",
        "Dégradation",
        "DAMAGE",
        "damage_2",
        "",
        "/",
        "Zone id",
        "zone_id",
        "a.`b",
    ]
    incident_rows = [make_incident(name) for name in categories] + [
        make_incident("a.`b", "2023-02-05")
    ] * 10
    zones = [
        (zone_id, "town", 1.0, [[make_box(zone_id, 0, zone_id + 1, 1)]])
        for zone_id in (0, 1)
    ]
    data_dir = folder(
        incidents=[(seq, *row) for seq, row in enumerate(incident_rows)], zones=zones
    )
    cells = exports.zone_table_export(spark, data_dir).collect()
    for lang in ("en", "fr"):
        actual = {
            (row.table_name, row.zone_id, row.category): row.value
            for row in cells
            if row.lang == lang
        }
        counts = {
            ("counts", zone_id, name): 1 - zone_id
            for zone_id in (0, 1)
            for name in categories
        }
        assert actual == counts | {
            ("counts", 0, "a.`b"): 11,
            ("changes", 0, "a.`b"): -90,
        }

    english_columns = {
        row.category: row[4:6] for row in cells if row[:2] == ("en", "counts")
    }
    assert len(
        {column for _, column in english_columns.values()} - {"", "zone_id"}
    ) == len(categories)
    assert all(column.startswith(field) for field, column in english_columns.values())
    assert {field for field, column in english_columns.values() if field == column} == {
        "pilfering",
        "damage_2",
        "a.`b",
    }


def test_hexagons_preserve_area_and_population_and_share_vertices(sharded):
    multipolygon_with_hole = [
        [make_box(0, 0, 8, 8), make_box(2, 2, 6, 6)[::-1]],
        [make_box(30, 0, 31, 1)],
    ]
    precincts = [
        (1, 490.0, multipolygon_with_hole),
        (2, math.nan, [[make_box(7, 0, 12, 2)]]),
        (3, 5.0, None),
    ]
    cells = (
        build_hexagon_layer(make_df(sharded, "precincts", precincts))
        .orderBy("r", "q")
        .collect()
    )
    assert [cell.zone_id for cell in cells] == list(range(len(cells)))
    assert sum(cell.land_area for cell in cells) == pytest.approx(
        59 * MAP_UNIT_DEGREES**2
    )
    assert sum(cell.population or 0 for cell in cells) == pytest.approx(490)
    assert {cell.n_precincts for cell in cells} == {1, 2}
    assert None in {cell.population for cell in cells}
    assert max(cell.population or 0 for cell in cells) == pytest.approx(
        10 * 1.5 * math.sqrt(3) * (0.002 / MAP_UNIT_DEGREES) ** 2
    )

    for cell in cells:
        centre = 0.002 * (cell.q + cell.r / 2) * math.sqrt(3), 0.003 * cell.r
        assert [
            math.dist(centre, vertex) for vertex in cell.polygons[0][0]
        ] == pytest.approx([0.002] * 7)
        assert math.dist(centre, to_lon_lat(4, 4)) > MAP_UNIT_DEGREES
    vertex_counts = Counter(
        tuple(vertex) for cell in cells for vertex in cell.polygons[0][0][1:]
    )
    assert len(vertex_counts) == len(
        {(round(x, 7), round(y, 7)) for x, y in vertex_counts}
    )
    assert max(vertex_counts.values()) == 3
