import math
import struct
from datetime import date

import pytest

from hexbeat.jobs import ingest
from hexbeat.queries import ingest as queries
from hexbeat.sources import shapefiles
from hexbeat.sources.csv_records import read_incident_csv
from hexbeat.sources.downloads import read_downloads
from hexbeat.sources.replay import land_layers
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS, read_table
from tests.builders import (
    CSV_HEADER,
    MAP_UNIT_DEGREES,
    make_box,
    make_csv_bytes,
    make_df,
    collect_sorted_rows,
    make_shapefile,
    write_data_folder,
)
from tests.comparison import get_physical_plan

WGS84 = 'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137,298.257223563]],UNIT["degree",0.0174533]]'
SQUARE = ([make_box(0, 0, 1, 1)[::-1]], "10", "Quai")


def test_csv_resolves_columns_by_name_and_preserves_accents(spark, tmp_path):
    path = tmp_path / "any name.csv"
    path.write_bytes(
        make_csv_bytes(
            'LAT,NOTE,"LONG",DATE,PDQ,QUART,CATEGORIE',
            '45.5,"à suivre\x85 bac B\\",-73.6,2024-03-01,7,soir,"Autre, dit ""à classer"""',
            ',,"",,n/d,nuit , Dégradation\\',
            ending="\r\n",
        )
    )
    assert collect_sorted_rows(
        read_incident_csv(spark, str(path)), "seq.record_no", *INCIDENT_VALUE_COLUMNS
    ) == [
        (1, 'Autre, dit "à classer"', date(2024, 3, 1), "soir", 7, -73.6, 45.5),
        (2, " Dégradation\\", None, "nuit ", None, None, None),
    ]


def test_small_files_are_packed_into_partitions_by_size(spark, tmp_path):
    session = spark.newSession()
    for file_no in range(400):
        (tmp_path / f"{file_no}.csv").write_bytes(
            make_csv_bytes(
                CSV_HEADER, *[f"Méfait,2024-03-01,jour,{file_no},-73.5,45.5"] * 2
            )
        )
    df = read_incident_csv(session, str(tmp_path))
    assert df.rdd.getNumPartitions() <= session.sparkContext.defaultParallelism + 1
    assert sorted(collect_sorted_rows(df, "precinct", "seq.record_no")) == [
        (file_no, record_no) for file_no in range(400) for record_no in (1, 2)
    ]
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_small_download_is_single_row_before_header_join(spark, tmp_path):
    for file_id in range(3):
        (tmp_path / f"{file_id}_2024-04-01_a.csv").write_bytes(
            make_csv_bytes(CSV_HEADER, *["x,,,,,"] * 50)
        )
    downloads = read_downloads(spark, str(tmp_path))
    assert downloads.lines.count() == 3
    assert collect_sorted_rows(downloads.incidents, "file_id", "record_no") == [
        (file_id, record_no) for file_id in range(3) for record_no in range(1, 51)
    ]


@pytest.mark.parametrize("split_bytes", [20, 60, 100_000])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    session = spark.newSession()
    header = CSV_HEADER.encode()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    # The irregular line endings and truncated records are synthetic test data.
    contents = [
        b"\xef\xbb\xbf" + header + b"\r\n\xe9,,,,,",
        b"\n\r\n"
        + header
        + b"\n\n\r\r\na\rb,,,,,\r\n\r\n\xef\xbb\xbf\x85,,,,,\ncut \xe9\n\xe0\r",
        b"\n\r\n\r",
        b"\xef\xbb\xbf",
        header,
        b"\xff\xe9",
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}_2024-04-01_a.csv").write_bytes(content)
    downloads = read_downloads(session, str(tmp_path))
    assert collect_sorted_rows(downloads.files, "file_id", "readable") == [
        (file_id, file_id in (0, 1, 4)) for file_id in range(6)
    ]
    assert collect_sorted_rows(
        downloads.records, "file_id", "record_no", "status", "raw", "category"
    ) == [
        (0, 1, "ok", None, "é"),
        (1, 1, "bad_fields", "\r", None),
        (1, 2, "ok", None, "a\rb"),
        (1, 3, "ok", None, "ï»¿\x85"),
        (1, 4, "bad_fields", "cut é", None),
        (1, 5, "bad_fields", "à", None),
        (2, 0, "bad_file", None, None),
        (3, 0, "bad_file", None, None),
        (5, 0, "bad_file", "ÿé", None),
    ]


def test_superseded_download_records_are_still_validated(sharded, tmp_path):
    # The invalid date is synthetic test data.
    (tmp_path / "1_2024-01-01_a.csv").write_bytes(
        make_csv_bytes(CSV_HEADER, "old,,,,,", "old,soon,,,,")
    )
    (tmp_path / "2_2024-04-01_a.csv").write_bytes(
        make_csv_bytes(CSV_HEADER, "new,,,7,,")
    )
    (tmp_path / "3_2024-07-01_a.csv").touch()
    store = ingest.refresh_releases(sharded, str(tmp_path), str(tmp_path / "_store"))
    assert collect_sorted_rows(
        store.read(ingest.CURRENT_RECORDS), "file_id", "category", "precinct"
    ) == [(2, "new", 7)]
    rejected = collect_sorted_rows(store.read(ingest.QUARANTINED_RECORDS))
    assert rejected == [(1, 2, "bad_date", "old,soon,,,,"), (3, 0, "bad_file", None)]


def test_record_numbers_are_stable_across_file_splits(sharded, tmp_path):
    session = sharded.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        f"Méfait,2024-03-01,jour,{record_no},-73.5,45.5" + "\n" * (record_no % 3)
        for record_no in range(1, 601)
    ]
    (tmp_path / "long.csv").write_bytes(
        make_csv_bytes("\n" * 3_000, CSV_HEADER, *lines)
    )
    df = read_incident_csv(session, str(tmp_path))
    # Change the split size between the two scans, as losing executors would.
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    actual = collect_sorted_rows(df, "seq.record_no", "precinct")
    assert actual == [(record_no, record_no) for record_no in range(1, 601)]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_csv_bytes(CSV_HEADER, '"' + 'a,""' * 50_000 + '",,,,,')
    )
    assert read_incident_csv(spark, str(tmp_path)).first().category == 'a,"' * 50_000


def test_rejected_records_include_raw_text_and_reason(spark, tmp_path):
    # The malformed records and the error page are synthetic test data.
    malformed_lines = [
        '"open,2024-03-01,jour,1,1,1',
        '"a"b,2024-03-01,jour,1,1,1',
        "too,few",
        "é,2024-02-30,jour,1,1,1",
    ]
    (tmp_path / "1_2024-04-01_a.csv").write_bytes(
        make_csv_bytes(CSV_HEADER, *malformed_lines)
    )
    (tmp_path / "2_2024-04-01_b.csv").write_bytes(make_csv_bytes("<html>", "Not found"))
    (tmp_path / "3_2024-04-01_c.csv").touch()
    assert collect_sorted_rows(read_downloads(spark, str(tmp_path)).rejected) == [
        *[
            (1, record_no, "bad_fields", line)
            for record_no, line in enumerate(malformed_lines[:3], 1)
        ],
        (1, 4, "bad_date", malformed_lines[3]),
        (2, 0, "bad_file", "<html>"),
        (2, 1, "bad_file", "Not found"),
        (3, 0, "bad_file", None),
    ]


def test_misnamed_downloads_are_quarantined_without_blocking_valid_files(
    spark, tmp_path
):
    def write_and_ingest(*names):
        for name in names:
            (tmp_path / name).write_bytes(make_csv_bytes(CSV_HEADER, "x,,,,,"))
        store = ingest.ingest_downloads(spark, str(tmp_path), str(tmp_path / "_store"))
        assert collect_sorted_rows(
            store.read(ingest.RECORDS), "file_id"
        ) == collect_sorted_rows(store.read(ingest.LOADED_FILES), "file_id")
        quarantined = dict(store.read(ingest.QUARANTINED_FILES).collect())
        return (
            collect_sorted_rows(store.read(ingest.LOADED_FILES), "publisher"),
            quarantined,
        )

    invalid_names = [
        "latest copy.csv",
        "1_a.csv",
        "1_2024-02-30_a.csv",
        "9" * 30 + "_2024-04-01_a.csv",
    ]
    duplicate_id_names = ["2_2024-04-01_b.csv", "2_2024-04-01_c.csv"]
    loaded, quarantined = write_and_ingest(
        "1_2024-04-01_a+100%.csv", *invalid_names, *duplicate_id_names
    )
    assert (loaded, quarantined.keys()) == (
        [("a+100%",)],
        {*invalid_names, *duplicate_id_names},
    )
    loaded, quarantined = write_and_ingest("1_2024-07-01_d.csv", "3_2024-04-01_e.csv")
    assert loaded == [("a+100%",), ("e",)]
    assert {
        name for name, reason in quarantined.items() if reason == "repeated file id"
    } == {*duplicate_id_names, "1_2024-07-01_d.csv"}


def test_path_unsafe_names_round_trip_through_landing(spark, tmp_path):
    names = sorted(["", ".", "_a", "@b", "*c+ d", "é" * 45, "x" * 1_000])
    files = [
        (file_id, name, date(2024, 4, 1), make_csv_bytes(CSV_HEADER, "x,,,,,"))
        for file_id, name in enumerate(names)
    ]
    layers = [(name, *make_shapefile([SQUARE]), None, None) for name in names]
    data_dir = write_data_folder(tmp_path, incident_files=files, zone_files=layers)
    assert collect_sorted_rows(
        queries.release_refresh(spark, data_dir), "file_id", "publisher"
    ) == list(enumerate(names))
    assert collect_sorted_rows(
        queries.zone_layer_ingest(spark, data_dir), "zone_id", "layer"
    ) == list(enumerate(names))


@pytest.fixture
def landed(spark, tmp_path):
    def land_and_read(*layers):
        land_layers(make_df(spark, "zone_files", layers), str(tmp_path))
        return shapefiles.read_layer_files(spark, str(tmp_path))

    return land_and_read


def test_stored_shapes_are_read_without_array_transforms(spark, landed, tmp_path):
    landed(("a", *make_shapefile([SQUARE]), None, None))
    zones_df = ingest.ingest_layers(
        spark, str(tmp_path), str(tmp_path / "_store")
    ).read(ingest.ZONES)
    assert "transform(" not in get_physical_plan(zones_df)
    assert collect_sorted_rows(zones_df, "layer", "polygons") == [
        ("a", [[make_box(0, 0, 1, 1)]])
    ]


def test_holes_are_assigned_to_smallest_enclosing_shell(landed):
    outer_shell = make_box(0, 0, 9, 9)
    outer_hole = make_box(1, 1, 8, 8)
    inner_shell = make_box(2, 2, 7, 7)
    inner_hole = make_box(3, 3, 4, 4)
    disjoint_shell = make_box(20, 0, 21, 1)
    files = make_shapefile(
        [
            (
                [
                    inner_hole,
                    disjoint_shell[::-1],
                    outer_shell[::-1],
                    inner_shell[::-1],
                    outer_hole,
                ],
                "",
                "",
            )
        ]
    )
    records_df, _ = shapefiles.zone_layer_scan(landed(("a", *files, None, None)))
    assert records_df.first().polygons == [
        [disjoint_shell],
        [outer_shell, outer_hole[::-1]],
        [inner_shell, inner_hole[::-1]],
    ]


def test_corrupt_chunk_rejects_entire_layer(landed):
    shp, shx, dbf = make_shapefile([SQUARE] * 7)
    # Deliberately corrupt the last record by changing its shape type to polyline.
    corrupt_shp = shp[:-128] + b"\x03" + shp[-127:]
    layers = landed(
        ("good", shp, shx, dbf, None, None), ("bad", corrupt_shp, shx, dbf, None, None)
    )
    records_df, rejected_df = shapefiles.zone_layer_scan(layers, chunk_records=2)
    assert collect_sorted_rows(records_df, "layer", "record_no") == [
        ("good", record_no) for record_no in range(7)
    ]
    assert collect_sorted_rows(rejected_df) == [
        ("bad", "bad_file", "shape type 3 is not a polygon")
    ]


def test_layer_ingest_assigns_ids_computes_stats_and_rejects_invalid_layers(
    spark, tmp_path
):
    record_with_hole = (
        [make_box(0, 0, 4, 4)[::-1], make_box(6, 0, 7, 1)[::-1], make_box(1, 1, 2, 2)],
        "12.5",
        "Île à l'Ours",
    )
    shp, shx, dbf = make_shapefile([SQUARE])
    layers = [
        ("é", *make_shapefile([record_with_hole], "latin-1"), WGS84, "88591"),
        ("_z a/b%.", *make_shapefile([(None, "", ""), record_with_hole]), None, None),
        ("Z", shp, shx, dbf.replace(b"POP", b"HAB"), None, "UTF-8\n"),
        ("cut", shp[:-8], shx, dbf, WGS84, None),
        ("empty", b"", b"", b"", None, None),
        ("no records", *make_shapefile([]), None, None),
        (
            "open",
            *make_shapefile([([make_box(0, 0, 1, 1)[:0:-1]], "", "")]),
            None,
            None,
        ),
        (
            "other datum",
            shp,
            shx,
            dbf,
            WGS84.replace('DATUM["WGS_1984"', 'DATUM["NAD83"'),
            None,
        ),
        ("projected and cut", shp[:-8], shx, dbf, f'PROJCS["Grid",{WGS84}]', None),
    ]
    expected_attributes = (
        12.5,
        "Île à l'Ours",
        2,
        1,
        15,
        16 * MAP_UNIT_DEGREES**2,
        15 * MAP_UNIT_DEGREES**2,
    )
    assert collect_sorted_rows(
        queries.zone_layer_ingest(spark, write_data_folder(tmp_path, zone_files=layers))
    ) == [
        (
            "Z",
            0,
            "ok",
            0,
            None,
            "Quai",
            1,
            0,
            5,
            MAP_UNIT_DEGREES**2,
            MAP_UNIT_DEGREES**2,
        ),
        ("_z a/b%.", 0, "ok", 1, None, None, 0, 0, 0, 0.0, 0.0),
        ("_z a/b%.", 1, "ok", 2, *expected_attributes),
        *[(layer, -1, "bad_file", *[None] * 8) for layer in ("cut", "empty", "open")],
        *[
            (layer, -1, "bad_crs", *[None] * 8)
            for layer in ("other datum", "projected and cut")
        ],
        ("é", 0, "ok", 3, *expected_attributes),
    ]


def test_sample_zones_round_trip_through_shapefiles_and_ingest_is_idempotent(
    spark, small_dir, tmp_path
):
    source_rows = collect_sorted_rows(
        read_table(spark, small_dir, "zones"),
        "layer",
        "zone_id",
        "population",
        "polygons",
    )
    records_by_layer = {layer: [] for layer, *_ in source_rows}
    for layer, _, population, shape in source_rows:
        rings = shape and [ring[::-1] for polygon in shape for ring in polygon]
        records_by_layer[layer].append(
            (rings, "" if population is None else str(population), "")
        )
    layers_df = make_df(
        spark,
        "zone_files",
        [
            (layer, *make_shapefile(records), WGS84, None)
            for layer, records in records_by_layer.items()
        ],
    )
    land_layers(layers_df, str(tmp_path / "landing"))

    expected = [
        (zone_id, layer, population, shape, "EPSG:4326")
        for zone_id, (layer, _, population, shape) in enumerate(source_rows)
    ]
    for _ in range(2):
        store = ingest.ingest_layers(
            spark, str(tmp_path / "landing"), str(tmp_path / "store")
        )
        assert (
            collect_sorted_rows(
                store.read(ingest.ZONES),
                "zone_id",
                "layer",
                "population",
                "polygons",
                "crs",
            )
            == expected
        )
