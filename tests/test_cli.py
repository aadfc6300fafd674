from pathlib import Path

import pytest

from hexbeat.cli import main
from hexbeat.jobs.corrections import ZONE_COUNTS
from hexbeat.storage.store import Store
from hexbeat.streaming.zones import LIVE_COUNTS
from tests.builders import (
    make_box,
    make_incident,
    collect_sorted_rows,
    update,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        tmp_path,
        incidents=[(1, *make_incident()), (2, *make_incident())],
        incident_updates=[update(1, 2, "2024-03-02", None)],
        zones=[(7, "town", 1.0, [[make_box(0, 0, 1, 1)]])],
    )


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "empty_zones                 The zones in which no incident"
        in capsys.readouterr().out
    )


def test_query_publishes_result(spark, data_dir, capsys):
    main(
        ["query", "category_totals", "--data", data_dir, "--output", f"{data_dir}/out"]
    )
    assert collect_sorted_rows(spark.read.parquet(capsys.readouterr().out.strip())) == [
        ("Effraction", 2)
    ]


def test_store_is_loaded_corrected_and_compacted(spark, data_dir):
    main(
        [
            "correct",
            "--data",
            data_dir,
            "--updates",
            f"{data_dir}/incident_updates.parquet",
            "--store",
            f"{data_dir}/store",
        ]
    )
    main(["compact", "--store", f"{data_dir}/store"])
    assert collect_sorted_rows(Store(spark, f"{data_dir}/store").read(ZONE_COUNTS)) == [
        (7, "Effraction", 1)
    ]


def test_stream_processes_available_data_and_stops(spark, data_dir):
    spark.read.parquet(f"{data_dir}/incidents.parquet").write.parquet(
        f"{data_dir}/feed"
    )
    command = [
        "stream",
        "zone-counts",
        "--feed",
        f"{data_dir}/feed",
        "--store",
        f"{data_dir}/store",
    ]
    with pytest.raises(SystemExit):
        main(command)
    main([*command, "--data", data_dir])
    assert collect_sorted_rows(
        Store(spark, f"{data_dir}/store").read(LIVE_COUNTS), "zone_id", "n"
    ) == [(7, 2)]


def test_tiles_are_written_in_zxy_layout_per_language(data_dir, capsys):
    main(["tiles", "--data", data_dir, "--output", f"{data_dir}/tiles", "--zooms", "9"])
    output_dir = Path(capsys.readouterr().out.strip())
    assert sorted(
        str(path.relative_to(output_dir)) for path in output_dir.rglob("*.pbf")
    ) == [
        "en/9/150/182.pbf",
        "fr/9/150/182.pbf",
    ]
