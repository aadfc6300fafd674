"""Check hand-computed results for the queries whose logic is most error-prone in both Spark and SQL."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from hexbeat.queries.catalog import catalog
from tests.builders import (
    CSV_HEADER,
    to_lon_lat,
    make_box,
    make_csv_bytes,
    make_incident,
    collect_sorted_rows,
    write_data_folder,
)

CATEGORY = "Effraction"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given incidents, using a row of unit squares as zones."""

    def run_query(name, incident_rows=(), n_zones=4, **tables):
        zones = [
            (zone_id, "town", 1.0, [[make_box(zone_id, 0, zone_id + 1, 1)]])
            for zone_id in range(n_zones)
        ]
        incidents = [(seq, *row) for seq, row in enumerate(incident_rows)]
        data_dir = write_data_folder(
            tmp_path, incidents=incidents, zones=zones, **tables
        )
        return collect_sorted_rows(catalog()[name].run(spark, data_dir))

    return run_query


def make_incidents_per_zone(*counts, day="2024-03-01"):
    return [
        make_incident(day=day, place=to_lon_lat(zone_id + 0.5, 0.5))
        for zone_id, n in enumerate(counts)
        for _ in range(n)
    ]


def make_release(file_id, month, *days):
    return (
        file_id,
        "a",
        date(2024, month, 1),
        make_csv_bytes(CSV_HEADER, *(f"x,{day},,,," for day in days)),
    )


def test_top_zones_breaks_ties_by_id_and_reports_previous_rank_outside_top_ten(run):
    actual = run(
        "top_zones",
        make_incidents_per_zone(*[2] * 11, 1, day="2023-05-01")
        + make_incidents_per_zone(1, *[0] * 10, 2, 1),
        n_zones=13,
    )
    assert [row[2:] for row in actual] == [
        *[(zone_id + 1, zone_id, 2, 2 / 23, None) for zone_id in range(10)],
        (1, 11, 2, 0.5, 12),
        (2, 0, 1, 0.25, 1),
        (3, 12, 1, 0.25, None),
    ]


def test_legend_classes_assigns_equal_counts_to_same_class(run):
    # The quantile breaks are the 2nd, 3rd, 5th, 6th and 7th sorted counts: 1, 1, 3, 4 and 9.
    actual = run(
        "legend_classes", make_incidents_per_zone(1, 1, 1, 2, 3, 4, 9), n_zones=8
    )
    assert [row[3:] for row in actual] == [
        (1, 1),
        (1, 1),
        (1, 1),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 9),
    ]


def test_incident_concentration_includes_empty_zones(run):
    # Gini numerator: the pairwise absolute differences of 5, 3, 2 and 0 sum to 16, or 32 over ordered pairs.
    assert run("incident_concentration", make_incidents_per_zone(5, 3, 2)) == [
        (CATEGORY, 10, 1, 1, 2, approx(32 / (2 * 4 * 10)))
    ]


def test_weekly_spike_detection_starts_in_week_53(run):
    counts_by_week = {0: 104, 51: 104, 52: 11, 53: 6}
    incident_rows = [
        make_incident(day=date(2023, 1, 2) + timedelta(weeks=week))
        for week, n in counts_by_week.items()
        for _ in range(n)
    ]
    assert run("weekly_spikes", incident_rows) == [
        (1, CATEGORY, date(2024, 1, 7), 11, 4.0, 3.5)
    ]


def test_rolling_changes_can_flag_months_with_no_incidents(run):
    incident_rows = make_incidents_per_zone(
        10, 10, day="2023-02-10"
    ) + make_incidents_per_zone(15, 12, day="2024-02-10")
    incident_rows += [
        make_incident(None, "2023-01-20"),
        make_incident(None, "2024-06-29"),
    ]
    assert run("rolling_changes", incident_rows) == [
        (month_end, 0, CATEGORY, 15, 10, 50.0)
        for month_end in (date(2024, 3, 31), date(2024, 4, 30))
    ]


def test_release_diff_counts_duplicates_in_latest_download_per_release(run):
    day = "2023-12-01"
    files = [
        make_release(1, 1, day, day, ""),
        make_release(2, 4),
        make_release(3, 4, "", day, "2024-02-01"),
    ]
    assert [
        (row[1], row[3], *row[-2:]) for row in run("release_diff", incident_files=files)
    ] == [
        (date(2024, 4, 1), date(2023, 12, 1), 2, 1),
        (date(2024, 4, 1), date(2024, 2, 1), 0, 1),
    ]


def test_series_restatement_uses_first_release_with_complete_month_as_baseline(run):
    files = [
        make_release(1, 1, "2023-11-05", "2023-12-30"),
        make_release(2, 4, "2023-12-30", "2023-12-30", "2024-01-31"),
        make_release(3, 7, "2023-12-30", "2024-01-31", "2024-02-01"),
    ]
    assert [row[2:] for row in run("series_restatement", incident_files=files)] == [
        (date(2023, 11, 30), date(2024, 1, 1), 1, 0),
        (date(2023, 12, 31), date(2024, 4, 1), 2, 1),
    ]


def test_hot_spot_scores(run):
    # The zone counts have a mean of 2 and a standard deviation of 2.
    assert run("hot_spot_scores", make_incidents_per_zone(4, 4)) == [
        (0, 4, 2, 8, approx(math.sqrt(3))),
        (1, 4, 3, 8, approx(1)),
        (2, 0, 3, 4, approx(-1)),
        (3, 0, 2, 0, approx(-math.sqrt(3))),
    ]


def test_morans_i(run):
    # The deviations from the mean are 2, 2, -2 and -2.
    assert run("spatial_autocorrelation", make_incidents_per_zone(4, 4)) == [
        ("town", CATEGORY, 4, 6, approx(4 / 6 * 8 / 16))
    ]


def test_precinct_rollup_distinguishes_null_keys_from_subtotals(run):
    actual = run(
        "precinct_rollup",
        [make_incident(), make_incident(precinct=None, place=(0.0, 0.0))],
    )
    assert len(actual) == 4 * 2 + 4
    assert [row for row in actual if row[0] in (0, 4, 7)] == [
        (0, None, 2024, CATEGORY, 1, 0, 1),
        (0, 1, 2024, CATEGORY, 1, 1, 1),
        (4, None, 2024, CATEGORY, 2, 1, 1),
        (7, None, None, None, 2, 1, 1),
    ]
