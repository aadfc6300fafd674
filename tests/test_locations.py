import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexbeat.functions.positions import METRES_PER_DEGREE
from hexbeat.operators import centres, clusters, repeats, sketches
from hexbeat.queries import inputs, locations
from hexbeat.spatial import proximity
from hexbeat.spatial.strips import StripIndex
from tests.builders import (
    make_df,
    make_incident,
    incidents,
    collect_sorted_rows,
    write_data_folder,
)
from tests.comparison import assert_tables_equal, get_physical_plan, run_duckdb_sql


def offset_by_metres(east, north, lat=46.0):
    return -74 + east / 111_195 / math.cos(math.radians(lat)), lat + north / 111_195


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Dense clusters of distinct points with gaps just under and just over 100 metres, at mid and high latitudes."""
    rng = random.Random(8)
    points = []
    for lat in (46.0, 84.9):
        for west in (0, 158, 319, 480):
            points += [
                offset_by_metres(west + rng.uniform(0, 60), rng.uniform(0, 60), lat)
                for _ in range(120)
            ]
        points += [
            offset_by_metres(rng.uniform(-300, 900), rng.uniform(-300, 400), lat)
            for _ in range(60)
        ]
    days = [f"2024-01-{day:02d}" for day in range(1, 32)]
    rows = [
        (seq, *make_incident(day=rng.choice(days), place=point))
        for seq, point in enumerate(points + points[:50])
    ]
    return write_data_folder(tmp_path_factory.mktemp("dense"), incidents=rows)


def test_dense_cell_clustering_matches_brute_force(spark, dense_dir):
    result_df = clusters.find_density_clusters(
        inputs.load_mappable_incidents(spark, dense_dir), crowded_spots=30
    )
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(locations.DENSITY_CLUSTERS_SQL, dense_dir)
    )


def test_cells_linked_by_a_single_pair_form_one_cluster(spark):
    def make_point_grid(start_m, step_m):
        return [
            offset_by_metres(start_m + step_m * (i % 8), step_m * (i // 8))
            for i in range(40)
        ]

    points = (
        make_point_grid(0, -0.01)
        + make_point_grid(99.9999, 0.01)
        + make_point_grid(200.0701, 0.01)
    )
    result_df = clusters.find_density_clusters(
        incidents(spark, [make_incident(place=point) for point in points]),
        crowded_spots=3,
        min_incidents=3,
    )
    assert collect_sorted_rows(result_df.groupBy("cluster_id").count()) == [
        (0, 80),
        (80, 40),
    ]


@pytest.mark.parametrize(
    ("crowded_from", "rows_per_task"),
    [(10_000, 10_000), (1, 10_000), (40, 150), (40, 30)],
)
def test_near_repeats_match_sql_for_pairwise_and_counting_strategies(
    sharded, dense_dir, crowded_from, rows_per_task
):
    incidents_df = inputs.load_mappable_incidents(sharded, dense_dir)
    result_df = repeats.count_near_repeats(
        incidents_df, crowded_from=crowded_from, rows_per_task=rows_per_task
    )
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(locations.NEAR_REPEATS_SQL, dense_dir)
    )


@pytest.fixture(scope="module")
def borders_dir(tmp_path_factory):
    """Incidents on both sides of the boundary between two rows of blocks, spanning more than one block's width."""
    rng = random.Random(9)
    block_m = 200 * proximity.BLOCK_RADII
    block_height_deg = block_m / METRES_PER_DEGREE
    rows = []
    for seq in range(6_000):
        boundary_lat = rng.choice((46.0, 84.9)) // block_height_deg * block_height_deg
        point = offset_by_metres(
            rng.uniform(0, 1.5 * block_m), rng.uniform(-250, 250), boundary_lat
        )
        rows.append(
            (
                seq,
                *make_incident(
                    day=date(2024, 1, 1) + timedelta(rng.randrange(40)), place=point
                ),
            )
        )
    return write_data_folder(tmp_path_factory.mktemp("borders"), incidents=rows)


@pytest.mark.parametrize("blocks_per_task", [0.1, 4, 1_000])
def test_near_repeats_cross_sparse_and_dense_block_boundaries(
    sharded, borders_dir, monkeypatch, blocks_per_task
):
    monkeypatch.setattr(proximity, "BLOCKS_PER_TASK", blocks_per_task)
    result_df = locations.near_repeats(sharded, borders_dir)
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_sql(locations.NEAR_REPEATS_SQL, borders_dir)
    )


def test_near_repeats_shuffle_points_before_exploding_to_cells(sharded, monkeypatch):
    captured_dfs = []
    original_per_occasion = repeats._per_occasion
    monkeypatch.setattr(
        repeats,
        "_per_occasion",
        lambda pairs_df: captured_dfs.append(pairs_df)
        or original_per_occasion(pairs_df),
    )
    repeats.count_near_repeats(
        incidents(sharded, [make_incident(str(i)) for i in range(50)])
    )

    plan_lines = get_physical_plan(captured_dfs[0]).splitlines()
    exchange_indices = [i for i, line in enumerate(plan_lines) if "Exchange" in line]
    assert len(exchange_indices) == 2
    assert any(
        "Generate" in line
        for line in plan_lines[exchange_indices[0] : exchange_indices[1]]
    )
    assert not any(" AS x#" in line for line in plan_lines[exchange_indices[1] :])


def test_near_repeats_handle_nulls_duplicates_and_empty_input(sharded):
    first = make_incident(day="2024-03-01")
    second = make_incident(day="2024-03-04")
    rows_with_nulls = [
        make_incident(None),
        make_incident(day=None),
        make_incident(day="2024-03-04", place=(None, None)),
    ]
    rows = [
        (0, *first),
        (0, *first),
        (1, *second),
        (1, *second),
        (None, *second),
        *[(2, *row) for row in rows_with_nulls],
    ]
    result_df = repeats.count_near_repeats(make_df(sharded, "incidents", rows))
    assert collect_sorted_rows(result_df) == [
        (None, 2, 3),
        (0, 0, None),
        (0, 0, None),
        (1, 2, 3),
        (1, 2, 3),
        (2, 0, None),
    ]
    assert repeats.count_near_repeats(make_df(sharded, "incidents", [])).isEmpty()


@pytest.mark.parametrize(
    ("n_points", "spread_m", "chord_m"),
    [(1, 300, 200), (3_000, 300, 200), (900, 4e5, 3e5)],
)
def test_strip_index_matches_brute_force(n_points, spread_m, chord_m):
    rng = np.random.default_rng(n_points)
    coords = np.array([1.2e6, -4.2e6, 4.6e6]) + rng.normal(
        0, spread_m, size=(n_points + 500, 3)
    )
    points, query_points = np.split(
        coords * 6_371_000 / np.linalg.norm(coords, axis=1, keepdims=True), [n_points]
    )
    bins = rng.integers(0, 3, size=n_points)
    weights = rng.integers(1, 9, size=n_points)
    within_radius = np.linalg.norm(query_points[:, None] - points, axis=2) <= chord_m
    expected = within_radius @ (
        np.eye(bins.max() + 1, dtype=int)[bins] * weights[:, None]
    )
    assert (
        StripIndex(points, bins, weights, chord_m).weights_near(query_points)
        == expected
    ).all()


def find_min_mean_distance(points):
    """Return the lowest mean distance to the points, trying a coarse-to-fine grid search and each point as the centre."""
    centre, search_radius = np.median(points.real) + 1j * np.median(points.imag), 20.0
    grid = (np.linspace(-1, 1, 7)[:, None] + 1j * np.linspace(-1, 1, 7)).ravel()
    for _ in range(70):
        candidates = centre + search_radius * grid
        centre, search_radius = (
            candidates[np.abs(candidates[:, None] - points).mean(axis=1).argmin()],
            search_radius * 0.7,
        )
    return min(
        np.abs(points - candidate).mean() for candidate in [centre, *np.unique(points)]
    )


def assert_near_optimal(incidents_df):
    incidents_pdf = incidents_df.where("precinct IS NOT NULL").toPandas()
    centres_by_precinct = {
        row.precinct: row
        for row in centres.compute_precinct_median_centres(incidents_df).collect()
    }
    assert centres_by_precinct.keys() == set(incidents_pdf.precinct)
    for precinct, group in incidents_pdf.groupby("precinct"):
        points, row = (group.lon + 1j * group.lat).to_numpy(), centres_by_precinct[
            precinct
        ]
        assert row.n == len(points)
        assert row.mean_distance == pytest.approx(
            np.abs(points - complex(row.centre_lon, row.centre_lat)).mean()
        )
        assert row.mean_distance <= find_min_mean_distance(points) * 1.001 + 1e-9
    return centres_by_precinct


def test_median_centres_are_near_optimal_on_sample_data(spark, small_dir):
    assert_near_optimal(inputs.load_mappable_incidents(spark, small_dir))


def test_median_centres_are_near_optimal_for_degenerate_precincts(spark):
    rng = random.Random(9)
    point_cloud = [
        offset_by_metres(rng.gauss(0, 50), rng.gauss(0, 50)) for _ in range(100)
    ]
    layouts = [
        [offset_by_metres(5, 5)] * 4,
        [offset_by_metres(0, 0), offset_by_metres(900, 400)],
        [
            offset_by_metres(offset_m, 2 * offset_m)
            for offset_m in (0, 1, 2, 5_000, 90_000)
        ],
        point_cloud + [offset_by_metres(300_000, 200_000)] * 101,
        point_cloud + [offset_by_metres(300_000, 200_000)] * 99,
        [offset_by_metres(0, 0)] * 10
        + [offset_by_metres(100, 0)] * 7
        + [offset_by_metres(0, 100)] * 7,
    ]
    rows = [
        make_incident(precinct=precinct, place=point)
        for precinct, points in enumerate(layouts)
        for point in points
    ]
    centres_by_precinct = assert_near_optimal(
        incidents(spark, [*rows, make_incident(precinct=None)])
    )
    assert centres_by_precinct[0][2:] == (*offset_by_metres(5, 5), 0.0)


def test_approx_distinct_locations_are_close_to_exact_counts(spark, medium_dir):
    exact_counts = run_duckdb_sql(
        f"""
        SELECT category, period, count(*) AS n, count(DISTINCT (lon, lat)) AS n_spots
        FROM {inputs.LOCATED_INCIDENTS_SQL}, unnest([strftime(event_date, '%Y-%m'), strftime(event_date, '%Y'), 'all']) AS p(period)
        WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
        medium_dir,
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in zip(*exact_counts.to_pydict().values())
    ]
    assert (
        collect_sorted_rows(locations.approx_distinct_locations(spark, medium_dir))
        == expected
    )


def test_map_extent_quantiles_are_input_values_within_rank_error(spark, medium_dir):
    groups = dict(
        list(
            inputs.load_located_incidents(spark, medium_dir)
            .toPandas()
            .groupby("precinct")
        )
    )
    extents = locations.approx_map_extent(spark, medium_dir).collect()
    assert {row.precinct: row.n for row in extents} == {
        precinct: len(group) for precinct, group in groups.items()
    }
    for precinct, n, *estimates in extents:
        for axis, quantile, estimate in zip(
            ["lon"] * 3 + ["lat"] * 3, [0.02, 0.5, 0.98] * 2, estimates
        ):
            values = groups[precinct][axis].to_numpy()
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * n - 1


def test_finds_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark):
    lon_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id BETWEEN 1 AND 400 THEN -2 WHEN id % 3000 = 1 THEN -3 ELSE id END"
    points_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"double({lon_expr}) AS lon", "46D AS lat"
    )
    assert collect_sorted_rows(sketches.find_frequent_locations(points_df)) == [
        (-2.0, 46.0, 400, 300_000),
        (-1.0, 46.0, 300, 300_000),
    ]


def test_map_point_sample_is_uniform_weighted_and_deterministic(spark, medium_dir):
    zoned_df = inputs.load_zoned_incidents(spark, medium_dir)
    sample_df = sketches.sample_map_points(zoned_df)
    assert "WindowGroupLimit" in get_physical_plan(sample_df)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sketches.sample_map_points(
            zoned_df.repartition(5).sortWithinPartitions(F.desc("seq"))
        )
    )

    zoned_pdf = zoned_df.toPandas()
    seq_by_zone = zoned_pdf.groupby("zone_id").seq
    zoned_pdf["place"] = (seq_by_zone.rank() - 0.5) / seq_by_zone.transform("size")
    sample_pdf = sample_df.toPandas().merge(
        zoned_pdf, on=["zone_id", "seq", "lon", "lat"], validate="1:1"
    )
    assert (
        sample_pdf.groupby("zone_id").size().equals(seq_by_zone.size().clip(upper=20))
    )
    assert sample_pdf.groupby("zone_id").weight.sum().to_numpy() == pytest.approx(
        seq_by_zone.size().to_numpy()
    )
    assert sample_pdf.place.mean() == pytest.approx(
        0.5, abs=2 / math.sqrt(len(sample_pdf))
    )
