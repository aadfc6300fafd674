import random
import re
from itertools import combinations, product

import pytest

from hexbeat.operators.zones import assign_zones
from hexbeat.sources.tables import read_incidents, read_zones
from hexbeat.spatial.index import ShapeIndex
from hexbeat.spatial.overlay import compute_overlap_areas
from hexbeat.spatial.shapes import compute_area_and_centroid
from tests.builders import (
    MAP_UNIT_DEGREES,
    to_lon_lat,
    make_box,
    make_incident,
    incidents,
    make_ring,
    collect_sorted_rows,
    write_data_folder,
    zones,
)
from tests.comparison import get_physical_plan
from tests.geometry import exact_overlap_area, random_star_polygon, is_strictly_inside

TOUCHING_SHAPES = [
    [[make_box(0, 0, 2, 2)], [make_box(0, 2, 3, 4)], [make_box(2, 0, 4, 1)]],
    [
        [
            make_box(5, 0, 11, 6),
            make_ring((8, 0), (7, 2), (9, 2)),
            make_ring((5, 4), (6, 5), (6, 3)),
        ]
    ],
    [
        [
            make_ring(
                (0, 6),
                (2, 6),
                (2, 6),
                (4, 6),
                (4, 10),
                (3, 10),
                (3, 8),
                (2, 9),
                (1, 8),
                (1, 10),
                (0, 10),
            )
        ]
    ],
]


def run_point_in_zone(spark, shapes, points):
    incidents_df = incidents(
        spark, [make_incident(place=to_lon_lat(*point)) for point in points]
    )
    return collect_sorted_rows(
        assign_zones(incidents_df, zones(spark, shapes)), "seq", "zone_id"
    )


def brute_force_point_in_zone(shapes, points):
    pairs = product(enumerate(points), enumerate(shapes))
    return [
        (seq, zone_id)
        for (seq, point), (zone_id, shape) in pairs
        if is_strictly_inside(shape, to_lon_lat(*point))
    ]


def test_point_in_zone_handles_holes_boundaries_multipolygons_and_overlaps(spark):
    shapes = [
        [[make_box(0, 0, 4, 4), make_box(1, 1, 2, 2)[::-1]]],
        [[make_ring((4, 0), (8, 0), (8, 2), (6, 2), (6, 4), (4, 4))]],
        [[make_box(10, 0, 11, 1)], [make_box(3, 3, 5, 5)]],
        None,
    ]
    expected = {
        (0.5, 0.5): [0],
        (0.5, 1): [0],
        (1.5, 1.5): [],
        (1, 1.5): [],
        (4, 1): [],
        (0, 0): [],
        (7, 3): [],
        (7, 2): [],
        (5, 2): [1],
        (10.5, 0.5): [2],
        (3.5, 3.5): [0, 2],
    }
    matches = [
        (seq, zone_id)
        for seq, zone_ids in enumerate(expected.values())
        for zone_id in zone_ids
    ]
    assert run_point_in_zone(spark, shapes, expected) == matches


@pytest.mark.parametrize("session", ["spark", "sharded"])
def test_containment_matches_brute_force_on_a_lattice(request, session):
    rng = random.Random(4)
    shapes = TOUCHING_SHAPES + [
        random_star_polygon(rng, rng.randrange(12), rng.randrange(12))
        for _ in range(60)
    ]
    points = [(x / 2, y / 2) for x in range(-8, 32) for y in range(-8, 32)] + [
        (0.5, 0.5)
    ] * 800
    assert run_point_in_zone(
        request.getfixturevalue(session), shapes, points
    ) == brute_force_point_in_zone(shapes, points)


def test_unclosed_ring_raises_error(spark):
    with pytest.raises(Exception, match="must end on its first vertex"):
        ShapeIndex(zones(spark, [[[make_box(0, 0, 1, 1)[:-1]]]]))


def make_mixed_size_layer():
    return [[[make_box(x, 0, x + 1, 1)]] for x in range(2_000)] + [
        [[make_ring((-900, -200), (900, -200), (0, 5_000))]]
    ]


def test_oversized_shape_is_indexed_at_coarser_grid_level(spark):
    shapes = make_mixed_size_layer()
    points = [(0.5, 0.5), (1, 0.5), (950.5, 0.5), (-300, 1_000), (-800, 4_000)]
    grid = ShapeIndex(zones(spark, shapes)).grid
    assert len(grid.levels) == 2
    assert grid.max_entries < 5 * len(shapes)
    assert run_point_in_zone(spark, shapes, points) == brute_force_point_in_zone(
        shapes, points
    )


def test_spatial_join_uses_broadcast_hash_join_with_codegen_and_column_pruning(
    spark, small_dir
):
    zoned_df = assign_zones(
        read_incidents(spark, small_dir), read_zones(spark, small_dir)
    )
    counts_df = zoned_df.groupBy("zone_id").count()
    counts_df.collect()
    plan = get_physical_plan(counts_df)
    assert any(
        "*(" in line and "BroadcastHashJoin" in line for line in plan.splitlines()
    )
    assert "ReadSchema: struct<lon:double,lat:double>" in plan


def test_filters_are_pushed_down_through_salted_join(sharded, small_dir):
    zoned_df = assign_zones(
        read_incidents(sharded, small_dir), read_zones(sharded, small_dir)
    )
    plan = get_physical_plan(zoned_df.filter("shift = 'nuit'"))
    assert "SortMergeJoin" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(shift\)", plan)


def test_overlap_areas_match_exact_clipping(sharded):
    rng = random.Random(5)
    shapes = TOUCHING_SHAPES + [
        random_star_polygon(rng, rng.randrange(12), rng.randrange(12)) for _ in range(7)
    ]
    shapes.append(shapes[-1])
    exact_areas = {
        (a, b): exact_overlap_area(shapes[a], shapes[b])
        for a, b in combinations(range(len(shapes)), 2)
    }
    actual = compute_overlap_areas(
        zones(sharded, shapes).selectExpr("zone_id AS id", "polygons")
    ).collect()
    assert {(a, b): area for a, b, area in actual} == pytest.approx(
        {pair: area for pair, area in exact_areas.items() if area > 1e-10},
        rel=1e-11,
        abs=0,
    )


def test_overlap_areas_are_not_double_counted_across_grid_levels(spark):
    overlaps_df = compute_overlap_areas(
        zones(spark, make_mixed_size_layer()).selectExpr("zone_id AS id", "polygons")
    )
    assert collect_sorted_rows(overlaps_df.filter("a_id < 800")) == [
        (zone_id, 2_000, pytest.approx(MAP_UNIT_DEGREES**2)) for zone_id in range(800)
    ]


def test_self_overlap_equals_area_for_sample_zones(spark, medium_dir):
    shapes_df = read_zones(spark, medium_dir).selectExpr("zone_id AS id", "polygons")
    self_overlaps = dict(
        compute_overlap_areas(shapes_df, shapes_df)
        .filter("a_id = b_id")
        .drop("b_id")
        .collect()
    )
    assert self_overlaps == pytest.approx(
        dict(
            collect_sorted_rows(
                compute_area_and_centroid(shapes_df, "id"), "id", "area"
            )
        ),
        rel=1e-11,
        abs=0,
    )


@pytest.fixture
def overlapping_dir(tmp_path):
    points = [
        to_lon_lat(1.5, 0.5),
        to_lon_lat(1.5, 0.5),
        to_lon_lat(1, 0.5),
        to_lon_lat(0.5, 0.5),
    ]
    shapes = [
        [[make_box(0, 0, 2, 1)]],
        [[make_box(1, 0, 3, 1)]],
        [[make_box(3, 0, 4, 1)]],
        [[make_box(3, 0, 4, 1)]],
        None,
    ]
    return write_data_folder(
        tmp_path,
        incidents=[
            (seq, *make_incident(None, place=point)) for seq, point in enumerate(points)
        ],
        zones=[
            (zone_id, "town", *rest)
            for zone_id, rest in enumerate(
                zip([8.0, None, float("nan"), 2.0, 1.0], shapes)
            )
        ],
        precincts=[
            (7, None, [[make_box(-5, -5, 0.5, 5)]]),
            (8, None, [[make_box(0.5, -5, 3, 5)]]),
            (9, None, None),
        ],
    )


@pytest.mark.parametrize("max_listed", [0, 1000])
def test_candidates_per_cell_are_bounded_near_dense_boundary(
    sharded, monkeypatch, max_listed
):
    monkeypatch.setattr("hexbeat.spatial.index.MAX_LISTED_CELLS", max_listed)
    dense_boundary = [(1 + step % 2 / 8, step / 2_500) for step in range(2_501)]
    shapes = [
        [[make_ring((0, 0), *dense_boundary, (0, 1))]],
        *([[make_box(x, y, x + 1, y + 1)]] for x in range(2, 62) for y in range(60)),
    ]
    index = ShapeIndex(zones(sharded, shapes))
    entries_per_cell = [n for _, n in index.entries.groupBy("_cell").count().collect()]
    assert max(entries_per_cell) <= 32
    assert sum(entries_per_cell) <= index.n_entries <= 3 * sum(entries_per_cell)

    rng = random.Random(3)
    points = [to_lon_lat(rng.uniform(0.9, 1.2), rng.random()) for _ in range(200)]
    zoned_df = assign_zones(
        incidents(sharded, [make_incident(place=point) for point in points]), index
    )
    assert collect_sorted_rows(zoned_df, "seq") == [
        (seq,)
        for seq, point in enumerate(points)
        if is_strictly_inside(shapes[0], point)
    ]
