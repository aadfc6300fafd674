import math
from collections import defaultdict
from itertools import groupby, pairwise

from hexbeat.operators.boundaries import simplify_boundaries
from hexbeat.sources.tables import read_table
from tests.builders import make_box, make_df, make_ring
from tests.geometry import distance_to_segment

TOLERANCE = 0.0002


def douglas_peucker_count(points):
    max_distance, farthest_index = max(
        (
            (distance_to_segment(p, points[0], points[-1]), i)
            for i, p in enumerate(points)
        )
    )
    if max_distance <= TOLERANCE:
        return 2
    return (
        douglas_peucker_count(points[: farthest_index + 1])
        + douglas_peucker_count(points[farthest_index:])
        - 1
    )


def assert_valid_simplification(precincts_df):
    rings = {
        (row.precinct, polygon_no, ring_no): [tuple(point) for point in points]
        for row in precincts_df.collect()
        for polygon_no, polygon in enumerate(row.polygons or [])
        for ring_no, points in enumerate(polygon)
    }
    retained_indices = defaultdict(list)
    for *key, vertex_no, lon, lat in sorted(
        simplify_boundaries(precincts_df).collect()
    ):
        assert rings[tuple(key)][vertex_no] == (lon, lat)
        retained_indices[tuple(key)].append(vertex_no)

    all_retained_points = {
        rings[key][vertex_no]
        for key, indices in retained_indices.items()
        for vertex_no in indices
    }
    for key, points in rings.items():
        assert len(retained_indices[key]) >= 4
        assert (retained_indices[key][0], retained_indices[key][-1]) == (
            0,
            len(points) - 1,
        )
        expected_points = [
            point for point, _ in groupby(points) if point in all_retained_points
        ]
        assert [
            points[vertex_no] for vertex_no in retained_indices[key]
        ] == expected_points
        for start, stop in pairwise(retained_indices[key]):
            assert all(
                distance_to_segment(point, points[start], points[stop]) <= TOLERANCE
                for point in points[start:stop]
            )
    assert sum(map(len, retained_indices.values())) <= 2 * sum(
        max(douglas_peucker_count(points), 4) for points in rings.values()
    )


def test_simplifies_sample_boundaries(spark, medium_dir):
    assert_valid_simplification(read_table(spark, medium_dir, "precincts"))


def test_handles_shared_border_tiny_enclave_and_duplicate_vertices(sharded):
    wavy_border = [
        (4 + 0.1 * round(math.sin(step / 3), 1), step / 20) for step in range(81)
    ]
    enclave = [
        (2 + 0.01 * math.cos(step), 2 + 0.01 * math.sin(step)) for step in range(6)
    ]
    geometries = [
        [[make_ring((0, 0), *wavy_border, (0, 4)), make_ring(*enclave)[::-1]]],
        [
            [make_ring(*wavy_border[40::-1], (8, 0), (8, 4), *wavy_border[:40:-1])],
            [make_box(20, 20, 20.001, 20.001)],
        ],
        [[make_ring(*enclave[2:], *enclave[:2])]],
        [
            [
                make_ring(
                    *[
                        (x + 30, y)
                        for x, y in [(0, 0), *wavy_border, (0, 4), (0, 0)]
                        for _ in range(2)
                    ]
                )
            ]
        ],
        None,
    ]
    assert_valid_simplification(
        make_df(
            sharded,
            "precincts",
            [
                (precinct_id, None, geometry)
                for precinct_id, geometry in enumerate(geometries)
            ],
        )
    )
