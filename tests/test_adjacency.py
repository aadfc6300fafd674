"""Tests for the block-partitioned graph operators, using small blocks to force computation across block boundaries."""

import random

import numpy as np
import pytest

from hexbeat.operators import adjacency
from hexbeat.queries import neighbourhoods
from hexbeat.spatial.blocks import assign_spatial_blocks
from tests.builders import make_box, make_df, collect_sorted_rows, zones

WIDTH, HEIGHT = 12, 3
CELLS = [(x, y) for y in range(HEIGHT) for x in range(WIDTH)]


def chebyshev_distance(a, b):
    return max(abs(CELLS[a][0] - CELLS[b][0]), abs(CELLS[a][1] - CELLS[b][1]))


@pytest.fixture
def layer(spark):
    """Return a grid of zones, followed by an isolated zone and a zone with null geometry."""
    return zones(
        spark,
        [
            *([[make_box(x, y, x + 1, y + 1)]] for x, y in CELLS),
            [[make_box(40, 0, 41, 1)]],
            None,
        ],
    )


def test_computes_hop_counts_across_blocks(spark, layer):
    peak_ids = [1, 25]
    isolated_id = len(CELLS)
    null_geometry_id = len(CELLS) + 1
    totals = [
        (zone_id, 100 * (zone_id in (*peak_ids, null_geometry_id)))
        for zone_id in range(null_geometry_id + 1)
    ]
    blocks = assign_spatial_blocks(layer, span=4, margin=0, max_zones=8)
    hops_df = adjacency.compute_hops_to_hot_zone(
        make_df(spark, "zone_id bigint, n bigint", totals), layer, blocks=blocks
    )
    expected = [
        (
            zone_id,
            *min(
                (chebyshev_distance(zone_id, peak_id), peak_id) for peak_id in peak_ids
            ),
        )
        for zone_id in range(len(CELLS))
    ]
    assert collect_sorted_rows(hops_df, "zone_id", "hops", "peak_id") == [
        *expected,
        (isolated_id, None, None),
        (null_geometry_id, 0, null_geometry_id),
    ]


def test_diffusion_matches_direct_solution_across_blocks(spark, layer):
    counts = random.Random(6).choices([0, 0, 3, 5_000], k=len(CELLS)) + [7, 0]
    totals_df = make_df(spark, "zone_id bigint, n bigint", enumerate(counts))
    actual = collect_sorted_rows(
        adjacency.diffuse_counts(
            totals_df, layer, blocks=assign_spatial_blocks(layer, span=4, margin=3)
        )
    )

    adjacency_matrix = np.array(
        [
            [chebyshev_distance(a, b) == 1 for b in range(len(CELLS))]
            for a in range(len(CELLS))
        ]
    )
    solution = np.linalg.solve(
        2 * np.eye(len(CELLS))
        - adjacency_matrix / adjacency_matrix.sum(axis=1, keepdims=True),
        counts[:-2],
    )
    assert [row[2] for row in actual] == [*adjacency_matrix.sum(axis=1), 0, 0]
    assert [row[3] for row in actual] == pytest.approx([*solution, 7, 0], abs=1e-7)


def test_diffusion_converges_on_sample_data(spark, medium_dir):
    rows_by_zone = {
        row.zone_id: row
        for row in neighbourhoods.diffused_counts(spark, medium_dir).collect()
    }
    neighbour_values = {zone_id: [] for zone_id in rows_by_zone}
    for edge in neighbourhoods.zone_neighbours(spark, medium_dir).collect():
        neighbour_values[edge.zone_id].append(rows_by_zone[edge.neighbour_id].smoothed)
    for zone_id, row in rows_by_zone.items():
        assert row.n_neighbours == len(neighbour_values[zone_id])
        assert row.smoothed == pytest.approx(
            (row.n + np.mean(neighbour_values[zone_id] or row.n)) / 2, abs=1e-7
        )
