import numpy as np
import pytest

from hexbeat.models.contagion_kernel import (
    Kernel,
    count_prior_incidents,
    unpack_ring_counts,
)
from tests.builders import make_df

EVENTS_SCHEMA = "x int, y int, day int, weight bigint"


def generate_weighted_points(count, extent):
    rng = np.random.default_rng(5)
    points = np.unique(
        rng.integers([-extent, -extent, 0], [extent, extent, 200], (count, 3)), axis=0
    )
    return np.column_stack([points, rng.integers(1, 4, len(points))])


@pytest.mark.parametrize("kernel", [Kernel(2, 2), Kernel(), Kernel(9, 3)])
def test_prior_incident_counts_match_brute_force_across_tiles(spark, kernel):
    rows = np.vstack([generate_weighted_points(900, 150), [(151, 0, 5, 70_000)]])
    x, y, day, weights = rows.T
    lag_days, within_previous, prior_counts, ring_totals = (
        day[:, None] - day,
        False,
        [],
        [],
    )
    for ring in range(kernel.n_rings):
        cell_x, cell_y = (axis >> max(ring - 1, 0) for axis in (x, y))
        within_current = np.maximum(
            abs(cell_x[:, None] - cell_x), abs(cell_y[:, None] - cell_y)
        ) <= min(ring, 1)
        prior_counts += [
            ((within_current ^ within_previous) & np.isin(lag_days, delays)) @ weights
            for delays in kernel.delays
        ]
        ring_totals += [(within_current ^ within_previous) @ weights] * kernel.n_delays
        within_previous = within_current

    packed_counts = count_prior_incidents(
        make_df(spark, EVENTS_SCHEMA, list(map(tuple, rows.tolist()))), kernel
    ).toArrow()
    actual = [
        np.column_stack(page)
        for batch in packed_counts.to_batches()
        for page in unpack_ring_counts(batch, kernel)
    ]
    assert sorted(np.vstack(actual).tolist()) == sorted(
        np.column_stack([weights, *prior_counts, *ring_totals]).tolist()
    )


def test_packed_prior_counts_use_less_than_one_byte_per_bin(spark):
    rows = list(map(tuple, generate_weighted_points(3000, 60).tolist()))
    assert count_prior_incidents(
        make_df(spark, EVENTS_SCHEMA, rows), Kernel()
    ).toArrow().nbytes < len(rows) * len(Kernel().bins)
