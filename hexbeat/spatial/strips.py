"""Count points within a radius when they are too dense for pairwise comparison.

Points are sorted along narrow strips. The part of a strip that lies well inside a search circle is counted from
prefix sums, and only points near the boundary get a distance check. The cost of a query is then roughly the square
root of the number of points, and the count is still exact.
"""

from __future__ import annotations

import math

import numpy as np

from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The boundary region is padded by this many metres on each side, far more than any rounding error.
BOUNDARY_MARGIN_M = 1e-4


class StripIndex:
    """Index of weighted points in a small region of the Earth, each with ``x``, ``y``, ``z`` coordinates and a bin."""

    def __init__(
        self, points: np.ndarray, bins: np.ndarray, weights: np.ndarray, chord_m: float
    ) -> None:
        self._chord = chord_m
        self._origin = points[0]
        # The first two axes span the local tangent plane and the third is vertical.
        self._axes = np.linalg.svd(self._origin[None])[2][::-1].T
        self._reach = max(math.isqrt(len(points)) // 6, 1)
        self._height = (chord_m + BOUNDARY_MARGIN_M) / self._reach

        local_x, local_y, _ = self._local(points).T
        self._pitch = 2 * np.abs(local_x).max() + 8 * chord_m
        sort_keys = np.floor(local_y / self._height) * self._pitch + local_x
        order = np.argsort(sort_keys)
        self._keys = sort_keys[order]
        self._points = points[order]
        self._bins = bins[order]
        self._weights = weights[order]
        self._running = np.zeros((len(points) + 1, bins.max() + 1), dtype=np.int64)
        self._running[np.arange(len(points)) + 1, self._bins] = self._weights
        self._running.cumsum(axis=0, out=self._running)

    def weights_near(self, centres: np.ndarray) -> np.ndarray:
        """Return, per centre and bin, the total weight of the points within the chord distance."""
        local_x, local_y, local_z = self._local(centres).T
        # Clamp distant centres so that their search range cannot overlap the sort keys of an adjacent strip.
        local_x = np.clip(
            local_x,
            2 * self._chord - self._pitch / 2,
            self._pitch / 2 - 2 * self._chord,
        )
        z_range = np.ptp(np.concatenate([local_z, self._local(self._points)[:, 2]]))
        inner_radius_sq = (self._chord - BOUNDARY_MARGIN_M) ** 2 - z_range**2

        totals = np.zeros((len(centres), self._running.shape[1]), dtype=np.int64)
        for offset in range(-self._reach, self._reach + 1):
            strip = np.floor(local_y / self._height) + offset
            low = strip * self._height - local_y
            high = (strip + 1) * self._height - local_y
            outer_dx = np.sqrt(
                np.maximum(
                    (self._chord + BOUNDARY_MARGIN_M) ** 2 - np.clip(0, low, high) ** 2,
                    0,
                )
            )
            inner_dx = np.sqrt(
                np.maximum(inner_radius_sq - np.maximum(-low, high) ** 2, 0)
            )
            bounds = np.searchsorted(
                self._keys,
                strip * self._pitch
                + local_x
                + [-outer_dx, -inner_dx, inner_dx, outer_dx],
            )
            totals += self._running[bounds[2]] - self._running[bounds[1]]
            self._add_rim(totals, centres, bounds[0], bounds[1])
            self._add_rim(totals, centres, bounds[2], bounds[3])
        return totals

    def _local(self, points: np.ndarray) -> np.ndarray:
        return (points - self._origin) @ self._axes

    def _add_rim(
        self,
        totals: np.ndarray,
        centres: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        lengths = stops - starts
        centre_idx = np.repeat(np.arange(len(centres)), lengths)
        point_idx = (
            np.arange(len(centre_idx)) + (stops - np.cumsum(lengths))[centre_idx]
        )
        deltas = centres.take(centre_idx, axis=0) - self._points.take(point_idx, axis=0)
        in_radius = np.einsum("pa,pa->p", deltas, deltas) <= self._chord**2
        np.add.at(
            totals,
            (centre_idx[in_radius], self._bins[point_idx[in_radius]]),
            self._weights[point_idx[in_radius]],
        )
