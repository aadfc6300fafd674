"""Trapezoidal decomposition of shapes.

A trapezoid is the set of points with ``south <= lat <= north`` that lie strictly between a left and a right edge
of its shape. A shape's trapezoids are disjoint and cover exactly its interior, excluding boundaries and holes. They
are flat, fixed-size rows, so joins against them need no arrays and stay inside whole-stage code generation,
regardless of the shape's vertex count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexbeat.plans.tasks import register_pickle_by_value, repartition_if_small

register_pickle_by_value(__name__)

BOX_COLUMNS = ("west", "south", "east", "north")
# Both edges keep their original endpoints, southern endpoint first, so that containment tests are exact.
EDGE_COLUMNS = (
    "left_x1",
    "left_y1",
    "left_x2",
    "left_y2",
    "right_x1",
    "right_y1",
    "right_x2",
    "right_y2",
)
TRAPEZOID_COLUMNS = BOX_COLUMNS + EDGE_COLUMNS

# SQL predicate: whether the point (lon, lat) lies in the row's trapezoid.
CONTAINS_POINT = """
    lat >= south AND lat <= north
    AND (left_x2 - left_x1) * (lat - left_y1) < (left_y2 - left_y1) * (lon - left_x1)
    AND (right_x2 - right_x1) * (lat - right_y1) > (right_y2 - right_y1) * (lon - right_x1)
"""

# Shapes are decomposed in chunks of about this many vertices to bound task memory.
CHUNK_VERTICES = 10_000


def decompose_into_trapezoids(
    shapes: DataFrame, key: str, closed: bool = False
) -> DataFrame:
    """Return one row per trapezoid of each shape, with ``key`` and ``TRAPEZOID_COLUMNS``. Null shapes are skipped.

    With ``closed``, bounding boxes include the boundaries that the trapezoid excludes, as area calculations require.
    """
    names = [key, *TRAPEZOID_COLUMNS]
    fields = [f"{key} {shapes.schema[key].dataType.simpleString()}"]
    fields += [f"{name} double not null" for name in TRAPEZOID_COLUMNS]

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape, ring, x, y = _flatten_vertices(batch["polygons"])
            chunk_starts = np.unique(np.searchsorted(shape, shape[::CHUNK_VERTICES]))
            for start, stop in pairwise([*chunk_starts, len(shape)]):
                row_idx, columns = _decompose_rings(
                    shape[start:stop],
                    ring[start:stop],
                    x[start:stop],
                    y[start:stop],
                    closed,
                )
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(row_idx), *columns], names=names
                )

    non_null_shapes = shapes.filter("polygons IS NOT NULL").select(key, "polygons")
    return repartition_if_small(non_null_shapes, key).mapInArrow(
        decompose_batches, ", ".join(fields)
    )


def _flatten_vertices(
    shapes: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the shape index, ring index, longitude and latitude of every vertex."""
    polygons = shapes.flatten()
    rings = polygons.flatten()
    points = rings.flatten()
    shape_of_polygon, polygon_of_ring, ring = (
        np.repeat(np.arange(len(lists)), lists.value_lengths())
        for lists in (shapes, polygons, rings)
    )
    coordinates = points.values.to_numpy()
    point_offsets = points.offsets.to_numpy()[:-1]
    x = coordinates[point_offsets]
    y = coordinates[point_offsets + 1]
    is_ring_start = np.diff(ring, prepend=-1) != 0
    is_ring_end = np.diff(ring, append=-1) != 0
    # A single unclosed ring would flip the inside/outside parity of every subsequent shape.
    if (x[is_ring_start] != x[is_ring_end]).any() or (
        y[is_ring_start] != y[is_ring_end]
    ).any():
        raise ValueError("Every ring must end on its first vertex")
    return shape_of_polygon[polygon_of_ring][ring], ring, x, y


def _decompose_rings(
    shape: np.ndarray, ring: np.ndarray, x: np.ndarray, y: np.ndarray, closed: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decompose closed rings, given as per-vertex arrays. Return each trapezoid's shape and ``TRAPEZOID_COLUMNS``.

    The latitudes of a shape's vertices divide it into bands: band ``2k`` is the scanline through the k-th latitude,
    band ``2k + 1`` the open strip above it. Edges never cross, so within a band they have a west-to-east order,
    and the gaps between them alternate between interior and exterior (the even-odd rule). Interior gaps between the
    same two edges in consecutive bands are merged into one trapezoid.
    """
    scanlines, line_idx = np.unique(shape + 1j * y, return_inverse=True)
    line_y = scanlines.imag
    origin = x[np.searchsorted(shape, shape)]
    offset = x - origin

    start = np.flatnonzero(ring[:-1] == ring[1:])
    horiz = start[y[start] == y[start + 1]]
    start = start[y[start] != y[start + 1]]
    is_upward = y[start] < y[start + 1]
    low, high = start + ~is_upward, start + is_upward

    def interpolate_offset(edges: np.ndarray, latitudes: np.ndarray) -> np.ndarray:
        a, b = low[edges], high[edges]
        fraction = (latitudes - y[a]) / (y[b] - y[a])
        return np.where(
            fraction == 1, offset[b], offset[a] + fraction * (offset[b] - offset[a])
        )

    n_bands = 2 * (line_idx[high] - line_idx[low]) + 1
    edge = np.repeat(np.arange(len(start)), n_bands)
    band = (
        np.arange(len(edge))
        + (2 * line_idx[low] - (np.cumsum(n_bands) - n_bands))[edge]
    )
    bottom = line_y[band // 2]
    top = line_y[(band + 1) // 2]
    x_bottom = interpolate_offset(edge, bottom)
    x_top = interpolate_offset(edge, top)
    end_sign = np.where(
        band == 2 * line_idx[high][edge], np.where(is_upward[edge], 1, -1), 0
    )
    right_idx = _find_right_edges(
        band,
        (x_bottom + x_top) / 2,
        end_sign,
        2 * line_idx[horiz],
        *np.sort([offset[horiz], offset[horiz + 1]], axis=0),
    )

    left = np.flatnonzero(right_idx >= 0)
    right = right_idx[left]
    is_first = np.ones(len(left), dtype=bool)
    is_first[1:] = (
        (np.diff(edge[left]) != 0)
        | (np.diff(edge[right]) != 0)
        | (np.diff(band[left]) != 1)
    )
    is_last = np.roll(is_first, -1)
    first, last = left[is_first], left[is_last]
    corners = [
        endpoints[edge[side[is_first]]]
        for side in (left, right)
        for endpoints in (low, high)
    ]
    west = origin[corners[0]] + np.minimum(x_bottom[first], x_top[last])
    east = origin[corners[0]] + np.maximum(
        x_bottom[right[is_first]], x_top[right[is_last]]
    )
    south, north = bottom[first], top[last]
    if not closed:
        east = np.nextafter(east, west)
        south = np.where(band[first] % 2, np.nextafter(south, np.inf), south)
        north = np.where(band[last] % 2, np.nextafter(north, -np.inf), north)
    non_empty = south < north if closed else south <= north
    columns = [west, south, east, north] + [
        axis[corner] for corner in corners for axis in (x, y)
    ]
    return shape[corners[0]][non_empty], [column[non_empty] for column in columns]


def _find_right_edges(
    band: np.ndarray,
    x: np.ndarray,
    end_sign: np.ndarray,
    horiz_band: np.ndarray,
    horiz_west: np.ndarray,
    horiz_east: np.ndarray,
) -> np.ndarray:
    """For each edge-band crossing, return the index of the next crossing east if the gap is interior, else -1.

    ``end_sign`` is non-zero where the edge only touches the band from below; it then bounds gaps without flipping
    the inside/outside parity, and its sign breaks ties between crossings at the same ``x``. Horizontal edges, given
    by the ``horiz_*`` arguments, mark their interval of a band as boundary.
    """
    horiz_start, horiz_end = 2, -2
    kind = np.concatenate(
        [
            end_sign,
            np.full(len(horiz_band), horiz_start),
            np.full(len(horiz_band), horiz_end),
        ]
    )
    x = np.concatenate([x, horiz_west, horiz_east])
    order = np.lexsort((kind, x, np.concatenate([band, horiz_band, horiz_band])))
    kind, x = kind[order], x[order]

    is_inside = (np.cumsum(kind == 0) % 2 == 1) & (
        np.cumsum(kind == horiz_start) == np.cumsum(kind == horiz_end)
    )
    is_crossing = order < len(band)
    gap = np.flatnonzero(
        is_inside[:-1] & is_crossing[:-1] & is_crossing[1:] & (x[:-1] < x[1:])
    )
    right_idx = np.full(len(band), -1)
    right_idx[order[gap]] = order[gap + 1]
    return right_idx
