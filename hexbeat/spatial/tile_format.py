"""Encode polygons as Mapbox Vector Tiles (MVT 2.1, a Protocol Buffers format)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A tile is EXTENT units wide. Shapes are clipped BUFFER units outside it to avoid visible seams at tile edges.
EXTENT = 4096
BUFFER = 64

# Protobuf field numbers, geometry type and command ids from the MVT specification.
TILE_LAYER = 3
LAYER_NAME = 1
LAYER_FEATURE = 2
LAYER_KEY = 3
LAYER_VALUE = 4
LAYER_EXTENT = 5
LAYER_VERSION = 15
FEATURE_ID = 1
FEATURE_TAGS = 2
FEATURE_TYPE = 3
FEATURE_GEOMETRY = 4
VALUE_UNSIGNED = 5
POLYGON = 3
MOVE_TO, LINE_TO, CLOSE_PATH = 1, 2, 7


def encode_geometries(
    shapes: pa.Array, scale: np.ndarray, origin: np.ndarray
) -> pa.Array:
    """Clip each shape to its tile and encode it as geometry commands, which are empty if nothing is visible.

    A shape's points are converted to tile coordinates by multiplying by its ``scale`` and subtracting its ``origin``.
    """
    polygons = shapes.flatten()
    rings = polygons.flatten()
    polygon_to_shape, ring_to_polygon, ring_ids = (
        np.repeat(np.arange(len(x)), x.value_lengths())
        for x in (shapes, polygons, rings)
    )
    shape_ids = polygon_to_shape[ring_to_polygon[ring_ids]]
    points = (
        rings.flatten().flatten().to_numpy().reshape(-1, 2) * scale[shape_ids, None]
        - origin[shape_ids]
    )
    # MVT's y axis points down and exterior rings must be clockwise, so reverse each ring and drop its closing point.
    order = np.lexsort((-np.arange(len(ring_ids)), ring_ids))[~_is_group_end(ring_ids)]
    points, ring_ids = _clip_rings(points[order], ring_ids[order])
    points = np.rint(points).astype(np.int64)
    differs_from_prev = (points != points[_previous_point_indices(ring_ids)]).any(
        axis=1
    )
    points = points[differs_from_prev]
    ring_ids = ring_ids[differs_from_prev]

    prev_points = points[_previous_point_indices(ring_ids)]
    areas = np.bincount(
        ring_ids,
        prev_points[:, 0] * points[:, 1] - points[:, 0] * prev_points[:, 1],
        len(rings),
    )
    exterior_ids = np.searchsorted(ring_to_polygon, ring_to_polygon)
    is_visible = (
        (areas[exterior_ids] > 0)
        & ((exterior_ids == np.arange(len(rings))) | (areas < 0))
    )[ring_ids]
    return _encode_commands(
        points[is_visible],
        ring_ids[is_visible],
        polygon_to_shape[ring_to_polygon[ring_ids[is_visible]]],
        len(shapes),
    )


def encode_square(x: int, y: int, side: int) -> bytes:
    """Encode the geometry commands for a square whose north-west corner is (``x``, ``y``)."""
    deltas = [_encode_zigzag(delta) for delta in (x, y, side, 0, 0, side, -side, 0)]
    return _encode_varints(
        [
            1 << 3 | MOVE_TO,
            *deltas[:2],
            3 << 3 | LINE_TO,
            *deltas[2:],
            1 << 3 | CLOSE_PATH,
        ]
    )


def encode_tile(
    layer: str, features: Iterable[tuple[int, bytes, Mapping[str, int]]]
) -> bytes:
    """Encode a single-layer tile from each feature's id, geometry and counts."""
    keys = {}
    values = {}
    layer_fields = [
        _number(LAYER_VERSION, 2),
        _encode_length_delimited(LAYER_NAME, layer.encode()),
    ]
    for feature_id, geometry, counts in features:
        tags = []
        for key, value in counts.items():
            tags += [
                keys.setdefault(key, len(keys)),
                values.setdefault(value, len(values)),
            ]
        id_and_tags = _number(
            FEATURE_ID, feature_id % 2**64
        ) + _encode_length_delimited(FEATURE_TAGS, _encode_varints(tags))
        layer_fields.append(
            _encode_length_delimited(
                LAYER_FEATURE,
                id_and_tags
                + _number(FEATURE_TYPE, POLYGON)
                + _encode_length_delimited(FEATURE_GEOMETRY, geometry),
            )
        )
    layer_fields += [_encode_length_delimited(LAYER_KEY, key.encode()) for key in keys]
    layer_fields += [
        _encode_length_delimited(LAYER_VALUE, _number(VALUE_UNSIGNED, value))
        for value in values
    ]
    return _encode_length_delimited(
        TILE_LAYER, b"".join(layer_fields) + _number(LAYER_EXTENT, EXTENT)
    )


def _is_group_start(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(group_ids, prepend=-1) != 0


def _is_group_end(group_ids: np.ndarray) -> np.ndarray:
    return np.diff(group_ids, append=-1) != 0


def _previous_point_indices(ring_ids: np.ndarray) -> np.ndarray:
    """Return the index of each point's predecessor in its open ring, wrapping around at the start."""
    prev_idx = np.arange(len(ring_ids)) - 1
    prev_idx[_is_group_start(ring_ids)] = np.flatnonzero(_is_group_end(ring_ids))
    return prev_idx


def _clip_rings(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip open rings against each edge of the buffered tile, using the Sutherland-Hodgman algorithm."""
    for axis, limit, sign in (
        (0, -BUFFER, 1),
        (1, -BUFFER, 1),
        (0, EXTENT + BUFFER, -1),
        (1, EXTENT + BUFFER, -1),
    ):
        prev_idx = _previous_point_indices(ring_ids)
        signed_dist = sign * (points[:, axis] - limit)
        crosses = signed_dist * signed_dist[prev_idx] < 0
        fraction = np.divide(
            signed_dist,
            signed_dist - signed_dist[prev_idx],
            out=np.zeros(len(signed_dist)),
            where=crosses,
        )
        keep_mask = np.column_stack([crosses, signed_dist >= 0])
        points = np.stack(
            [points + fraction[:, None] * (points[prev_idx] - points), points], axis=1
        )[keep_mask]
        ring_ids = np.repeat(ring_ids, keep_mask.sum(axis=1))
    return points, ring_ids


def _encode_commands(
    points: np.ndarray, ring_ids: np.ndarray, shape_ids: np.ndarray, n_shapes: int
) -> pa.Array:
    """Encode each shape's rings as varints. A point emits up to four: a command, its x and y deltas, and ClosePath."""
    deltas = points - np.where(
        _is_group_start(shape_ids)[:, None], 0, np.roll(points, 1, axis=0)
    )
    is_ring_start = _is_group_start(ring_ids)
    all_true = np.ones(len(ring_ids), bool)
    commands = np.where(
        is_ring_start,
        1 << 3 | MOVE_TO,
        np.bincount(ring_ids)[ring_ids] - 1 << 3 | LINE_TO,
    )
    value_mask = np.column_stack(
        [
            is_ring_start | np.roll(is_ring_start, 1),
            all_true,
            all_true,
            _is_group_end(ring_ids),
        ]
    )
    values = np.column_stack(
        [commands, _encode_zigzag(deltas), np.full(len(ring_ids), 1 << 3 | CLOSE_PATH)]
    )[value_mask]

    shifted = values[:, None] >> np.arange(0, 35, 7)
    byte_mask = (shifted > 0) | (np.arange(5) == 0)
    encoded = (shifted & 0x7F | (shifted > 0x7F) << 7)[byte_mask].astype(np.uint8)
    byte_counts = np.bincount(
        np.repeat(shape_ids, value_mask.sum(axis=1)), byte_mask.sum(axis=1), n_shapes
    )
    offsets = np.append(0, np.cumsum(byte_counts)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), n_shapes, [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
    )


def _encode_zigzag[Number: (int, np.ndarray)](value: Number) -> Number:
    return value << 1 ^ value >> 63


def _encode_varints(values: Iterable[int]) -> bytes:
    encoded = bytearray()
    for value in values:
        while value > 0x7F:
            encoded.append(value & 0x7F | 0x80)
            value >>= 7
        encoded.append(value)
    return bytes(encoded)


def _number(field_number: int, value: int) -> bytes:
    return _encode_varints((field_number << 3, value))


def _encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return _encode_varints((field_number << 3 | 2, len(payload))) + payload
