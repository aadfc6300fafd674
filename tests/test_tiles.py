import math
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa

from hexbeat.jobs.exports import publish_tileset, read_tile_index
from hexbeat.operators.tiles import build_vector_tiles
from hexbeat.spatial.tile_format import BUFFER, EXTENT, encode_geometries
from tests.builders import (
    VOCABULARY,
    to_lon_lat,
    make_box,
    make_df,
    make_ring,
    collect_sorted_rows,
    zones,
)
from tests.geometry import is_strictly_inside

COUNTS_SCHEMA = "zone_id bigint, category string, n bigint"


def decode_varints(stream):
    value = shift = 0
    for byte in stream:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield value
            value = shift = 0


def message(content):
    """Parse a Protocol Buffers message into lists of values keyed by field number."""
    stream, fields = iter(content), defaultdict(list)
    varints = decode_varints(stream)
    for key, value in zip(varints, varints):
        fields[key >> 3].append(bytes(islice(stream, value)) if key & 7 == 2 else value)
    return fields


def decode_rings(geometry):
    varints, rings, point = decode_varints(geometry), [], [0, 0]
    for command in varints:
        if command & 7 == 1:
            rings.append([])
        if command & 7 == 7:
            rings[-1].append(rings[-1][0])
            continue
        for _ in range(command >> 3):
            point = [
                coord + (zigzag_delta >> 1 ^ -(zigzag_delta & 1))
                for coord, zigzag_delta in zip(point, varints)
            ]
            rings[-1].append(point)
    return rings


def decode(tile):
    """Decode a vector tile into (properties, rings) tuples keyed by feature ID."""
    [layer], features = map(message, message(tile)[3]), {}
    assert (layer[1], layer[15], layer[5]) == ([b"zones"], [2], [EXTENT])
    for feature in map(message, layer[2]):
        tags = decode_varints(feature[2][0])
        properties = {
            layer[3][key].decode(): message(layer[4][value])[5][0]
            for key, value in zip(tags, tags)
        }
        features[feature[1][0]] = properties, decode_rings(feature[4][0])
    return features


def test_polygon_encoding_matches_mvt_spec_example():
    [geometry] = encode_geometries(
        pa.array([[[[[3.0, 6], [20, 34], [8, 12], [3, 6]]]]]),
        np.ones(1),
        np.zeros((1, 2)),
    )
    assert list(geometry.as_py()) == [9, 6, 12, 18, 10, 12, 24, 44, 15]


def test_tiles_map_points_to_correct_zone_and_counts_at_each_zoom(spark, tmp_path):
    shapes = [
        [[make_box(0, 0, 9, 9), make_box(2, 2, 7, 7)[::-1]]],
        [[make_box(9, 0, 12, 3)], [make_box(4, 4, 5, 5)]],
        None,
    ]
    counts_df = make_df(
        spark,
        COUNTS_SCHEMA,
        [(0, "Dégradation", 300), (0, "Damage", 1), (0, "Autre", 1)],
    )
    tiles_df = build_vector_tiles(
        counts_df, zones(spark, shapes), VOCABULARY, zooms=(8, 12, 15)
    )
    tileset_dir = publish_tileset(tiles_df, str(tmp_path))
    files = sorted(
        (str(path.relative_to(tileset_dir)), path.stat().st_size)
        for path in Path(tileset_dir).rglob("*.pbf")
    )
    assert (
        collect_sorted_rows(read_tile_index(spark, tileset_dir), "name", "n_bytes")
        == files
    )

    for lon, lat in (to_lon_lat(x + 0.5, y + 0.5) for x in range(12) for y in range(9)):
        expected = [
            zone_id
            for zone_id, shape in enumerate(shapes[:2])
            if is_strictly_inside(shape, (lon, lat))
        ]
        mercator_xy = (lon + 180) / 360, (
            1 - math.asinh(math.tan(math.radians(lat))) / math.pi
        ) / 2
        for zoom in (8, 12, 15):
            (tile_x, x), (tile_y, y) = (
                divmod(round(coord * 2**zoom * EXTENT), EXTENT) for coord in mercator_xy
            )
            path = Path(tileset_dir, f"en/{zoom}/{tile_x}/{tile_y}.pbf")
            features = decode(path.read_bytes()) if path.exists() else {}
            assert [
                zone_id
                for zone_id, (_, rings) in features.items()
                if is_strictly_inside([rings], (x, y))
            ] == expected
            for zone_id, (properties, rings) in features.items():
                assert properties == [{"Damage": 301, "Autre": 1}, {}][zone_id]
                assert all(
                    -BUFFER <= value <= EXTENT + BUFFER
                    for ring in rings
                    for point in ring
                    for value in point
                )


def test_single_tile_file_preserves_total_counts_at_each_zoom(sharded, tmp_path):
    sliver = [[make_ring((0, 7), (6, 7), (6, 7.00001))]]
    zones_df = zones(
        sharded,
        [
            *([[make_box(x, y, x + 1, y + 1)]] for x in range(6) for y in range(6)),
            sliver,
        ],
    )
    counts = [
        (zone_id, category, zone_id)
        for zone_id in range(1, 37)
        for category in ("Autre", "Effraction")[: 1 + zone_id % 2]
    ]
    tileset_dir = publish_tileset(
        build_vector_tiles(
            make_df(sharded, COUNTS_SCHEMA, counts), zones_df, VOCABULARY, range(10)
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        read_tile_index(sharded, tileset_dir).filter("lang = 'fr'"), "zoom", "n_zones"
    ) == [(zoom, 37) for zoom in range(10)]
    for zoom in range(10):
        [path] = Path(tileset_dir, f"fr/{zoom}").rglob("*.pbf")
        features = decode(path.read_bytes()).values()
        assert all(rings for _, rings in features)
        assert sum((Counter(properties) for properties, _ in features), Counter()) == {
            "Autre": 666,
            "Effraction": 324,
        }
        assert len(features) == {0: 1, 9: 37}.get(zoom, len(features))
