"""Generate vector map tiles from zone geometries and incident counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexbeat.functions.grids import mercator_x, mercator_y
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value, repartition_if_small
from hexbeat.spatial.tile_format import (
    BUFFER,
    EXTENT,
    encode_geometries,
    encode_square,
    encode_tile,
)
from hexbeat.vocabulary import Vocabulary

register_pickle_by_value(__name__)

TILE_KEY_COLS = ["zoom", "tile_x", "tile_y"]
TILES_SCHEMA = "lang string, zoom int, tile_x int, tile_y int, n_features int, n_zones bigint, n_incidents bigint, tile binary"
LAYER_NAME = "zones"
# Northern and southern latitude limit of Web Mercator.
MAX_LATITUDE = 85.0511
# Tile units per screen pixel, given that tiles are rendered 256 pixels wide.
UNITS_PER_PIXEL = EXTENT // 256


def build_vector_tiles(
    counts_df: DataFrame,
    zones_df: DataFrame,
    vocabulary: Vocabulary,
    zooms: Sequence[int],
) -> DataFrame:
    """Return one ``TILES_SCHEMA`` row per language and tile, encoding its zones and their positive counts by label.

    Sub-pixel zones are merged into one square per pixel, with their summed counts and minimum id. This bounds tile
    size at low zoom levels without losing counts. A larger zone whose area rounds to zero is also drawn as a pixel.
    Geometries are clipped and encoded before the shuffle by tile.
    """
    labels_by_lang = {
        lang: vocabulary.labels("category", lang) for lang in vocabulary.languages
    }
    arrow_schema = to_arrow_schema(StructType.fromDDL(TILES_SCHEMA))

    def encode_group(features: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_encode_tile(features.sort_by("zone_id").to_pylist(), labels_by_lang)),
            arrow_schema,
        )

    zone_counts_df = counts_df.groupBy("zone_id").agg(
        F.expr("sort_array(collect_list(struct(category, n))) AS counts")
    )
    zoomed_df = (
        materialize(
            _project_to_web_mercator(zones_df).join(zone_counts_df, "zone_id", "left")
        )
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .selectExpr("*", f"shiftleft({EXTENT}L, zoom) AS scale")
        .selectExpr(
            "*",
            *[
                f"{_number(f'{axis} * scale', UNITS_PER_PIXEL)} * {UNITS_PER_PIXEL} AS pixel_{axis}"
                for axis in "xy"
            ],
        )
    )
    is_subpixel = F.expr(
        f"greatest(max_x - min_x, max_y - min_y) * scale < {UNITS_PER_PIXEL}"
    )
    features_df = _assign_zones_to_tiles(zoomed_df.where(~is_subpixel)).unionByName(
        _merge_subpixel_zones(zoomed_df.where(is_subpixel)), allowMissingColumns=True
    )
    return features_df.groupBy(*TILE_KEY_COLS).applyInArrow(encode_group, TILES_SCHEMA)


def _encode_tile(
    rows: list[dict], labels_by_lang: dict[str, dict[str, str]]
) -> Iterator[dict]:
    """Encode the features of a single tile, yielding one row per language."""
    tile_key = {name: rows[0][name] for name in TILE_KEY_COLS}
    geometries = [
        row["geometry"]
        or encode_square(
            row["pixel_x"] % EXTENT, row["pixel_y"] % EXTENT, UNITS_PER_PIXEL
        )
        for row in rows
    ]
    tile_stats = {
        "n_features": len(rows),
        "n_zones": sum(row["n_zones"] for row in rows),
    }
    for lang, labels in labels_by_lang.items():
        features = [
            (row["zone_id"], geometry, _sum_by_label(row["counts"], labels))
            for row, geometry in zip(rows, geometries)
        ]
        n_incidents = sum(label_counts.total() for _, _, label_counts in features)
        yield {
            "lang": lang,
            **tile_key,
            **tile_stats,
            "n_incidents": n_incidents,
            "tile": encode_tile(LAYER_NAME, features),
        }


def _sum_by_label(counts: list[dict] | None, labels: dict[str, str]) -> Counter:
    label_counts = Counter()
    for entry in counts or []:
        label_counts[labels.get(entry["category"], entry["category"])] += entry["n"]
    return label_counts


def _project_to_web_mercator(zones_df: DataFrame) -> DataFrame:
    """Project zones with a geometry onto the Web Mercator unit square.

    The result has ``polygons``, their bounding box, and their first vertex as ``x`` and ``y``.
    """

    def project_point(point: Column) -> Column:
        return F.array(
            mercator_x(point[0]),
            mercator_y(F.least(F.greatest(point[1], -max_lat), max_lat)),
        )

    max_lat = F.lit(MAX_LATITUDE)
    polygons = F.transform(
        "polygons",
        lambda polygon: F.transform(
            polygon, lambda ring: F.transform(ring, project_point)
        ),
    )
    projected_df = repartition_if_small(
        zones_df.where("polygons IS NOT NULL"), "zone_id"
    ).select("zone_id", polygons.alias("polygons"))
    for axis_index, axis in enumerate("xy"):
        coords_sql = (
            f"transform(flatten(flatten(polygons)), point -> point[{axis_index}])"
        )
        bound_exprs = [
            f"array_{bound}({coords_sql}) AS {bound}_{axis}" for bound in ("min", "max")
        ]
        projected_df = projected_df.selectExpr(
            "*", f"polygons[0][0][0][{axis_index}] AS {axis}", *bound_exprs
        )
    return projected_df


def _number(coord_sql: str, cell_size: int) -> str:
    """Return SQL for the index of the pixel or tile containing a coordinate, clamped to the world bounds."""
    return f"(least(greatest(floor({coord_sql}), 0), scale - 1) DIV {cell_size})"


def _merge_subpixel_zones(zoomed_df: DataFrame) -> DataFrame:
    """Merge zones into one feature per pixel. Counts are summed by category first, so no row collects all its zones."""
    pixel_cols = ["zoom", "pixel_x", "pixel_y"]
    return (
        zoomed_df.selectExpr(
            *pixel_cols, "zone_id", "posexplode_outer(counts) AS (place, entry)"
        )
        .groupBy(*pixel_cols, "entry.category")
        .agg(
            F.min("zone_id").alias("first"),
            F.expr("count_if(zeroifnull(place) = 0) AS own"),
            F.sum("entry.n").alias("n"),
        )
        .groupBy(*pixel_cols)
        .agg(
            F.min("first").alias("zone_id"),
            F.sum("own").alias("n_zones"),
            F.expr(
                "sort_array(collect_list(IF(n IS NULL, NULL, struct(category, n)))) AS counts"
            ),
        )
        .selectExpr(
            "*", *[f"int(pixel_{axis} DIV {EXTENT}) AS tile_{axis}" for axis in "xy"]
        )
    )


def _assign_zones_to_tiles(zoomed_df: DataFrame) -> DataFrame:
    """Return one feature per zone and tile it is visible in, always including the tile of its first vertex."""

    @F.arrow_udf("binary")
    def geometry_udf(
        polygons: pa.Array, scale: pa.Array, tile_x: pa.Array, tile_y: pa.Array
    ) -> pa.Array:
        return encode_geometries(
            polygons,
            scale.to_numpy(),
            np.column_stack([tile_x, tile_y]) * float(EXTENT),
        )

    for axis in "xy":
        tile_bounds = _number(f"min_{axis} * scale - {BUFFER}", EXTENT), _number(
            f"max_{axis} * scale + {BUFFER}", EXTENT
        )
        zoomed_df = zoomed_df.selectExpr(
            "*",
            f"explode(sequence(int{tile_bounds[0]}, int{tile_bounds[1]})) AS tile_{axis}",
        )
    return (
        zoomed_df.withColumn(
            "geometry",
            geometry_udf.asNondeterministic()("polygons", "scale", "tile_x", "tile_y"),
        )
        .where(
            f"length(geometry) > 0 OR (pixel_x DIV {EXTENT} = tile_x AND pixel_y DIV {EXTENT} = tile_y)"
        )
        .selectExpr(
            *TILE_KEY_COLS,
            "pixel_x",
            "pixel_y",
            "zone_id",
            "1L AS n_zones",
            "counts",
            "geometry",
        )
    )
