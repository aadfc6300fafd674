"""Generate a layer of hexagonal zones for maps that do not have one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import is_finite
from hexbeat.functions.positions import WGS84_SRID
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_row_number
from hexbeat.spatial.overlay import compute_overlap_areas
from hexbeat.spatial.shapes import compute_area_and_centroid, explode_rings

# Vertex offsets from a hexagon's centre as a closed counter-clockwise ring, in half widths east and half edges north.
HEX_VERTEX_OFFSETS = ((0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1), (1, 1), (0, 2))

# A cell's ``id`` packs its axial coordinates so that it sorts by r, then q.
_Q = f"((id & {2**32 - 1}) - {2**31})"
_R = "shiftright(id, 32)"


def build_hexagon_layer(
    precincts: DataFrame, edge_length: float = 0.002, layer: str = "hexagons"
) -> DataFrame:
    """Build a zone table of the pointy-top hexagons overlapping any precinct, numbered from 0 in (``r``, ``q``) order.

    Precinct population is apportioned by overlap area. ``n_precincts`` and ``land_area`` give the number of precincts
    and the precinct area a cell overlaps. Vertices are derived from integer coordinates, so adjacent cells share them
    exactly.
    """
    half_width = edge_length * math.sqrt(3) / 2
    half_edge = edge_length / 2
    vertices = [
        f"array((2 * {_Q} + {_R} + {x}) * {half_width}D, (3 * {_R} + {y}) * {half_edge}D)"
        for x, y in HEX_VERTEX_OFFSETS
    ]
    polygons_sql = f"array(array(array({', '.join(vertices)}))) AS polygons"

    cells = materialize(
        _generate_candidate_cells(precincts, half_width, half_edge)
    ).selectExpr("id", polygons_sql)
    overlaps = compute_overlap_areas(
        cells, precincts.selectExpr("precinct AS id", "polygons")
    ).toDF("id", "precinct", "common")
    populations = precincts.filter(is_finite(F.col("population"))).select(
        "precinct", "population"
    )
    precinct_stats = compute_area_and_centroid(precincts, "precinct").join(
        populations, "precinct"
    )
    cell_stats = (
        lookup_join(materialize(overlaps), precinct_stats, ["precinct"], "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_precincts"),
            F.sum("common").alias("land_area"),
            F.expr("sum(population * (common / area)) AS population"),
        )
    )
    return with_row_number(cell_stats, ["id"], "number").select(
        (F.col("number") - 1).alias("zone_id"),
        F.lit(layer).alias("layer"),
        "population",
        F.expr(polygons_sql),
        F.lit(f"EPSG:{WGS84_SRID}").alias("crs"),
        F.expr(f"{_Q} AS q"),
        F.expr(f"{_R} AS r"),
        "n_precincts",
        "land_area",
    )


def _generate_candidate_cells(
    precincts: DataFrame, half_width: float, half_edge: float
) -> DataFrame:
    """Return the cells that intersect the bounding box of any exterior ring.

    Repartitioning by grid row spreads a large bounding box across tasks.
    """
    bbox_exprs = [
        f"array_{agg}(transform(ring, point -> point[{axis}])) / {unit}D AS {agg}_{name}"
        for axis, (name, unit) in enumerate((("x", half_width), ("y", half_edge)))
        for agg in ("min", "max")
    ]
    return (
        explode_rings(precincts)
        .filter("ring_no = 0")
        .selectExpr(*bbox_exprs)
        .selectExpr(
            "min_x",
            "max_x",
            "explode(sequence(ceil((min_y - 2) / 3), floor((max_y + 2) / 3))) AS r",
        )
        .repartition("r")
        .selectExpr(
            "r",
            "explode(sequence(ceil((min_x - r - 1) / 2), floor((max_x - r + 1) / 2))) AS q",
        )
        .distinct()
        .selectExpr(f"shiftleft(r, 32) + q + {2**31} AS id")
    )
