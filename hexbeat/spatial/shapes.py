"""Explode shapes (a key and ``polygons``) into rows and compute their metrics. Null shapes produce no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vertex_count(polygons: Column) -> Column:
    """Count the vertices of a shape, including closing vertices. Returns 0 for a null shape."""
    return F.coalesce(F.array_size(F.flatten(F.flatten(polygons))), F.lit(0))


def explode_rings(shapes: DataFrame, *keep: str) -> DataFrame:
    """Return one row per ``ring``, with zero-based ``polygon_no`` and ``ring_no`` and the ``keep`` columns."""
    polygons_df = shapes.select(
        *keep, F.posexplode("polygons").alias("polygon_no", "polygon")
    )
    return polygons_df.select(
        *keep, "polygon_no", F.posexplode("polygon").alias("ring_no", "ring")
    )


def explode_vertices(shapes: DataFrame, *keep: str) -> DataFrame:
    """Return one row per ring vertex, as ``lon`` and ``lat``. A ring's closing vertex is not repeated."""
    vertices_df = explode_rings(shapes, *keep).selectExpr(
        *keep, "explode(slice(ring, 2, size(ring))) AS point"
    )
    return vertices_df.selectExpr(*keep, "point[0] AS lon", "point[1] AS lat")


def explode_edges(shapes: DataFrame, *keep: str) -> DataFrame:
    """Return one row per ring edge, directed from (``x1``, ``y1``) to (``x2``, ``y2``)."""
    endpoints_df = explode_rings(shapes, *keep).selectExpr(
        *keep,
        "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)))) AS (tail, head)",
    )
    return endpoints_df.selectExpr(
        *keep, "tail[0] AS x1", "tail[1] AS y1", "head[0] AS x2", "head[1] AS y2"
    )


def compute_area_and_centroid(shapes: DataFrame, key: str) -> DataFrame:
    """Compute each shape's planar ``area`` in square degrees, excluding holes, and its centroid.

    The sums use coordinates relative to the shape's first vertex. With absolute coordinates they would lose half
    their significant digits.
    """
    local_edges_df = explode_edges(
        shapes.selectExpr("*", "polygons[0][0][0] AS origin"), key, "origin"
    ).selectExpr(
        key,
        "origin[0] AS x0",
        "origin[1] AS y0",
        "x1 - origin[0] AS x1",
        "y1 - origin[1] AS y1",
        "x2 - origin[0] AS x2",
        "y2 - origin[1] AS y2",
    )
    return (
        local_edges_df.withColumn("cross", F.expr("x1 * y2 - x2 * y1"))
        .groupBy(key)
        .agg(
            F.expr("sum(cross) / 2 AS area"),
            F.expr(
                "min(x0) + try_divide(sum((x1 + x2) * cross), 3 * sum(cross)) AS centre_lon"
            ),
            F.expr(
                "min(y0) + try_divide(sum((y1 + y2) * cross), 3 * sum(cross)) AS centre_lat"
            ),
        )
    )


def shape_measures() -> dict[str, Column]:
    """Return columns for a shape's polygon, hole and vertex counts, planar area and first polygon's area (0 if null)."""

    def area_sql(rings_sql: str) -> str:
        edge_term = "(ring[at - 1][0] - ring[at][0]) * (ring[at - 1][1] - ring[0][1] + (ring[at][1] - ring[0][1])) / 2"
        ring_sum = f"aggregate(sequence(1, size(ring) - 1), total, (so_far, at) -> so_far + {edge_term})"
        return f"aggregate({rings_sql}, 0D, (total, ring) -> {ring_sum})"

    measures = {
        "n_polygons": "array_size(polygons)",
        "n_holes": "array_size(flatten(polygons)) - array_size(polygons)",
        "n_vertices": "array_size(flatten(flatten(polygons)))",
        "area": area_sql("flatten(polygons)"),
        "first_area": area_sql("polygons[0]"),
    }
    return {
        name: F.expr(f"zeroifnull({measure})") for name, measure in measures.items()
    }
