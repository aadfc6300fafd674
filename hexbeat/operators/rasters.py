"""Counts and densities on regular grids, for zoomable maps and for areas without a zone layer.

All functions expect incidents within ``MAPPABLE_AREA``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.grids import hex_cell, mercator_x, mercator_y
from hexbeat.operators.counting import filter_categorised, incident_count


def count_by_hexagon(
    incidents: DataFrame, edge_lengths: Sequence[float] = (0.002, 0.008, 0.032)
) -> DataFrame:
    """Count incidents per category and hexagon (``q``, ``r``) on one grid per edge length (degrees), numbered from 1."""
    q, r = hex_cell(F.col("lon"), F.col("lat"), F.col("edge"))
    return (
        filter_categorised(incidents)
        .select("*", F.posexplode(F.lit(list(edge_lengths))).alias("grid", "edge"))
        .groupBy(
            (F.col("grid") + 1).alias("grid_no"), q.alias("q"), r.alias("r"), "category"
        )
        .agg(incident_count(incidents).alias("n"))
    )


def count_by_map_tile(incidents: DataFrame, max_zoom: int = 16) -> DataFrame:
    """Count incidents per category and web map tile at each zoom level, rolling up from the ``max_zoom`` counts."""
    tile_x, tile_y = (
        F.floor(coord * 2**max_zoom).cast("int")
        for coord in (mercator_x(F.col("lon")), mercator_y(F.col("lat")))
    )
    return (
        filter_categorised(incidents)
        .groupBy(tile_x.alias("x"), tile_y.alias("y"), "category")
        .agg(incident_count(incidents).alias("n"))
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
            "category",
        )
        .agg(F.sum("n").alias("n"))
    )


def compute_kernel_density(
    incidents: DataFrame,
    nodes_per_degree: int = 1000,
    radius_nodes: int = 3,
    min_density: float = 0.001,
) -> DataFrame:
    """Compute the quartic kernel ``density`` at each raster node (``node_x``, ``node_y``) for a heat map.

    Each distinct location is exploded to its nearby nodes once. Locations are spatially range-partitioned first, so
    most contributions to a node land in the same task and are partially aggregated before the final shuffle.
    """

    def explode_nearby_nodes(coord_col: str) -> str:
        lower_node = f"CAST(floor({coord_col} * {nodes_per_degree}) AS INT)"
        return f"explode(sequence({lower_node} - {radius_nodes - 1}, {lower_node} + {radius_nodes}))"

    squared_distance = f"pow(lon - node_x / {nodes_per_degree}, 2) + pow(lat - node_y / {nodes_per_degree}, 2)"
    lat_band = F.floor(F.col("lat") * nodes_per_degree / (32 * radius_nodes))
    return (
        incidents.groupBy("lon", "lat")
        .agg(incident_count(incidents).alias("n"))
        .repartitionByRange(lat_band, "lon", "lat")
        .selectExpr("*", f"{explode_nearby_nodes('lon')} AS node_x")
        .selectExpr("*", f"{explode_nearby_nodes('lat')} AS node_y")
        .selectExpr(
            "*",
            f"1 - ({squared_distance}) / {(radius_nodes / nodes_per_degree) ** 2}D AS closeness",
        )
        .filter("closeness > 0")
        .groupBy("node_x", "node_y")
        .agg(F.expr("sum(n * closeness * closeness) AS density"))
        .filter(F.col("density") >= min_density)
    )
