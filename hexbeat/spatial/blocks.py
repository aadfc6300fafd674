"""Partition a zone layer into overlapping spatial blocks that each fit in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.lineage import materialize


def assign_spatial_blocks(
    zones: DataFrame, span: int = 256, margin: int = 24, max_zones: int = 250_000
) -> DataFrame:
    """Return ``node`` (a zone id), ``block`` and ``owned``, as expected by ``graphs.solve_fixed_point``.

    A block owns a square grid cell ``span`` median zone widths across, and also includes the zones within ``margin``
    widths of it. A cell with more than ``max_zones`` zones is hash-partitioned into several blocks.
    """
    ring_lons_sql = "transform(polygons[0][0], point -> point[0])"
    locations_df = materialize(
        zones.filter("polygons IS NOT NULL").selectExpr(
            "zone_id AS node",
            "polygons[0][0][0][0] AS lon",
            "polygons[0][0][0][1] AS lat",
            f"array_max({ring_lons_sql}) - array_min({ring_lons_sql}) AS width",
        )
    )
    cell_size = span * (
        locations_df.agg(F.percentile_approx("width", 0.5, 100)).first()[0] or 1.0
    )

    def cell_index_sql(coord: str, offset: float = 0.0) -> str:
        return f"floor({coord} / {cell_size}D + {offset}D)"

    def explode_nearby_cells_sql(coord: str) -> str:
        return f"explode(sequence({cell_index_sql(coord, -margin / span)}, {cell_index_sql(coord, margin / span)}))"

    members_df = (
        locations_df.selectExpr("*", f"{explode_nearby_cells_sql('lon')} AS across")
        .selectExpr("*", f"{explode_nearby_cells_sql('lat')} AS up")
        .selectExpr(
            "node",
            "across",
            "up",
            f"across = {cell_index_sql('lon')} AND up = {cell_index_sql('lat')} AS owned",
        )
    )
    split_counts_df = members_df.groupBy("across", "up").agg(
        F.ceil(F.count("*") / max_zones).alias("n_parts")
    )
    return members_df.join(split_counts_df, ["across", "up"]).selectExpr(
        "node", "xxhash64(across, up, pmod(xxhash64(node), n_parts)) AS block", "owned"
    )
