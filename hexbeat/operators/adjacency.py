"""Operators on the zone adjacency graph. Two zones are neighbours if they share a vertex (queen contiguity).

``totals`` is the output of ``zones.compute_zone_totals`` and ``counts`` is the output of
``zones.count_by_zone_category``. ``blocks`` overrides the default partitioning from ``assign_spatial_blocks``; it only
affects performance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero
from hexbeat.plans.graphs import (
    BlockSolver,
    ColumnArrays,
    find_connected_components,
    solve_fixed_point,
)
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value
from hexbeat.spatial.blocks import assign_spatial_blocks
from hexbeat.spatial.shapes import explode_vertices

register_pickle_by_value(__name__)

UNREACHABLE_HOPS = 2**31 - 1
DIFFUSION_TOLERANCE = 1e-8


def build_adjacency_edges(zones: DataFrame, *group_cols: str) -> DataFrame:
    """Return edges (``zone_id``, ``neighbour_id``, ``n_shared`` vertices) in both directions, per ``group_cols``."""
    vertices = explode_vertices(zones, "zone_id", *group_cols).distinct()
    return (
        vertices.join(
            vertices.withColumnRenamed("zone_id", "neighbour_id").hint("merge"),
            [*group_cols, "lon", "lat"],
        )
        .filter("zone_id != neighbour_id")
        .groupBy(*group_cols, "zone_id", "neighbour_id")
        .agg(F.count("*").cast("int").alias("n_shared"))
    )


def compare_neighbour_totals(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every ordered pair of neighbours with the totals of both zones."""
    totals = materialize(totals.select("zone_id", "n"))
    return (
        build_adjacency_edges(zones)
        .join(totals, "zone_id")
        .join(totals.toDF("neighbour_id", "n_neighbour"), "neighbour_id")
        .select("zone_id", "neighbour_id", "n_shared", "n", "n_neighbour")
    )


def hot_spot_scores(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* ``score`` of each neighbourhood (``k`` zones, ``n_local`` incidents) in its layer."""
    totals = materialize(totals.select("zone_id", "layer", "n"))
    neighbour_totals = (
        build_adjacency_edges(zones, "layer")
        .join(totals.selectExpr("zone_id AS neighbour_id", "n"), "neighbour_id")
        .groupBy("zone_id")
        .agg(F.count("*").alias("n_neighbours"), F.sum("n").alias("n_around"))
    )
    layer_stats = totals.groupBy("layer").agg(
        F.count("*").alias("n_zones"),
        F.avg("n").alias("mean"),
        F.when(F.min("n") < F.max("n"), F.stddev_pop("n")).alias("spread"),
    )
    score_sql = "IF(k < n_zones, (n_local - k * mean) / spread / sqrt(k * (n_zones - k) / (n_zones - 1)), NULL) AS score"
    return (
        lookup_join(totals, layer_stats, ["layer"])
        .join(neighbour_totals, "zone_id", "left")
        .withColumn("k", (count_or_zero("n_neighbours") + 1).cast("int"))
        .withColumn("n_local", count_or_zero("n_around") + F.col("n"))
        .selectExpr("zone_id", "n", "k", "n_local", score_sql)
    )


def spatial_autocorrelation(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute Moran's I for each layer and category. Positive values mean that high counts are spatially clustered.

    The sums of deviations are expanded algebraically, so zones with a zero count for the category need no rows.
    """
    counts = materialize(counts)
    edges = materialize(build_adjacency_edges(zones, "layer").drop("n_shared"))
    layer_stats = (
        zones.selectExpr("layer", "false AS is_link")
        .unionByName(edges.selectExpr("layer", "true AS is_link"))
        .groupBy("layer")
        .agg(
            F.expr("count_if(NOT is_link) AS n_zones"),
            F.expr("count_if(is_link) AS n_links"),
        )
    )
    zone_stats = (
        counts.join(zones.select("zone_id", "layer"), "zone_id")
        .groupBy("layer", "category")
        .agg(
            F.count("*").alias("n_hit"),
            F.sum("n").alias("total"),
            F.expr("IF(min(n) < max(n), var_pop(n), 0) AS hit_variance"),
        )
    )
    edge_stats = (
        edges.join(counts, "zone_id")
        .join(
            counts.selectExpr("zone_id AS neighbour_id", "category", "n AS m"),
            ["neighbour_id", "category"],
            "left",
        )
        .groupBy("layer", "category")
        .agg(F.sum("n").alias("linked"), F.expr("sum(double(n) * m) AS products"))
    )
    sum_squares_sql = "n_hit * (hit_variance + pow(total / n_hit - mean, 2)) + (n_zones - n_hit) * mean * mean"
    cross_products_sql = (
        "zeroifnull(products) - 2 * mean * zeroifnull(linked) + n_links * mean * mean"
    )
    morans_i_sql = f"try_divide(n_zones * ({cross_products_sql}), n_links * ({sum_squares_sql})) AS morans_i"
    return (
        zone_stats.join(edge_stats, ["layer", "category"], "left")
        .join(layer_stats, "layer")
        .selectExpr("*", "total / n_zones AS mean")
        .selectExpr("layer", "category", "n_zones", "n_links", morans_i_sql)
    )


def _compute_count_threshold(totals: DataFrame, multiplier: int) -> int:
    """Return the floor of ``multiplier`` times the mean count, using exact integer arithmetic."""
    total, n_zones = totals.agg(count_or_zero(F.sum("n")), F.count("*")).first()
    return multiplier * total // max(n_zones, 1)


def cluster_hot_zones(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Group adjacent zones with above-average totals into clusters, each identified by its minimum ``zone_id``."""
    totals = materialize(totals.select("zone_id", "n"))
    hot_zones = totals.filter(F.col("n") > _compute_count_threshold(totals, 1))
    vertices = explode_vertices(
        zones.join(hot_zones, "zone_id", "left_semi"), "zone_id"
    )
    # Link the zones at each vertex to the one with the minimum id, which connects them without enumerating all pairs.
    min_zone_ids = vertices.groupBy("lon", "lat").agg(F.min("zone_id").alias("b"))
    edges = (
        vertices.join(min_zone_ids, ["lon", "lat"])
        .selectExpr("zone_id AS a", "b")
        .distinct()
    )
    members = materialize(
        hot_zones.join(
            find_connected_components(edges).toDF("zone_id", "cluster_id"), "zone_id"
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_zones"), F.sum("n").alias("cluster_n")
    )
    return lookup_join(members, clusters, ["cluster_id"])


def compute_hops_to_hot_zone(
    totals: DataFrame,
    zones: DataFrame,
    peak_multiplier: int = 4,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Compute the shortest-path ``hops`` from each zone to its nearest peak, or null if no peak is reachable.

    A peak is a zone whose total exceeds ``peak_multiplier`` times the mean. Ties are broken by lowest ``peak_id``.
    """
    totals = materialize(totals.select("zone_id", "n"))
    initial_hops = F.when(
        F.col("n") > _compute_count_threshold(totals, peak_multiplier), 0
    ).otherwise(UNREACHABLE_HOPS)
    initial_state = totals.select(
        F.col("zone_id").alias("node"),
        initial_hops.alias("hops"),
        F.col("zone_id").alias("peak_id"),
    )
    shortest_paths = _solve_zone_graph(initial_state, zones, blocks, _propagate_hops)
    hops = F.nullif(F.coalesce("hops", initial_hops), F.lit(UNREACHABLE_HOPS))
    return totals.join(shortest_paths, "zone_id", "left").select(
        "zone_id",
        "n",
        hops.alias("hops"),
        F.when(hops.isNotNull(), F.coalesce("peak_id", "zone_id")).alias("peak_id"),
    )


def _propagate_hops(
    zones: ColumnArrays, zone: np.ndarray, neighbour: np.ndarray
) -> ColumnArrays:
    peak_ids, peak_idx = np.unique(zones["peak_id"], return_inverse=True)
    # Pack (hops, peak) into a single integer sort key.
    path_key = zones["hops"].astype(np.int64) * len(peak_ids) + peak_idx
    while (improved := path_key[neighbour] + len(peak_ids) < path_key[zone]).any():
        np.minimum.at(
            path_key, zone[improved], path_key[neighbour[improved]] + len(peak_ids)
        )
    return {
        "hops": (path_key // len(peak_ids)).astype(np.int32),
        "peak_id": peak_ids[path_key % len(peak_ids)],
    }


def diffuse_counts(
    totals: DataFrame, zones: DataFrame, blocks: DataFrame | None = None
) -> DataFrame:
    """Smooth counts spatially: a zone's ``smoothed`` is half its total plus half its neighbours' mean ``smoothed``."""
    totals = materialize(totals.select("zone_id", "n"))
    initial_state = totals.selectExpr(
        "zone_id AS node", "n", "0 AS n_neighbours", "double(n) AS smoothed"
    )
    converged = _solve_zone_graph(
        initial_state, zones, blocks, _solve_diffusion, DIFFUSION_TOLERANCE
    )
    return totals.join(converged.drop("n"), "zone_id", "left").selectExpr(
        "zone_id",
        "n",
        "zeroifnull(n_neighbours) AS n_neighbours",
        "coalesce(smoothed, double(n)) AS smoothed",
    )


def _solve_diffusion(
    zones: ColumnArrays, zone: np.ndarray, neighbour: np.ndarray
) -> ColumnArrays:
    degree = np.bincount(zone, minlength=len(zones["n"]))
    has_edges = degree > 0
    smoothed = zones["smoothed"].copy()
    # Each Jacobi iteration at least halves the error, so 64 iterations are enough for double precision.
    for _ in range(64):
        neighbour_sum = np.bincount(zone, smoothed[neighbour], minlength=len(degree))
        smoothed[has_edges] = (
            zones["n"][has_edges] + neighbour_sum[has_edges] / degree[has_edges]
        ) / 2
    return {"n_neighbours": degree.astype(np.int32), "smoothed": smoothed}


def _solve_zone_graph(
    initial_state: DataFrame,
    zones: DataFrame,
    blocks: DataFrame | None,
    solver: BlockSolver,
    tolerance: float = 0,
) -> DataFrame:
    edges = build_adjacency_edges(zones).selectExpr(
        "zone_id AS node", "neighbour_id AS neighbour"
    )
    blocks = assign_spatial_blocks(zones) if blocks is None else blocks
    return solve_fixed_point(
        initial_state, edges, blocks, solver, tolerance
    ).withColumnRenamed("node", "zone_id")
