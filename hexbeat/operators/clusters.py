"""Detect arbitrarily shaped hot spots from incident coordinates, using exact DBSCAN on weighted points.

Points are bucketed into grid cells small enough that any two points in a cell are neighbours. This keeps the cost
linear in dense areas: points in a dense cell are core points without a neighbour count, a cell's core points collapse
into one graph node, and two dense cells are linked by subdividing their closest regions instead of comparing all pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.positions import chord_length, sphere_coordinates
from hexbeat.operators.counting import incident_count
from hexbeat.plans.graphs import find_connected_components
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.spatial.proximity import SQUARED_CHORD, square_cell_id, join_within_radius

# Cell size as a fraction of the radius: just under 1 / sqrt(2), to allow for curvature within a latitude band.
CELL_SIZE_RATIO = 0.99 / math.sqrt(2)
# Each subdivision step divides the side length of the unresolved boxes by this factor.
SUBDIVISION_FACTOR = 4


def find_density_clusters(
    located_incidents: DataFrame,
    radius_m: float = 100.0,
    min_incidents: int = 30,
    crowded_spots: int = 128,
) -> DataFrame:
    """Assign each distinct point a ``role`` (core, border or noise) and a ``cluster_id``.

    A core point has at least ``min_incidents`` within ``radius_m``. A cluster is a connected component of neighbouring
    core points, identified by their minimum ``seq``. A border point joins the neighbouring cluster with the lowest ID.
    ``crowded_spots``, the point count threshold for a dense cell, only affects performance.
    """
    points = materialize(
        located_incidents.groupBy("lon", "lat")
        .agg(incident_count(located_incidents).alias("n"), F.min("seq").alias("spot"))
        .withColumn("cell", square_cell_id(radius_m * CELL_SIZE_RATIO))
    )
    dense_cells = (
        points.groupBy("cell")
        .count()
        .filter(F.col("count") >= max(crowded_spots, min_incidents))
    )
    dense_cells = materialize(dense_cells.select("cell"))
    dense_points = points.limit(0)
    sparse_points = points
    if has_dense_cells := not dense_cells.isEmpty():
        dense_points, sparse_points = (
            lookup_join(points, dense_cells, ["cell"], how)
            for how in ("left_semi", "left_anti")
        )

    core_points = _add_cell_leaders(
        _filter_core_points(sparse_points, points, radius_m, min_incidents).unionByName(
            dense_points
        )
    )
    # A point has core neighbours in at most a few cells, and a core point always has one in its own cell.
    neighbour_cells = join_within_radius(
        sparse_points, core_points.select("lon", "lat", "leader"), radius_m
    ).select("spot", "other_leader")
    neighbour_cells = materialize(
        neighbour_cells.union(core_points.select("spot", "leader")).distinct()
    )
    edges = (
        neighbour_cells.join(core_points, "spot")
        .select("leader", "other_leader")
        .distinct()
    )
    if has_dense_cells:
        edges = edges.unionByName(
            _link_dense_cells(
                lookup_join(core_points, dense_cells, ["cell"], "left_semi"), radius_m
            )
        )

    clusters = find_connected_components(edges.toDF("a", "b")).toDF(
        "other_leader", "cluster_id"
    )
    memberships = lookup_join(neighbour_cells, clusters, ["other_leader"]).groupBy(
        "spot"
    )
    role = "CASE WHEN leader IS NOT NULL THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role"
    return (
        points.join(core_points.select("spot", "leader"), "spot", "left")
        .join(memberships.agg(F.min("cluster_id").alias("cluster_id")), "spot", "left")
        .selectExpr("lon", "lat", "n", role, "cluster_id")
    )


def _filter_core_points(
    candidates: DataFrame, points: DataFrame, radius_m: float, min_incidents: int
) -> DataFrame:
    neighbours = join_within_radius(
        candidates, points.select("lon", "lat", "n"), radius_m
    )
    neighbour_counts = neighbours.groupBy(*candidates.columns).agg(
        F.sum("other_n").alias("n_near")
    )
    return neighbour_counts.filter(F.col("n_near") >= min_incidents).drop("n_near")


def _add_cell_leaders(core_points: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum core point ID in each cell, which represents all of the cell's core points."""
    core_points = materialize(core_points)
    return materialize(
        lookup_join(
            core_points,
            core_points.groupBy("cell").agg(F.min("spot").alias("leader")),
            ["cell"],
        )
    )


def _link_dense_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Return (``leader``, ``other_leader``) edges between dense cells with points within the radius of each other.

    Each box has a representative point, and all of its other points are within ``slack`` of it. A pair of boxes is
    linked if the representatives are within the radius, pruned if their distance exceeds the radius plus both
    slacks, and subdivided otherwise.
    """
    points = materialize(
        points.select("leader", "lon", "lat").withColumns(sphere_coordinates())
    )
    excess_distance = F.sqrt(F.expr(SQUARED_CHORD)) - chord_length(radius_m)
    edge_cols = ["leader", "other_leader"]

    box_id, box_size = F.col("leader"), radius_m
    boxes = _summarize_boxes(points, box_id, box_id).drop("parent")
    pairs = join_within_radius(boxes, boxes, 3 * radius_m).filter(
        "leader < other_leader"
    )
    edge_dfs = []
    while True:
        pairs = pairs.filter(excess_distance <= F.col("slack") + F.col("other_slack"))
        pairs = materialize(
            pairs.select(
                *edge_cols, "box", "other_box", (excess_distance <= 0).alias("near")
            )
        )
        edge_dfs.append(pairs.filter("near").select(*edge_cols).distinct())
        unresolved = (
            pairs.join(edge_dfs[-1], edge_cols, "left_anti")
            .drop(*edge_cols, "near")
            .toDF("parent", "other_parent")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        box_size /= SUBDIVISION_FACTOR
        parent_id = box_id
        box_id = F.xxhash64(
            "leader", *[F.floor(F.col(axis) / box_size) for axis in "xyz"]
        )
        boxes = _summarize_boxes(points, parent_id, box_id)
        other_boxes = boxes.toDF(*[f"other_{name}" for name in boxes.columns])
        pairs = unresolved.join(boxes, "parent").join(other_boxes, "other_parent")


def _summarize_boxes(points: DataFrame, parent_id: Column, box_id: Column) -> DataFrame:
    diagonal = "sqrt(pow(max(x) - min(x), 2) + pow(max(y) - min(y), 2) + pow(max(z) - min(z), 2)) AS slack"
    grouped = points.groupBy("leader", parent_id.alias("parent"), box_id.alias("box"))
    summaries = grouped.agg(
        F.expr("min(struct(lon, lat, x, y, z)) AS delegate"), F.expr(diagonal)
    )
    return materialize(
        summaries.select("leader", "parent", "box", "slack", "delegate.*")
    )
