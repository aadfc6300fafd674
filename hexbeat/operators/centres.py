"""Compute the geometric median of each precinct's incidents, for use as an outlier-resistant map marker.

Spark aggregates the incidents into a bounded number of log-polar grid sectors around a candidate centre. Replacing
incidents with their sector's centroid never increases the mean distance to any point, so the optimum over the sectors
is a lower bound on the true optimum. A candidate within tolerance of that bound has converged; otherwise the optimum
over the sectors becomes the next candidate. This typically takes two passes.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.operators.counting import WEIGHT_COL, pre_aggregate
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Absolute tolerance, in degrees, for comparing mean distances.
DISTANCE_EPSILON = 1e-10
MAX_PASSES = 30
MAX_ELLIPSOID_ITERATIONS = 300


def compute_precinct_median_centres(
    located_incidents: DataFrame, tolerance: float = 0.0008
) -> DataFrame:
    """Return a centre per recorded precinct whose ``mean_distance`` (degrees) is within ``tolerance`` of optimal."""
    points = pre_aggregate(
        located_incidents.where("precinct IS NOT NULL"), "precinct", "lon", "lat"
    )
    median_exprs = [
        F.percentile_approx(axis, 0.5, 100).alias(f"centre_{axis}")
        for axis in ("lon", "lat")
    ]
    candidates = points.groupBy("precinct").agg(*median_exprs)

    @F.pandas_udf("dx double, dy double, bound double")
    def median_udf(xs: pd.Series, ys: pd.Series, weights: pd.Series) -> pd.DataFrame:
        sizes = xs.map(len).to_numpy()
        arrays = (np.concatenate(column.to_list()) for column in (xs, ys, weights))
        return pd.DataFrame(
            dict(
                zip(
                    ("dx", "dy", "bound"),
                    compute_geometric_medians(*arrays, sizes, tolerance / 8),
                )
            )
        )

    is_converged = (
        F.col("mean_distance")
        <= F.col("best.bound") * (1 + tolerance) + DISTANCE_EPSILON
    )
    results = []
    for _ in range(MAX_PASSES):
        # Sectors of this angular width loosen the lower bound by at most angle**2 / 8.
        sectors = _aggregate_by_sector(
            lookup_join(points, candidates, ["precinct"]),
            angle=math.sqrt(4 * tolerance),
        )
        evaluated = materialize(
            sectors.withColumn(
                "best", median_udf("sectors.x", "sectors.y", "sectors.n")
            ).drop("sectors")
        )
        results.append(
            evaluated.where(is_converged).select(
                "precinct", "n", "centre_lon", "centre_lat", "mean_distance"
            )
        )
        candidates = evaluated.where(~is_converged).selectExpr(
            "precinct",
            "centre_lon + best.dx AS centre_lon",
            "centre_lat + best.dy AS centre_lat",
        )
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, results)
    raise RuntimeError(f"Median centres were not proven within {MAX_PASSES} passes")


def _aggregate_by_sector(points: DataFrame, angle: float) -> DataFrame:
    """Return each candidate centre's exact ``mean_distance`` and its ``sectors``, in coordinates relative to it."""
    centre_cols = ["precinct", "centre_lon", "centre_lat"]
    return (
        points.selectExpr(
            *centre_cols,
            f"{WEIGHT_COL} AS n",
            "lon - centre_lon AS x",
            "lat - centre_lat AS y",
        )
        .selectExpr("*", "sqrt(x * x + y * y) AS distance")
        .groupBy(
            *centre_cols,
            F.expr(f"floor(ln(greatest(distance, {DISTANCE_EPSILON}D)) / {angle}D)"),
            F.expr(f"floor(atan2(y, x) / {angle}D)"),
        )
        .agg(
            F.expr(
                "struct(sum(n * x) / sum(n) AS x, sum(n * y) / sum(n) AS y, sum(n) AS n) AS sector"
            ),
            F.expr("sum(n * distance) AS distance"),
        )
        .groupBy(*centre_cols)
        .agg(
            F.expr("sum(sector.n) AS n"),
            F.expr("sum(distance) / sum(sector.n) AS mean_distance"),
            F.expr("collect_list(sector) AS sectors"),
        )
    )


def compute_geometric_medians(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    group_sizes: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the geometric median of each contiguous group of points and a lower bound on its minimum mean distance.

    Uses the ellipsoid method, vectorized across groups. Unlike Weiszfeld's algorithm, it does not stall on a heavily
    weighted point, and the ellipse always contains the optimum, which gives the lower bound.
    """
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    norm_weights = weights / np.bincount(group_ids, weights)[group_ids]
    best_cost = np.bincount(group_ids, norm_weights * np.hypot(x, y))
    lower_bound = np.zeros(len(group_sizes))
    centre, best_centre = np.zeros((2, len(group_sizes), 2))
    ellipse = np.eye(2) * (2 * best_cost)[:, None, None] ** 2
    for _ in range(MAX_ELLIPSOID_ITERATIONS):
        dx = centre[group_ids, 0] - x
        dy = centre[group_ids, 1] - y
        distance = np.sqrt(dx * dx + dy * dy)
        grad_coef = np.divide(
            norm_weights, distance, out=np.zeros(len(norm_weights)), where=distance > 0
        )
        cost = np.bincount(group_ids, norm_weights * distance)
        gradient = np.column_stack(
            [
                np.bincount(group_ids, grad_coef * dx),
                np.bincount(group_ids, grad_coef * dy),
            ]
        )
        direction = np.einsum("gij,gj->gi", ellipse, gradient)
        max_decrease = np.sqrt(
            np.maximum(np.einsum("gi,gi->g", gradient, direction), 0)
        )

        best_centre[cost < best_cost] = centre[cost < best_cost]
        best_cost = np.minimum(best_cost, cost)
        lower_bound = np.maximum(lower_bound, cost - max_decrease)
        unconverged = best_cost > lower_bound * (1 + tolerance)
        if not unconverged.any():
            break
        step = direction[unconverged] / max_decrease[unconverged, None]
        centre[unconverged] -= step / 3
        ellipse[unconverged] = (
            4 / 3 * (ellipse[unconverged] - 2 / 3 * step[:, :, None] * step[:, None, :])
        )
    return best_centre[:, 0], best_centre[:, 1], lower_bound
