"""K-means clustering of zones by their category distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.operators.zones import pivot_listed_counts
from hexbeat.plans.lineage import materialize
from hexbeat.vocabulary import Vocabulary


def cluster_zone_profiles(
    counts: DataFrame,
    vocabulary: Vocabulary,
    n_clusters: int = 4,
    min_incidents: int = 20,
    n_init: int = 6,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each zone's cluster (``type_no``) and its ``distance`` to the cluster's mean profile.

    A zone's profile is the share of each vocabulary category. Zones with fewer than ``min_incidents`` in those
    categories are excluded. A single k-means run can converge to a poor local optimum, so ``n_init`` runs are updated
    together in each pass over the zones, until the relative improvement in the best cost is within ``tolerance``.
    """
    positions = range(1, len(vocabulary.terms()) + 1)
    share_cols = [f"share_{position}" for position in positions]
    profiles = materialize(
        pivot_listed_counts(counts, vocabulary)
        .fillna(0)
        .selectExpr(
            "*", " + ".join(f"n_{position}" for position in positions) + " AS n"
        )
        .filter(F.col("n") >= min_incidents)
        .selectExpr(
            "zone_id",
            "n",
            *[f"n_{position} / n AS share_{position}" for position in positions],
        )
    )
    centroids = _init_centroids(profiles, share_cols, n_clusters, n_init)
    best_cost = np.inf
    while True:
        means, costs = _update_centroids(profiles, share_cols, centroids)
        best_centroids = centroids[costs.argmin()]
        best_means = means[costs.argmin()]
        if costs.min() >= best_cost * (1 - tolerance):
            break
        centroids, best_cost = means, costs.min()

    # Sort clusters by mean profile so that their labels do not depend on which run is selected.
    order = np.lexsort(best_means.T[::-1])
    return (
        profiles.withColumn("centres", _array_literal(best_centroids[order]))
        .withColumn("type_no", _nearest_centroid(share_cols, n_clusters))
        .withColumn(
            "mean", F.element_at(_array_literal(best_means[order]), F.col("type_no"))
        )
        .selectExpr(
            "zone_id",
            "n",
            "type_no",
            f"sqrt({_squared_distance_sql(share_cols, 'mean')}) AS distance",
        )
    )


def _init_centroids(
    profiles: DataFrame, share_cols: list[str], n_clusters: int, n_init: int
) -> np.ndarray:
    """Initialize centroids with k-means++: each pass samples one more from all zones, weighted by squared distance.

    For weighted sampling, each zone draws an exponential variate, seeded by its id, and the zone with the highest
    ratio of weight to variate is selected.
    """
    centroids = np.zeros((n_init, n_clusters, len(share_cols)))
    for cluster_idx in range(n_clusters):
        distances_sql = ", ".join(
            [
                "2D",
                *(
                    _squared_distance_sql(share_cols, f"centres[{i}]")
                    for i in range(cluster_idx)
                ),
            ]
        )
        exponential_sql = f"-ln((shiftrightunsigned(xxhash64(zone_id, start, {cluster_idx}), 12) + 0.5D) / pow(2, 52))"
        sample_sql = f"max_by(array({', '.join(share_cols)}), struct(array_min(array({distances_sql})) / {exponential_sql}, zone_id))"
        candidates = profiles.select(
            "*", F.posexplode(_array_literal(centroids)).alias("start", "centres")
        )
        for run_idx, centroid in (
            candidates.groupBy("start").agg(F.expr(sample_sql)).collect()
        ):
            centroids[run_idx, cluster_idx] = centroid
    return centroids


def _update_centroids(
    profiles: DataFrame, share_cols: list[str], centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one iteration of Lloyd's algorithm to all runs. Return the cluster means and each run's squared error."""
    variance_sql = " + ".join(f"var_pop({share_col})" for share_col in share_cols)
    cluster_stats = (
        profiles.select(
            "*", F.posexplode(_array_literal(centroids)).alias("start", "centres")
        )
        .groupBy("start", _nearest_centroid(share_cols, centroids.shape[1]))
        .agg(
            F.expr(f"count(*) * ({variance_sql})"),
            *[F.avg(share_col) for share_col in share_cols],
        )
    )
    means = centroids.copy()
    costs = np.zeros(len(centroids))
    for run_idx, type_no, cost, *mean in sorted(cluster_stats.collect()):
        means[run_idx, type_no - 1] = mean
        costs[run_idx] += cost
    return means, costs


def _nearest_centroid(share_cols: list[str], n_clusters: int) -> Column:
    distances_sql = ", ".join(
        _squared_distance_sql(share_cols, f"centres[{i}]") for i in range(n_clusters)
    )
    return F.expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))))"
    )


def _squared_distance_sql(share_cols: list[str], centroid: str) -> str:
    return " + ".join(
        f"pow({share_col} - {centroid}[{axis}], 2)"
        for axis, share_col in enumerate(share_cols)
    )


def _array_literal(values: np.ndarray) -> Column:
    return F.from_json(
        F.lit(str(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )
