"""Compute each category's distribution of incidents across zones, and class breaks for choropleth legends.

All operators work on histograms of the zone counts. Counts that sum to T have fewer than sqrt(2T) distinct values, so
a category's histogram fits in a single task even when its zones do not.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def build_count_histogram(counts: DataFrame) -> DataFrame:
    """Count the zones (``n_zones``) for each ``category`` and incident count ``n``."""
    return counts.groupBy("category", "n").agg(F.count("*").alias("n_zones"))


def legend_classes(counts: DataFrame, n_classes: int = 5) -> DataFrame:
    """Assign each zone count a quantile ``class_no`` and that class's upper bound. Equal counts share a class."""
    counts = materialize(counts)
    category_window = Window.partitionBy("category")
    # Break k is the count at rank ceil(k * all_zones / n_classes). A count's class is the first break ranked after
    # all smaller counts.
    classified = (
        build_count_histogram(counts)
        .withColumn(
            "smaller",
            F.sum("n_zones").over(category_window.orderBy("n")) - F.col("n_zones"),
        )
        .withColumn("all_zones", F.sum("n_zones").over(category_window))
        .withColumn(
            "class_no", F.expr(f"CAST(smaller * {n_classes} DIV all_zones + 1 AS INT)")
        )
        .withColumn(
            "class_max", F.max("n").over(Window.partitionBy("category", "class_no"))
        )
    )
    return lookup_join(counts, classified, ["category", "n"]).select(
        "zone_id", "category", "n", "class_no", "class_max"
    )


def incident_concentration(
    counts: DataFrame, zones: DataFrame, percents: Sequence[int] = (25, 50, 80)
) -> DataFrame:
    """Compute per category the fewest zones covering each percentage of incidents and the Gini index over all zones."""
    category_window = Window.partitionBy("category")
    descending_window = category_window.orderBy(F.desc("n"))
    ranked = (
        build_count_histogram(counts)
        .withColumn("held", F.col("n") * F.col("n_zones"))
        .withColumns(
            {
                "zones_above": F.sum("n_zones").over(descending_window)
                - F.col("n_zones"),
                "held_above": F.sum("held").over(descending_window) - F.col("held"),
                "total": F.sum("held").over(category_window),
            }
        )
    )

    def min_zones_sql(percent: int) -> str:
        shortfall = f"({percent} * total - 100 * held_above)"
        return f"max(IF({shortfall} > 0, zones_above + ({shortfall} - 1) DIV (100 * n) + 1, NULL)) AS zones_{percent}"

    # With zones ranked by descending count, Gini = 1 - 2 * (mean rank of an incident's zone - 1/2) / number of zones.
    rank_sum = F.expr("sum(held * (2D * zones_above + n_zones)) AS rank_sum")
    summary = ranked.groupBy("category", "total").agg(
        *[F.expr(min_zones_sql(percent)) for percent in percents], rank_sum
    )
    n_zones = zones.agg(F.count("*")).scalar()
    return summary.withColumn(
        "gini", 1 - F.col("rank_sum") / F.col("total") / n_zones
    ).drop("rank_sum")


def compute_natural_breaks(counts: DataFrame, n_classes: int = 5) -> DataFrame:
    """Split each category's zone counts into the classes that minimize squared deviation (exact Fisher-Jenks)."""

    def compute_category_breaks(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("n")
        values = histogram["n"].to_numpy()
        weights = histogram["n_zones"].to_numpy()
        starts = find_optimal_class_starts(values, weights, min(n_classes, len(values)))
        sizes = np.diff([*starts, len(values)])
        n_zones = np.add.reduceat(weights, starts)
        means = np.add.reduceat(weights * values, starts) / n_zones
        return pa.table(
            {
                "category": histogram["category"][: len(starts)],
                "class_no": np.arange(1, len(starts) + 1, dtype=np.int32),
                "low": values[starts],
                "high": values[starts + sizes - 1],
                "n_zones": n_zones,
                "total_deviation": np.full(
                    len(starts),
                    np.sum(weights * (values - np.repeat(means, sizes)) ** 2),
                ),
            }
        )

    schema = "category string, class_no int, low bigint, high bigint, n_zones bigint, total_deviation double"
    return (
        build_count_histogram(counts)
        .groupBy("category")
        .applyInArrow(compute_category_breaks, schema)
    )


def find_optimal_class_starts(
    values: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the start index of each class in the weighted ``values``, which must be sorted in ascending order.

    Uses dynamic programming over prefixes. The optimal start of a prefix's last class is non-decreasing in the prefix
    length, so divide and conquer finds all of them in O(m log m) per class.
    """
    n_values = len(values)
    cum_weight, cum_sum, cum_sq = (
        np.concatenate([[0], np.cumsum(weights * values.astype(float) ** k)])
        for k in range(3)
    )

    def squared_deviation(
        start: np.ndarray | int, stop: np.ndarray | int
    ) -> np.ndarray:
        return (
            cum_sq[stop]
            - cum_sq[start]
            - (cum_sum[stop] - cum_sum[start]) ** 2
            / (cum_weight[stop] - cum_weight[start])
        )

    cost = np.concatenate([[0], squared_deviation(0, np.arange(1, n_values + 1))])
    last_start = np.zeros((n_classes, n_values + 1), dtype=int)
    for class_idx in range(1, n_classes):
        prev_cost = cost
        cost = np.full(n_values + 1, np.inf)
        stack = [(class_idx + 1, n_values, class_idx, n_values - 1)]
        while stack:
            min_stop, max_stop, min_start, max_start = stack.pop()
            if min_stop <= max_stop:
                stop = (min_stop + max_stop) // 2
                candidates = np.arange(min_start, min(max_start, stop - 1) + 1)
                candidate_costs = prev_cost[candidates] + squared_deviation(
                    candidates, stop
                )
                best_start = last_start[class_idx, stop] = candidates[
                    candidate_costs.argmin()
                ]
                cost[stop] = candidate_costs.min()
                stack += [
                    (min_stop, stop - 1, min_start, best_start),
                    (stop + 1, max_stop, best_start, max_start),
                ]

    starts = [n_values]
    for class_idx in reversed(range(n_classes)):
        starts.append(last_start[class_idx, starts[-1]])
    return np.array(starts[:0:-1])
