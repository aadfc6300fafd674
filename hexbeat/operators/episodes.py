"""Sessionize incidents into runs (date intervals) per zone and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_daily_runs(zoned_incidents: DataFrame) -> DataFrame:
    """Build a single-day run (``first_date``, ``last_date``, ``n``) for each zone, category and date."""
    return (
        zoned_incidents.dropna(subset=["category", "event_date"])
        .groupBy("zone_id", "category", "event_date")
        .count()
        .selectExpr(
            "zone_id",
            "category",
            "event_date AS first_date",
            "event_date AS last_date",
            "count AS n",
        )
    )


def filter_mergeable_runs(
    runs: DataFrame, new_runs: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the ``runs`` within ``max_gap_days`` of the date range of ``new_runs`` for the same zone and category."""
    date_bounds = new_runs.groupBy("zone_id", "category").agg(
        F.date_sub(F.min("first_date"), max_gap_days).alias("earliest"),
        F.date_add(F.max("last_date"), max_gap_days).alias("latest"),
    )
    mergeable = runs.join(date_bounds, ["zone_id", "category"]).filter(
        "last_date >= earliest AND first_date <= latest"
    )
    return mergeable.select(*runs.columns)


def merge_runs(runs: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge runs that overlap or are at most ``max_gap_days`` apart.

    Merging incrementally gives the same result as merging everything at once, so incidents may arrive in any order.
    Each window partition holds the runs of one zone and category, so its size is bounded by the date range.
    """
    window = Window.partitionBy("zone_id", "category").orderBy("first_date")
    prev_max_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", F.datediff("first_date", prev_max_date) > max_gap_days)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("zone_id", "category", "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n").alias("n"),
        )
        .drop("run")
    )
