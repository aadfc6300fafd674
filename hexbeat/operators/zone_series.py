"""Time series of incident counts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.numbers import count_or_zero
from hexbeat.operators.counting import incident_count
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize


def count_by_zone_month(
    zoned_incidents_df: DataFrame, months: range, *keys: str
) -> DataFrame:
    """Count incidents in ``months`` as ``n`` by ``zone_id``, ``keys`` and ``month`` index, omitting empty months."""
    with_month_df = zoned_incidents_df.withColumn(
        "month", dates.month_index("event_date")
    )
    in_range_df = with_month_df.filter(dates.is_in_periods(F.col("month"), months))
    return in_range_df.groupBy("zone_id", *keys, "month").agg(
        incident_count(in_range_df).alias("n")
    )


def build_zone_month_series(
    zoned_incidents_df: DataFrame, zones_df: DataFrame, months: range
) -> DataFrame:
    """Build a dense monthly series of ``n`` for every zone, with its 12-month lag and trailing 12-month total.

    Only the sparse counts are shuffled. Missing months are filled in afterwards, within each zone's partition.
    """
    history_df = (
        count_by_zone_month(zoned_incidents_df, months)
        .unionByName(zones_df.select("zone_id"), allowMissingColumns=True)
        .groupBy("zone_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month, n)) FILTER (WHERE n > 0)) AS history"
            )
        )
    )
    series_df = history_df.withColumn("month", dates.explode_periods(months)).select(
        "zone_id", "month", count_or_zero(F.expr("history[month]")).alias("n")
    )
    zone_window = Window.partitionBy("zone_id").orderBy("month")
    trailing_year_total = F.sum("n").over(zone_window.rowsBetween(-11, 0))
    return series_df.select(
        "zone_id",
        dates.month_end(F.col("month")).alias("month_end"),
        "n",
        F.lag("n", 12).over(zone_window).alias("n_year_before"),
        F.when(F.col("month") >= months.start + 11, trailing_year_total).alias(
            "n_trailing_year"
        ),
    )


def top_zones(zoned_incidents_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` zones by incident count per category and year, with their ``share`` and prior-year rank.

    This avoids a full sort. Spark keeps the top rows of each partition before the shuffle, and ``prior_place``
    is computed by counting the zones that ranked higher in the prior year.
    """
    group_cols = ["category", "event_year"]
    counts_df = materialize(
        zoned_incidents_df.dropna(subset=["category", "event_date"])
        .groupBy("category", F.year("event_date").alias("event_year"), "zone_id")
        .agg(incident_count(zoned_incidents_df).alias("n"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("n"), "zone_id")
    top_zones_df = counts_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    prior_year_df = counts_df.withColumn("event_year", F.col("event_year") + 1)
    top_zones_df = materialize(
        top_zones_df.join(
            prior_year_df.withColumnRenamed("n", "prior_n"),
            [*group_cols, "zone_id"],
            "left",
        )
    )

    prior_ranks_df = (
        lookup_join(
            prior_year_df.withColumnsRenamed({"zone_id": "rival_id", "n": "rival_n"}),
            top_zones_df,
            group_cols,
        )
        .filter("rival_n > prior_n OR (rival_n = prior_n AND rival_id <= zone_id)")
        .groupBy(*group_cols, "zone_id")
        .agg(F.count("*").alias("prior_place"))
    )
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    return (
        top_zones_df.join(totals_df, group_cols)
        .join(prior_ranks_df, [*group_cols, "zone_id"], "left")
        .select(
            *group_cols,
            "place",
            "zone_id",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
            "prior_place",
        )
    )
