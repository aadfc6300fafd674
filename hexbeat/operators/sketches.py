"""Location summaries built from mergeable sketches and samples, which avoid shuffling the raw coordinates.

All functions expect located incidents.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent, and is exact for small sets.
HLL_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_distinct_locations(incidents: DataFrame) -> DataFrame:
    """Estimate distinct locations (``n_spots``) per category and ``period``: each month, each year and ``all``.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    return (
        incidents.dropna(subset=["category", "event_date"])
        .groupBy("category", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("lon", "lat"), HLL_BITS).alias("spots"),
        )
        .selectExpr(
            "*",
            "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period",
        )
        .groupBy("category", "period")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("spots")).alias("n_spots"),
        )
        .withColumn("n_spots", F.least("n_spots", "n"))
    )


def estimate_map_extent(incidents: DataFrame, trim_fraction: float = 0.02) -> DataFrame:
    """Estimate each precinct's median location and bounding box, excluding ``trim_fraction`` of incidents per side."""
    quantiles = [trim_fraction, 0.5, 1 - trim_fraction]
    return (
        incidents.filter("precinct IS NOT NULL")
        .groupBy("precinct")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("lon", quantiles, QUANTILE_ACCURACY).alias("lons"),
            F.percentile_approx("lat", quantiles, QUANTILE_ACCURACY).alias("lats"),
        )
        .selectExpr(
            "precinct",
            "n",
            "lons[0] AS west",
            "lons[1] AS mid_lon",
            "lons[2] AS east",
            "lats[0] AS south",
            "lats[1] AS mid_lat",
            "lats[2] AS north",
        )
    )


def find_frequent_locations(
    incidents: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find locations that account for at least ``min_share`` of all incidents. These are often default addresses.

    The input is split into groups, each with a frequent-items sketch. A global heavy hitter is also a heavy hitter
    in at least one group, and the sketches never underestimate, so there are no false negatives. A second scan
    computes exact counts for the candidates only.
    """
    max_items_tracked = math.ceil(12 / min_share)
    n_groups = math.isqrt(
        int(incidents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hashed = incidents.selectExpr("*", "xxhash64(lon, lat) AS spot")
    sketches = materialize(
        hashed.withColumn("part", F.spark_partition_id() % n_groups)
        .groupBy("part")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                f"approx_top_k(spot, {max_items_tracked}, {max_items_tracked}) AS frequent"
            ),
        )
    )
    total = sketches.agg(F.sum("size")).first()[0] or 0
    candidates = (
        sketches.selectExpr("size", "inline(frequent) AS (spot, estimate)")
        .filter(F.col("estimate") / F.col("size") >= min_share)
        .select("spot")
    )
    return (
        lookup_join(hashed, candidates, ["spot"], "left_semi")
        .groupBy("lon", "lat")
        .agg(F.count("*").alias("n_estimate"), F.lit(total).cast("long").alias("total"))
        .filter(F.col("n_estimate") / F.col("total") >= min_share)
    )


def sample_map_points(
    zoned_incidents: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` incidents per zone for a dot map. ``weight`` is the incidents per dot.

    The incidents with the lowest hashes are selected, so the sample does not depend on input order or partitioning.
    Spark applies the limit within each partition before the shuffle, so large zones do not cause skew.
    """
    hash_window = Window.partitionBy("zone_id").orderBy(
        F.xxhash64("seq", "zone_id", F.lit(seed)), "seq"
    )
    sampled = zoned_incidents.withColumn(
        "draw", F.row_number().over(hash_window)
    ).filter(F.col("draw") <= sample_size)
    zone_counts = zoned_incidents.groupBy("zone_id").agg(F.count("*").alias("n"))
    return sampled.join(zone_counts, "zone_id").selectExpr(
        "zone_id", "seq", "lon", "lat", "n", f"n / least(n, {sample_size}) AS weight"
    )
