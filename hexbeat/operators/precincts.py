"""Precinct-level rollups and the zone-to-precinct crosswalk."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero, is_finite
from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.operators.counting import incident_count
from hexbeat.spatial.overlay import compute_overlap_areas
from hexbeat.spatial.shapes import compute_area_and_centroid

ROLLUP_DIMENSIONS = ("precinct", "event_year", "category")


def precinct_rollup(incidents: DataFrame, bounds: Bounds = SERVICE_AREA) -> DataFrame:
    """Count incidents, located incidents and distinct days by precinct, year and category, with all subtotals.

    ``level`` is the grouping ID: the sum of 4 if precincts are rolled up, 2 if years are and 1 if categories are.
    Distinct days are tracked in bitmaps of 64 days each. Bitmaps are mergeable, like counts, so subtotals are computed
    from the finest-grained aggregates instead of the raw rows.
    """
    year = F.expr("year(event_date) AS event_year")
    bucket = F.expr("shiftright(unix_date(event_date), 6) AS block")
    base_aggregates = incidents.groupBy("precinct", year, "category", bucket).agg(
        incident_count(incidents).alias("n"),
        incident_count(incidents, bounds.holds()).alias("n_located"),
        F.expr("bit_or(shiftleft(1L, unix_date(event_date) & 63)) AS days"),
    )
    grouping_sets = [
        [*dims, "block"]
        for size in range(4)
        for dims in combinations(ROLLUP_DIMENSIONS, size)
    ]
    counts = [F.sum("n").alias("n"), F.sum("n_located").alias("n_located")]
    return (
        base_aggregates.groupingSets(grouping_sets, "block", *ROLLUP_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *counts,
            F.bit_or("days").alias("days"),
        )
        .groupBy("level", *ROLLUP_DIMENSIONS)
        .agg(*counts, count_or_zero(F.sum(F.bit_count("days"))).alias("n_days"))
    )


def build_zone_precinct_crosswalk(zones: DataFrame, precincts: DataFrame) -> DataFrame:
    """Compute the share of each zone's area in each precinct, and apportion the zone's population by that share."""
    layers = zones.selectExpr("zone_id AS id", "polygons"), precincts.selectExpr(
        "precinct AS id", "polygons"
    )
    overlaps = compute_overlap_areas(*layers).toDF(
        "zone_id", "precinct", "overlap_area"
    )
    share = F.col("overlap_area") / F.col("area")
    return (
        overlaps.join(compute_area_and_centroid(zones, "zone_id"), "zone_id")
        .join(zones.select("zone_id", "population"), "zone_id")
        .select(
            *overlaps.columns,
            share.alias("zone_share"),
            F.when(is_finite(F.col("population")), F.col("population") * share).alias(
                "population"
            ),
        )
    )
