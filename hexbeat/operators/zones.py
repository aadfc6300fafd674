"""Count incidents per map zone.

All counts derive from the output of ``assign_zones``. They stay sparse and in long format, with one row per observed
zone and category, and are only pivoted, zero-filled and joined to their geometry for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero, is_finite, round_half_even
from hexbeat.functions.positions import SERVICE_AREA, Bounds, point
from hexbeat.operators.counting import filter_categorised, incident_count
from hexbeat.spatial.index import ShapeIndex
from hexbeat.spatial.shapes import compute_area_and_centroid
from hexbeat.vocabulary import Vocabulary

KM_PER_DEGREE = 111.195


def add_point_geometry(incidents_df: DataFrame) -> DataFrame:
    """Add each incident's coordinates as a ``geometry`` struct column."""
    return incidents_df.withColumn("geometry", point())


def filter_valid_coordinates(
    incidents_df: DataFrame, bounds: Bounds = SERVICE_AREA
) -> DataFrame:
    """Return the incidents whose coordinates fall within ``bounds``."""
    return incidents_df.filter(bounds.holds())


def assign_zones(
    incidents_df: DataFrame,
    zones: DataFrame | ShapeIndex,
    bounds: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Add ``zone_id`` with a point-in-polygon join, returning one row per incident and zone that strictly contains it.

    An incident on a boundary or outside all zones is dropped, and one in two overlapping zones yields two rows. Pass a
    ``ShapeIndex`` to reuse the same zones across several batches of incidents.
    """
    index = zones if isinstance(zones, ShapeIndex) else ShapeIndex(zones)
    return index.matches(filter_valid_coordinates(incidents_df, bounds))


def count_by_zone_category(zoned_incidents_df: DataFrame) -> DataFrame:
    """Count incidents as ``n`` for each observed pair of ``zone_id`` and ``category``."""
    return (
        filter_categorised(zoned_incidents_df)
        .groupBy("zone_id", "category")
        .agg(incident_count(zoned_incidents_df).alias("n"))
    )


def compute_zone_totals(
    zoned_incidents_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Return every zone, without geometry, with its total count ``n``, including uncategorised incidents."""
    counts_df = zoned_incidents_df.groupBy("zone_id").agg(
        incident_count(zoned_incidents_df).alias("n")
    )
    return (
        zones_df.drop("polygons")
        .join(counts_df, "zone_id", "left")
        .withColumn("n", count_or_zero("n"))
    )


def find_empty_zones(counts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return zones with no counts. ``has_shape`` distinguishes zones without incidents from those without geometry."""
    flagged_zones_df = zones_df.withColumn(
        "has_shape", F.col("polygons").isNotNull()
    ).drop("polygons")
    return flagged_zones_df.join(counts_df, "zone_id", "left_anti")


def pivot_zone_counts(counts_df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Pivot counts to one row per zone and one column per given category. Missing pairs are null."""
    return counts_df.groupBy("zone_id").pivot("category", list(categories)).sum("n")


def pivot_listed_counts(counts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``pivot_zone_counts``, with fixed columns: ``n_1``, ``n_2``, ... in display order, then ``n_other``."""
    terms = vocabulary.terms()
    conditions = {
        f"n_{position}": F.col("category") == term
        for position, term in enumerate(terms, 1)
    }
    conditions["n_other"] = ~F.col("category").isin(terms)
    return counts_df.groupBy("zone_id").agg(
        *[
            F.sum(F.when(condition, F.col("n"))).alias(name)
            for name, condition in conditions.items()
        ]
    )


def densify_zone_matrix(matrix_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Zero-fill a count matrix so that every zone has exactly one row and no value is null."""
    return (
        zones_df.select("zone_id")
        .join(matrix_df, "zone_id", "left")
        .transform(_fill_nulls_with_zero, keep=["zone_id"])
    )


def fill_and_cast(matrix_df: DataFrame) -> DataFrame:
    """Fill null counts with 0 and cast ``zone_id`` to string, as mapping software expects."""
    return _fill_nulls_with_zero(matrix_df, keep=["zone_id"]).withColumn(
        "zone_id", F.col("zone_id").cast("string")
    )


def attach_zone_geometry(measures_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add ``polygons`` to a wide table of per-zone measures, and fill null measures with 0."""
    return zones_df.select("zone_id", "polygons").join(
        _fill_nulls_with_zero(measures_df, keep=["zone_id"]), "zone_id"
    )


def _fill_nulls_with_zero(wide: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Fill nulls with 0 in all columns except ``keep``.

    Columns are renamed temporarily because ``fillna`` cannot resolve category names with dots or backticks.
    """
    renamed_df = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])
    measure_cols = [f"c{i}" for i, name in enumerate(wide.columns) if name not in keep]
    return renamed_df.fillna(0, subset=measure_cols).toDF(*wide.columns)


def compute_zone_means(
    counts_df: DataFrame, zones_df: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Compute ``mean_per_hex`` by ``keys``: the mean count over all zones, including empty ones, to one decimal."""
    n_zones = zones_df.agg(F.count("*")).scalar()
    totals_df = counts_df.groupBy(*keys).agg(F.sum("n").alias("total"))
    return totals_df.select(
        *keys, round_half_even(F.col("total") / n_zones, 1).alias("mean_per_hex")
    )


def compute_legend_range(counts_df: DataFrame) -> DataFrame:
    """Return one row with the max and min positive count over all zones and categories, or 0 and null if none."""
    return counts_df.filter("n > 0").agg(
        count_or_zero(F.max("n")).alias("legend_max"), F.min("n").alias("legend_min")
    )


def summarize_layers(counts_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the mean count and legend range per zone layer and category."""
    layer_sizes_df = zones_df.groupBy("layer").agg(F.count("*").alias("n_zones"))
    summary_df = (
        counts_df.join(zones_df.select("zone_id", "layer"), "zone_id")
        .groupBy("layer", "category")
        .agg(
            F.count("*").alias("n_hit"),
            F.sum("n").alias("total"),
            F.max("n").alias("legend_max"),
            F.min("n").alias("legend_min"),
        )
    )
    mean_per_hex = round_half_even(F.col("total") / F.col("n_zones"), 1).alias(
        "mean_per_hex"
    )
    return summary_df.join(layer_sizes_df, "layer").select(
        "layer",
        "category",
        "n_zones",
        "n_hit",
        "total",
        mean_per_hex,
        "legend_max",
        "legend_min",
    )


def filter_populated_zones(zones_df: DataFrame) -> DataFrame:
    """Return zones with a positive, finite population, for which per-capita rates are defined."""
    return zones_df.filter(_has_residents())


def compute_zone_rates(totals_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Normalize zone totals per 1,000 residents and per square kilometre, so zones of any size are comparable."""
    area_km2 = F.col("area") * KM_PER_DEGREE**2 * F.cos(F.radians("centre_lat"))
    return totals_df.join(
        compute_area_and_centroid(zones_df, "zone_id"), "zone_id", "left"
    ).select(
        "zone_id",
        "n",
        F.when(_has_residents(), 1000.0 * F.col("n") / F.col("population")).alias(
            "per_1000"
        ),
        "centre_lon",
        "centre_lat",
        area_km2.alias("area_km2"),
        F.try_divide("n", area_km2).alias("per_km2"),
    )


def _has_residents() -> Column:
    return (F.col("population") > 0) & is_finite(F.col("population"))
