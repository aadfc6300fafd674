"""Queries that fit statistical models to zones and incidents and return their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.models import contagion, imputation, rates, scan, trends, typology
from hexbeat.operators.periods import get_date_span
from hexbeat.queries import inputs
from hexbeat.queries.inputs import ZONE_TOTALS_SQL
from hexbeat.sources.tables import read_incidents, read_vocabulary, read_zones


def smoothed_zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical Bayes per-capita rates, shrinking low-population zones toward their layer's rate."""
    return rates.smooth_zone_rates(inputs.load_zone_totals(spark, data_dir))


SMOOTHED_ZONE_RATES_SQL = f"""
    WITH rate AS (
        SELECT *, n / population AS raw_rate, sum(n) OVER town / sum(population) OVER town AS prior_rate
        FROM {ZONE_TOTALS_SQL} WHERE population > 0 AND isfinite(population) WINDOW town AS (PARTITION BY layer)
    ), varied AS (
        SELECT *, sum(population * pow(raw_rate - prior_rate, 2)) OVER town / sum(population) OVER town
            - prior_rate / avg(population) OVER town AS v
        FROM rate WINDOW town AS (PARTITION BY layer)
    )
    SELECT zone_id, n, raw_rate, prior_rate, if(v > 0, v / (v + prior_rate / population), 0) AS weight,
        weight * raw_rate + (1 - weight) * prior_rate AS smoothed_rate
    FROM varied
"""


def zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each zone's long-term trend in monthly incident counts."""
    return trends.fit_zone_trends(
        inputs.load_zoned_incidents(spark, data_dir),
        inputs.load_complete_months(spark, data_dir),
    )


def zone_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's count for a quarter, backtested on the last three complete months."""
    months = inputs.load_complete_months(spark, data_dir)
    return trends.forecast_zone_counts(
        inputs.load_zoned_incidents(spark, data_dir),
        read_zones(spark, data_dir),
        months,
    )


def zone_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their category distribution."""
    return typology.cluster_zone_profiles(
        inputs.counts(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a listed category for incidents whose category is missing or unknown."""
    return imputation.impute_categories(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir)
    )


def shift_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the shift (time of day) for incidents where it is missing or unknown."""
    return imputation.impute_shifts(read_incidents(spark, data_dir))


def contagion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the strength, range and duration of incident contagion, and forecast next week's risk per zone."""
    return contagion.forecast_contagion(
        inputs.load_mappable_incidents(spark, data_dir), read_zones(spark, data_dir)
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically significant space-time clusters for each category."""
    months = get_date_span(read_incidents(spark, data_dir)).months
    return scan.detect_space_time_clusters(
        inputs.load_zoned_incidents(spark, data_dir),
        read_zones(spark, data_dir),
        months,
    )
