"""Empirical Bayes smoothing of per-capita rates, which stabilises them in sparsely populated zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.operators.zones import filter_populated_zones
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize


def smooth_zone_rates(zone_totals: DataFrame) -> DataFrame:
    """Shrink each populated zone's ``raw_rate`` toward its layer's ``prior_rate`` (Marshall's empirical Bayes estimator).

    ``weight`` is the weight given to the zone's own rate. It increases with the zone's population and with the
    variance of the layer's rates in excess of sampling noise.
    """
    rates = materialize(
        filter_populated_zones(zone_totals).selectExpr(
            "zone_id", "layer", "n", "population", "n / population AS raw_rate"
        )
    )
    priors = (
        rates.groupBy("layer")
        .agg(
            F.expr("sum(n) / sum(population) AS prior_rate"),
            F.expr("sum(n * raw_rate) / sum(population) AS mean_square"),
            F.avg("population").alias("mean_population"),
        )
        .selectExpr(
            "*",
            "greatest(mean_square - prior_rate * prior_rate - prior_rate / mean_population, 0) AS variance",
        )
    )
    weight_expr = (
        "IF(variance = 0, 0, variance / (variance + prior_rate / population)) AS weight"
    )
    return (
        lookup_join(rates, priors, ["layer"])
        .selectExpr("zone_id", "n", "raw_rate", "prior_rate", weight_expr)
        .selectExpr(
            "*", "prior_rate + weight * (raw_rate - prior_rate) AS smoothed_rate"
        )
    )
