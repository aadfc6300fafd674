"""Trend estimation and forecasting for monthly incident counts per zone.

A Poisson model with a log-linear trend has two sums as its sufficient statistics. All zones can therefore be fitted
in a single aggregation, and months without incidents need no rows.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.numbers import count_or_zero
from hexbeat.operators.zone_series import count_by_zone_month
from hexbeat.plans.lineage import materialize

# Bound on the absolute slope for the bisection search. No count that fits in a bigint implies a steeper slope.
MAX_SLOPE = 64
BISECTION_ITERATIONS = 50


def fit_zone_trends(
    zoned_incidents: DataFrame, months: range, min_active_months: int = 6
) -> DataFrame:
    """Fit the ``intercept`` and ``slope`` of each zone's log monthly mean by maximum likelihood.

    Months are indexed from 0. At the optimum, the model's mean month equals the observed mean month, which increases
    monotonically with the slope. Increasing trends are solved as decreasing trends on a reversed time axis, which
    preserves precision for steep slopes.
    """
    bisection_sql = (
        f"aggregate(sequence(1, {BISECTION_ITERATIONS}), 0D, (b, step) ->"
        f" b + signum(mean_month - {_mean_month_sql('b', len(months))}) * {MAX_SLOPE} / pow(2, step))"
    )
    return (
        count_by_zone_month(zoned_incidents, months)
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("n_active"),
            F.sum("n").alias("n"),
            F.expr(f"sum(n * (month - {months.start})) AS from_first"),
            F.expr(f"sum(n * ({months.stop - 1} - month)) AS from_last"),
        )
        .filter(F.col("n_active") >= min_active_months)
        .selectExpr("*", "least(from_first, from_last) / n AS mean_month")
        .selectExpr(
            "zone_id", "n", f"signum(from_last - from_first) * {bisection_sql} AS slope"
        )
        .selectExpr(
            "zone_id",
            "n",
            f"ln(n) - {_log_sum_exp_sql('slope', len(months))} AS intercept",
            "slope",
        )
    )


def forecast_zone_counts(
    zoned_incidents: DataFrame,
    zones: DataFrame,
    months: range,
    n_holdout: int = 3,
    damping: float = 0.75,
) -> DataFrame:
    """Forecast each zone's last ``n_holdout`` months from earlier data, with the ``actual`` count and a ``baseline``.

    The forecast is the product of the zone's level, its trend and a seasonal factor pooled over all zones. Each slope
    is shrunk toward zero according to its sampling variance (empirical Bayes), then damped because trends rarely
    persist. The result is empty with less than a full year of training data. To forecast future months, extend
    ``months`` to include them.
    """
    train_months = months[:-n_holdout]
    forecast_months = months[-n_holdout:]
    if len(train_months) < 12:
        train_months = range(12)
        forecast_months = range(0)
    monthly_counts = materialize(count_by_zone_month(zoned_incidents, months))
    train_counts = monthly_counts.filter(
        dates.is_in_periods(F.col("month"), train_months)
    )

    midpoint = (train_months[0] + train_months[-1]) / 2
    month_variance = (len(train_months) ** 2 - 1) / 12
    zone_stats = train_counts.groupBy("zone_id").agg(
        F.sum("n").alias("total"),
        F.sum(F.col("n") * (F.col("month") - midpoint)).alias("score"),
        (F.sum("n") * month_variance).alias("information"),
    )
    excess_variance = zone_stats.selectExpr(
        "sum(score * score / information - 1) / sum(information)"
    ).first()[0]
    slope_variance = max(excess_variance or 0.0, 0.0)
    seasonal_factors = _compute_seasonal_factors(
        dict(train_counts.groupBy("month").sum("n").collect()), train_months
    )

    trend_sql = f"exp(slope * (month - {train_months.start}) - {_log_sum_exp_sql('slope', len(train_months))})"
    return (
        zones.select("zone_id")
        .join(zone_stats, "zone_id", "left")
        .fillna(0)
        .withColumn(
            "slope",
            damping
            * slope_variance
            * F.col("score")
            / (slope_variance * F.col("information") + 1),
        )
        .withColumn("month", dates.explode_periods(forecast_months))
        .join(
            monthly_counts.filter(dates.is_in_periods(F.col("month"), forecast_months)),
            ["zone_id", "month"],
            "left",
        )
        .select(
            "zone_id",
            dates.month_end(F.col("month")).alias("month_end"),
            count_or_zero("n").alias("actual"),
            ((F.col("total") + 0.5) / len(train_months)).alias("baseline"),
            (
                (F.col("total") + 0.5)
                * F.expr(trend_sql)
                * F.lit(seasonal_factors)[F.col("month") % 12]
            ).alias("predicted"),
        )
    )


def _compute_seasonal_factors(totals: dict[int, int], months: range) -> list[float]:
    """Return each calendar month's ratio to the monthly average, smoothed toward 1 with one pseudo-observation."""
    average = fmean(totals.get(month, 0) for month in months) or 1.0
    return [
        fmean(
            [
                1.0,
                *(
                    totals.get(month, 0) / average
                    for month in months
                    if month % 12 == month_of_year
                ),
            ]
        )
        for month_of_year in range(12)
    ]


def _mean_month_sql(slope: str, n_months: int) -> str:
    """Build SQL for the mean of 0 ... n_months - 1 weighted by exp(slope * month).

    Slopes near 0 use a linear approximation, because the closed form suffers from catastrophic cancellation.
    """
    linear_approx = f"{(n_months - 1) / 2}D + {slope} * {(n_months**2 - 1) / 12}D"
    closed_form = f"1 / expm1(-{slope}) - {n_months} / expm1(-{slope} * {n_months})"
    return f"IF(abs({slope}) * {n_months} < 1e-3, {linear_approx}, {closed_form})"


def _log_sum_exp_sql(slope: str, n_months: int) -> str:
    """Build SQL for the log-sum-exp of slope * month, factoring out the largest term to avoid overflow."""
    log_scaled_sum = f"ln(expm1(-abs({slope}) * {n_months}) / expm1(-abs({slope})))"
    return f"IF({slope} = 0, ln({n_months}), greatest({slope}, 0) * {n_months - 1} + {log_scaled_sum})"
