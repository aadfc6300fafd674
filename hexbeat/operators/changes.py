"""Year-over-year change: compare the most recent months with the same months a year earlier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.numbers import percent_change
from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.operators.counting import filter_categorised, incident_count
from hexbeat.operators.periods import get_date_span
from hexbeat.operators.zone_series import count_by_zone_month


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. The range is empty if they are unset."""

    start: date | None = None
    end: date | None = None

    @property
    def n_days(self) -> int:
        return (self.end - self.start).days + 1 if self.end else 0

    def holds(self) -> Column:
        return F.col("event_date").between(
            dates.date_literal(self.start), dates.date_literal(self.end)
        )


@dataclass(frozen=True)
class PeriodComparison:
    """The current and prior periods of a year-over-year comparison."""

    current: Period
    prior: Period

    @classmethod
    def ending(cls, end_date: date | None, months: int = 3) -> PeriodComparison:
        """Build a comparison of the ``months`` calendar months ending on ``end_date`` with those a year earlier.

        A partial month counts as one month, unless ``end_date`` is the 1st, in which case that day is appended to the
        preceding months. The prior period always includes the 1st of the month after its last month.
        """
        if months < 1:
            raise ValueError("A comparison covers at least one month")
        if end_date is None:
            return cls(Period(), Period())
        start_month = dates.month_index_of(end_date - timedelta(days=1)) - months + 1
        prior = Period(
            dates.month_start_date(start_month - 12),
            dates.month_start_date(start_month - 12 + months),
        )
        return cls(Period(dates.month_start_date(start_month), end_date), prior)

    @classmethod
    def latest(
        cls, incidents: DataFrame, months: int = 3, bounds: Bounds | None = SERVICE_AREA
    ) -> PeriodComparison:
        """Build the comparison ending on the latest date of any incident with valid coordinates.

        If ``bounds`` is None, no rows are filtered and coordinates are not required, so the input may be daily counts.
        """
        located_incidents = (
            incidents if bounds is None else incidents.filter(bounds.holds())
        )
        return cls.ending(get_date_span(located_incidents).last, months)


@dataclass(frozen=True)
class ChangeRule:
    """Thresholds for flagging a change. This is a heuristic, not a statistical test.

    The percentage is computed as a double, so an increase from 10 to 12 evaluates to slightly less than 20.
    """

    min_percent: float = 20.0
    min_base: int = 10

    def flags(self, base: Column, other: Column) -> Column:
        return (
            (base >= self.min_base)
            & (other > 0)
            & (F.abs(percent_change(base, other)) >= self.min_percent)
        )


def filter_current_period(
    incidents: DataFrame, comparison: PeriodComparison
) -> DataFrame:
    """Return the incidents in the current period."""
    return incidents.filter(comparison.current.holds())


def filter_prior_period(
    incidents: DataFrame, comparison: PeriodComparison
) -> DataFrame:
    """Return the incidents in the prior-year period."""
    return incidents.filter(comparison.prior.holds())


def tag_comparison_windows(
    incidents: DataFrame, comparison: PeriodComparison
) -> DataFrame:
    """Return the incidents in both periods, tagged with ``period`` and ``window_start``, in a single scan."""
    tags = [
        F.struct(
            F.lit(name).alias("period"),
            dates.date_literal(period.start).alias("window_start"),
            period.holds().alias("holds"),
        )
        for name, period in (
            ("current", comparison.current),
            ("prior", comparison.prior),
        )
    ]
    return (
        _filter_to_either_period(incidents, comparison)
        .select("*", F.inline(F.array(*tags)))
        .filter("holds")
        .drop("holds")
    )


def count_by_window(
    zoned_incidents: DataFrame, comparison: PeriodComparison
) -> DataFrame:
    """Compute ``n_current`` and ``n_prior`` for each zone and category with incidents in either period."""
    period_incidents = filter_categorised(
        _filter_to_either_period(zoned_incidents, comparison)
    )
    return period_incidents.groupBy("zone_id", "category").agg(
        incident_count(period_incidents, comparison.current.holds()).alias("n_current"),
        incident_count(period_incidents, comparison.prior.holds()).alias("n_prior"),
    )


def _filter_to_either_period(
    incidents: DataFrame, comparison: PeriodComparison
) -> DataFrame:
    return incidents.filter(comparison.current.holds() | comparison.prior.holds())


def compare_period_counts(
    counts: DataFrame, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Keep the counts that are positive in both periods and add the percent change and flag in each direction."""
    current = F.col("n_current")
    prior = F.col("n_prior")
    return counts.filter((current > 0) & (prior > 0)).withColumns(
        {
            "pct_change": percent_change(prior, current),
            "flagged": rule.flags(prior, current),
            "pct_reverse": percent_change(current, prior),
            "flagged_reverse": rule.flags(current, prior),
        }
    )


def filter_significant_changes(
    counts: DataFrame, rule: ChangeRule = ChangeRule(), base: str = "prior"
) -> DataFrame:
    """Keep the counts flagged by ``rule`` and add ``pct_change``. With ``base="prior"``, increases are positive."""
    if base not in ("prior", "current"):
        raise ValueError(f"base must be 'prior' or 'current', not {base!r}")
    n_base = F.col(f"n_{base}")
    n_other = F.col("n_current" if base == "prior" else "n_prior")
    return counts.filter(rule.flags(n_base, n_other)).withColumn(
        "pct_change", percent_change(n_base, n_other)
    )


def pivot_changes(changes: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Pivot percent changes to one row per flagged zone and one column per given category, null where unflagged."""
    return (
        changes.groupBy("zone_id").pivot("category", list(categories)).max("pct_change")
    )


def find_appeared_and_vanished(
    counts: DataFrame, rule: ChangeRule = ChangeRule()
) -> DataFrame:
    """Find categories that are frequent in one period and absent in the other, which percent change does not cover."""
    one_period_only = (F.least("n_current", "n_prior") == 0) & (
        F.greatest("n_current", "n_prior") >= rule.min_base
    )
    return counts.filter(one_period_only).withColumn(
        "kind", F.when(F.col("n_prior") == 0, "appeared").otherwise("vanished")
    )


def rolling_changes(
    zoned_incidents: DataFrame,
    months: range,
    window_months: int = 3,
    rule: ChangeRule = ChangeRule(),
) -> DataFrame:
    """Compute the flagged changes as of the end of each month that has a complete prior window.

    Each monthly count is exploded to the months whose windows include it, so empty months need no zero-filling.
    Zone-category pairs with too few incidents to ever be flagged are filtered out first.
    """
    monthly_counts = count_by_zone_month(
        filter_categorised(zoned_incidents), months, "category"
    )
    total_count = F.sum("n").over(Window.partitionBy("zone_id", "category"))
    lags = sorted({*range(window_months), *range(12, 12 + window_months)})
    counts = (
        monthly_counts.withColumn("all_time", total_count)
        .filter(F.col("all_time") >= rule.min_base)
        .withColumn("lag", F.explode(F.lit(lags)))
        .withColumn("month", F.col("month") + F.col("lag"))
        .filter(dates.is_in_periods(F.col("month"), months[lags[-1] :]))
        .groupBy("zone_id", "category", "month")
        .agg(
            F.sum(F.when(F.col("lag") < window_months, F.col("n")).otherwise(0)).alias(
                "n_current"
            ),
            F.sum(F.when(F.col("lag") >= 12, F.col("n")).otherwise(0)).alias("n_prior"),
        )
    )
    return filter_significant_changes(counts, rule).select(
        dates.month_end(F.col("month")).alias("month_end"),
        "zone_id",
        "category",
        "n_current",
        "n_prior",
        "pct_change",
    )
