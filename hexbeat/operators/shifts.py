"""Incident counts and shares by day, evening and night shift. Any other shift value is excluded from all totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import round_half_even
from hexbeat.operators.counting import filter_categorised, incident_count
from hexbeat.vocabulary import SHIFTS


def count_by_shift(
    incidents: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Count incidents by ``keys``, with one column per shift and a ``total``. Groups with none are omitted."""
    valid_incidents = filter_categorised(incidents).filter(F.col("shift").isin(*SHIFTS))
    counts = [
        incident_count(valid_incidents, F.col("shift") == shift).alias(shift)
        for shift in SHIFTS
    ]
    return valid_incidents.groupBy(*keys).agg(
        *counts, incident_count(valid_incidents).alias("total")
    )


def build_shift_crosstab(incidents: DataFrame) -> DataFrame:
    """Cross-tabulate incidents by category and shift, with nulls in place of zero counts."""
    return count_by_shift(incidents).withColumns(
        {shift: F.nullifzero(shift) for shift in SHIFTS}
    )


def compute_shift_shares(incidents: DataFrame) -> DataFrame:
    """Compute the percentage of each category's incidents in each shift, with one column per shift."""
    shares = [
        shift_percentage(F.col(shift), F.col("total")).alias(shift) for shift in SHIFTS
    ]
    return count_by_shift(incidents).select("category", *shares)


def shift_percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if zero. The ratio is first rounded to three decimals."""
    return round_half_even(F.try_divide(F.when(count != 0, count), total), 3) * 100


def compute_zone_shift_shares(zoned_incidents: DataFrame) -> DataFrame:
    """Compute unrounded shift percentages and ``main_shift`` per zone and category. Ties go to the earlier shift."""
    max_count = F.greatest(*SHIFTS)
    return count_by_shift(zoned_incidents, ["zone_id", "category"]).select(
        "zone_id",
        "category",
        F.col("total").alias("n"),
        *[
            (100.0 * F.col(shift) / F.col("total")).alias(f"pct_{shift}")
            for shift in SHIFTS
        ],
        F.coalesce(
            *[F.when(F.col(shift) == max_count, shift) for shift in SHIFTS]
        ).alias("main_shift"),
    )
