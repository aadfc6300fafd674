"""Numeric helpers for counts and ratios."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, so 203 / 400 gives 0.508, not 0.507.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def percent_change(baseline: Column, value: Column) -> Column:
    """Return the unrounded percent change from ``baseline`` to ``value``, or null if ``baseline`` is zero."""
    return (F.try_divide(value, baseline) - 1) * 100


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above every number, so one range check covers both."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def count_or_zero(value: Column | str) -> Column:
    """Cast a count to ``bigint``, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast("long")
