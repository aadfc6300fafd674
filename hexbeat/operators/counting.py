"""Count incidents in row-level or pre-aggregated tables.

An optional ``weight`` column gives the number of incidents each row represents. Operators that count with
``incident_count`` accept both forms, so a job can scan the incidents once and reuse the result across several
operators, and a correction can retract an incident with a weight of -1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero
from hexbeat.plans.lineage import materialize

WEIGHT_COL = "weight"


def row_weight(incidents: DataFrame) -> Column:
    """Return the number of incidents each row represents: its weight, or 1 if the table is unweighted."""
    return F.col(WEIGHT_COL) if WEIGHT_COL in incidents.columns else F.lit(1)


def incident_count(incidents: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts incidents, optionally only those matching ``condition``."""
    if WEIGHT_COL not in incidents.columns:
        return F.count("*") if condition is None else F.count_if(condition)
    return count_or_zero(
        F.sum(WEIGHT_COL if condition is None else F.when(condition, F.col(WEIGHT_COL)))
    )


def pre_aggregate(
    incidents: DataFrame, *keys: str, keep_first: str | None = None
) -> DataFrame:
    """Materialize one weighted row per combination of ``keys``, with the minimum of the ``keep_first`` column if given.

    The input is scanned once. A table already aggregated by the same keys is not aggregated again.
    """
    if set(incidents.columns) == {*keys, WEIGHT_COL}:
        return materialize(incidents)
    agg_exprs = [incident_count(incidents).alias(WEIGHT_COL)]
    if keep_first:
        agg_exprs.append(F.min(keep_first).alias(keep_first))
    return materialize(incidents.groupBy(*keys).agg(*agg_exprs))


def filter_categorised(incidents: DataFrame) -> DataFrame:
    """Drop rows with a null category, so that null is never counted as a category of its own."""
    return incidents.filter("category IS NOT NULL")
