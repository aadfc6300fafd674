"""Statistical significance tests for year-over-year changes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.operators.changes import PeriodComparison
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_running_aggregate
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_change_significance(
    counts: DataFrame, comparison: PeriodComparison, min_total: int = 10
) -> DataFrame:
    """Return the window counts that total at least ``min_total``, with ``p_value`` and ``q_value`` added.

    Under the null hypothesis, incidents are split between the two periods in proportion to their length in days.
    ``p_value`` comes from an exact two-sided binomial test, and ``q_value`` is its Benjamini-Hochberg adjustment over
    all tested rows. Both are computed once per distinct pair of counts.
    """
    null_probability = comparison.current.n_days / max(
        comparison.current.n_days + comparison.prior.n_days, 1
    )

    @F.pandas_udf("double")
    def p_value_udf(current: pd.Series, prior: pd.Series) -> pd.Series:
        return pd.Series(
            [
                binomial_p_value(successes, successes + failures, null_probability)
                for successes, failures in zip(current, prior)
            ]
        )

    count_cols = ["n_current", "n_prior"]
    eligible = materialize(
        counts.where(F.col("n_current") + F.col("n_prior") >= min_total)
    )
    p_values = materialize(
        eligible.groupBy(*count_cols)
        .count()
        .withColumn("p_value", p_value_udf(*count_cols))
    )
    sort_cols = ["p_value", *count_cols]
    ranked = with_running_aggregate(p_values, sort_cols, "sum", "count", "n_lower")
    scaled = ranked.withColumn(
        "scaled",
        F.col("p_value") * eligible.count() / (F.col("n_lower") + F.col("count")),
    )
    adjusted = with_running_aggregate(
        scaled, [F.desc(name) for name in sort_cols], "min", "scaled", "least_above"
    )
    results = lookup_join(eligible, adjusted, count_cols)
    return results.selectExpr(
        *counts.columns, "p_value", "least(scaled, least_above, 1) AS q_value"
    )


def binomial_p_value(successes: int, trials: int, probability: float) -> float:
    """Return the two-sided binomial p-value: twice the smaller tail probability at ``successes``, capped at 1.

    Probabilities are computed outward from the mode as cumulative products of ratios, which avoids the precision loss
    of subtracting log-factorials. Terms outside the summed range would underflow a double.
    """
    mode = min(int((trials + 1) * probability), trials)
    half_width = 20 * math.isqrt(trials) + 400
    odds = probability / (1 - probability)
    lower = np.arange(mode, max(mode - half_width, 0), -1)
    upper = np.arange(mode, min(mode + half_width, trials))
    outcomes = np.concatenate([lower - 1, [mode], upper + 1])
    weights = np.concatenate(
        [
            np.cumprod(lower / (trials - lower + 1) / odds),
            [1],
            np.cumprod((trials - upper) / (upper + 1) * odds),
        ]
    )
    return min(
        1.0,
        2
        * min(
            weights[outcomes <= successes].sum(), weights[outcomes >= successes].sum()
        )
        / weights.sum(),
    )
