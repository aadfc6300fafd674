"""Impute a missing category or shift from an incident's other columns.

The model is weighted naive Bayes. Each feature value adjusts the log-odds of the classes by how its class distribution
differs from the priors. The distributions are smoothed, so a rare value has little effect and an unseen value has
none. All features share one long-format table, so fitting is a single aggregation and prediction a single join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.dates import date_literal
from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.operators.periods import get_date_span
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import repartition_if_small
from hexbeat.vocabulary import SHIFTS, Vocabulary


class Feature(NamedTuple):
    """A categorical feature, defined by the comma-separated expressions in ``sql``.

    ``smoothing`` is the pseudo-count given to the class priors for each value. Correlated features, such as nested
    grid cells, have a ``weight`` below 1 so that their evidence is not double-counted.
    """

    sql: str
    smoothing: int
    weight: float = 1.0


CATEGORY_FEATURES = (
    Feature("precinct", smoothing=100, weight=0.1),
    Feature("floor(lon * 256), floor(lat * 256)", smoothing=15, weight=0.4),
    Feature("floor(lon * 512), floor(lat * 512)", smoothing=10, weight=0.65),
    Feature("shift, weekday(event_date)", smoothing=20),
    Feature("month(event_date)", smoothing=300),
)
SHIFT_FEATURES = (
    Feature("category", smoothing=20),
    Feature("weekday(event_date)", smoothing=50),
    Feature("precinct", smoothing=500, weight=0.2),
)


def impute_categories(
    incidents: DataFrame,
    vocabulary: Vocabulary,
    held_out_days: int = 180,
    bounds: Bounds = SERVICE_AREA,
) -> DataFrame:
    """Return the probabilities ``p_1``, ``p_2``, ... of the vocabulary's categories, and the most likely as ``predicted``.

    Scores the dated, located incidents whose category is not in the vocabulary, plus those in the last
    ``held_out_days``, which are flagged ``held_out`` and can be used to evaluate the model against ``actual``.
    """
    terms = vocabulary.terms()
    class_cols = [f"p_{position}" for position in range(1, len(terms) + 1)]
    examples = _prepare_examples(incidents, "category", terms, held_out_days).filter(
        bounds.holds()
    )
    argmax = (
        F.array_position(F.array(*class_cols), F.array_max(F.array(*class_cols))).cast(
            "int"
        )
        - 1
    )
    actual = F.get(F.lit(terms), "class_no")
    predicted = F.get(F.lit(terms), argmax)
    scored = _predict_probabilities(examples, class_cols, CATEGORY_FEATURES)
    return scored.select(
        "seq",
        "held_out",
        actual.alias("actual"),
        predicted.alias("predicted"),
        *class_cols,
    )


def impute_shifts(incidents: DataFrame, held_out_days: int = 180) -> DataFrame:
    """Return each shift's probability for dated incidents that have no known shift or are in the last ``held_out_days``."""
    terms = list(SHIFTS)
    class_cols = [f"p_{shift}" for shift in terms]
    scored = _predict_probabilities(
        _prepare_examples(incidents, "shift", terms, held_out_days),
        class_cols,
        SHIFT_FEATURES,
    )
    return scored.select(
        "seq", "held_out", F.get(F.lit(terms), "class_no").alias("actual"), *class_cols
    )


def _prepare_examples(
    incidents: DataFrame, target_col: str, terms: list[str], held_out_days: int
) -> DataFrame:
    """Return the dated incidents with a ``held_out`` flag and ``class_no``, the label's 0-based index in ``terms`` or null."""
    held_out = (
        F.datediff(date_literal(get_date_span(incidents).last), "event_date")
        < held_out_days
    )
    class_no = F.coalesce(
        *[F.when(F.col(target_col) == term, index) for index, term in enumerate(terms)]
    )
    return incidents.filter("event_date IS NOT NULL").withColumns(
        {"held_out": held_out, "class_no": class_no}
    )


def _predict_probabilities(
    examples: DataFrame, class_cols: list[str], features: Sequence[Feature]
) -> DataFrame:
    """Fit on the training examples and return the held-out and unlabelled ones with class probabilities in ``class_cols``."""
    priors, evidence = _fit_naive_bayes(
        examples.filter("NOT held_out AND class_no IS NOT NULL"), class_cols, features
    )
    key_cols = ["seq", "held_out", "class_no"]
    to_score = repartition_if_small(
        examples.filter("held_out OR class_no IS NULL"), "seq"
    ).select(*key_cols, _explode_features(features))
    return (
        lookup_join(to_score, evidence, ["value"], "left")
        .groupBy(*key_cols)
        .agg(
            *[
                F.expr(f"{prior}D * exp(zeroifnull(sum({name}))) AS {name}")
                for name, prior in priors.items()
            ]
        )
        .selectExpr(
            *key_cols,
            *[f"{name} / ({' + '.join(class_cols)}) AS {name}" for name in class_cols],
        )
    )


def _fit_naive_bayes(
    training: DataFrame, class_cols: list[str], features: Sequence[Feature]
) -> tuple[dict[str, float], DataFrame]:
    """Return the class priors and, for each feature ``value``, its weighted log-likelihood ratio for each class."""
    counts = materialize(
        training.select("class_no", _explode_features(features))
        .groupBy("feature", "value")
        .agg(
            *[
                F.expr(f"count_if(class_no = {index}) AS {name}")
                for index, name in enumerate(class_cols)
            ]
        )
    )
    totals = [
        total or 0
        for total in counts.filter("feature = 0").groupBy().sum(*class_cols).first()
    ]
    priors = {
        name: (total + 1) / (sum(totals) + len(totals))
        for name, total in zip(class_cols, totals)
    }

    smoothing = F.get(F.lit([feature.smoothing for feature in features]), "feature")
    weight = F.get(F.lit([feature.weight for feature in features]), "feature")
    smoothed_total = F.expr(" + ".join(class_cols)) + smoothing
    log_ratios = [
        (weight * F.log((F.col(name) / prior + smoothing) / smoothed_total)).alias(name)
        for name, prior in priors.items()
    ]
    return priors, counts.select("value", *log_ratios)


def _explode_features(features: Sequence[Feature]) -> Column:
    """Return a generator expression that emits one row per ``feature``, with its hashed ``value``."""
    hash_exprs = ", ".join(
        f"xxhash64({index}, {feature.sql})" for index, feature in enumerate(features)
    )
    return F.expr(f"posexplode(array({hash_exprs})) AS (feature, value)")
