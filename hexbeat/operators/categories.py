"""Category counts, ordering and validation against the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero
from hexbeat.functions.text import field_name
from hexbeat.operators.counting import filter_categorised, incident_count
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_row_number
from hexbeat.vocabulary import Vocabulary


def category_totals(incidents: DataFrame) -> DataFrame:
    """Return the ``total`` for each ``category``, including incidents without a date or location."""
    return (
        filter_categorised(incidents)
        .groupBy("category")
        .agg(incident_count(incidents).alias("total"))
    )


def list_categories(incidents: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return each distinct ``category`` with ``list_pos``, its 1-based position in order of first appearance."""
    first_seen = (
        filter_categorised(incidents)
        .groupBy("category")
        .agg(F.min(order_by).alias("first_seen"))
    )
    return with_row_number(first_seen, ["first_seen", "category"], "list_pos").select(
        "category", F.col("list_pos").cast("int")
    )


def detect_category_drift(incidents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compare the categories in the data with the vocabulary.

    ``status`` is ``known`` for a category in both, ``unknown`` for a new or misspelt one, and ``absent`` for a
    vocabulary category without incidents. ``too_many`` is true if the data has more categories than the vocabulary.
    """
    observed = filter_categorised(incidents).groupBy("category")
    observed = observed.agg(
        incident_count(incidents).alias("n"),
        F.min("seq").alias("first_seen"),
        F.min("event_date").alias("first_date"),
    )
    observed = with_row_number(observed, ["first_seen", "category"], "list_pos")
    status = (
        F.when(F.col("n").isNull(), "absent")
        .when(F.col("display_pos").isNull(), "unknown")
        .otherwise("known")
    )
    return observed.join(
        vocabulary.listing(incidents.sparkSession), "category", "full"
    ).select(
        "category",
        status.alias("status"),
        count_or_zero("n").alias("n"),
        F.col("list_pos").cast("int"),
        "first_date",
        F.lit(observed.count() > len(vocabulary.terms())).alias("too_many"),
    )


def apply_display_order(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Filter to vocabulary categories and add ``display_pos``. A category missing from ``df`` gets a row of nulls."""
    filtered = df.filter(F.col("category").isin(vocabulary.terms()))
    return vocabulary.listing(df.sparkSession).join(filtered, "category", "left")


def normalize_category_names(incidents: DataFrame) -> DataFrame:
    """Return each category's ``field_name`` for export. ``n_labels`` greater than 1 indicates a name collision."""
    field_names = materialize(
        category_totals(incidents).withColumn(
            "field_name", field_name(F.col("category"))
        )
    )
    label_counts = field_names.groupBy("field_name").agg(F.count("*").alias("n_labels"))
    return field_names.join(label_counts, "field_name").select(
        "category", "field_name", F.col("total").alias("n"), "n_labels"
    )
