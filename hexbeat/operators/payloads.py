"""JSON payloads for the charts and the legend: one row per ``lang``, with the JSON document in ``text``.

Each payload is built from successively coarser aggregations, without joins. Pass grouping columns in ``by``, such as
the publisher, to build separate payloads for each group, each with its own date range.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.geojson import to_json_with_nulls
from hexbeat.functions.numbers import count_or_zero, round_half_even
from hexbeat.operators.counting import incident_count
from hexbeat.operators.labels import translate_labels
from hexbeat.operators.shifts import shift_percentage
from hexbeat.plans.lineage import materialize
from hexbeat.vocabulary import SHIFTS, Vocabulary

logger = logging.getLogger(__name__)

SERIES_SCHEMA = (
    "labels array<string>, "
    "graphs array<struct<title string, data array<bigint>, averageWeek double, averageMonth double>>"
)
SHARES_SCHEMA = (
    "labels array<string>, graphs array<struct<title string, data array<double>>>"
)
SUMMARY_SCHEMA = (
    "crime_categories array<string>, mean_per_hex map<string, double>, max bigint, min bigint, latest_date string, "
    "category_details array<struct<category string, mean_per_hex double>>"
)

_PERIOD_FUNCTIONS = {
    "month": (dates.month_index, dates.month_end),
    "week": (dates.week_index, dates.week_end),
}


def build_series_payload(
    incidents: DataFrame,
    vocabulary: Vocabulary,
    period: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the line chart payload: monthly or weekly counts per listed category, with weekly and monthly averages.

    An incomplete final month is excluded. Weekly series keep partial weeks and count only incidents with a shift.
    """
    if period not in _PERIOD_FUNCTIONS:
        raise ValueError(
            f"period must be one of {tuple(_PERIOD_FUNCTIONS)}, not {period!r}"
        )
    period_index, period_end = _PERIOD_FUNCTIONS[period]
    count_filter = F.col("shift").isNotNull() if period == "week" else None
    date_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    # Unlisted categories get no graph but still extend the date range. Listed ones get a graph even without incidents.
    aggregated = (
        incidents.withColumns(
            {"first": F.col("event_date"), "last": F.col("event_date")}
        )
        .groupBy(
            *by,
            _listed_category_or_null(vocabulary),
            period_index("event_date").alias("period"),
        )
        .agg(
            incident_count(incidents, count_filter).alias("n"),
            incident_count(incidents).alias("total"),
            *date_bounds,
        )
        .groupBy(*by, "category")
        .agg(
            _collect_map("period", F.col("n")).alias("counts"),
            F.sum("total").alias("total"),
            *date_bounds,
        )
        .groupBy(*by)
        .agg(
            _collect_map("category", F.struct("counts", "total")).alias("categories"),
            *date_bounds,
        )
    )
    first_period = period_index("first")
    last_period = (
        period_index("last")
        if period == "week"
        else period_index(F.date_add("last", 1)) - 1
    )
    periods = F.when(
        first_period <= last_period, F.sequence(first_period, last_period)
    ).otherwise(F.array())

    def build_graph(category: Column) -> Column:
        stats = F.col("categories")[category]
        averages = {
            name: round_half_even(
                count_or_zero(stats["total"])
                / (index_fn("last") - index_fn("first") + 1),
                1,
            )
            for name, (index_fn, _) in _PERIOD_FUNCTIONS.items()
        }
        return F.struct(
            vocabulary.label("category", category, F.col("lang")).alias("title"),
            F.transform(
                periods, lambda index: count_or_zero(stats["counts"][index])
            ).alias("data"),
            averages["week"].alias("averageWeek"),
            averages["month"].alias("averageMonth"),
        )

    labels = F.transform(periods, lambda index: dates.iso_date(period_end(index)))
    return _build_chart_payload(
        aggregated,
        vocabulary,
        by,
        labels,
        F.transform(F.lit(vocabulary.terms()), build_graph),
    )


def build_share_payload(
    incidents: DataFrame, vocabulary: Vocabulary, by: Sequence[str] = ()
) -> DataFrame:
    """Build the pie chart payload: shift percentages per listed category, null for shifts with no incidents."""
    counts = [incident_count(incidents, F.col("shift") == shift) for shift in SHIFTS]
    aggregated = (
        incidents.groupBy(*by, _listed_category_or_null(vocabulary))
        .agg(
            F.array(*[shift_percentage(count, sum(counts)) for count in counts]).alias(
                "data"
            )
        )
        .groupBy(*by)
        .agg(_collect_map("category", F.col("data")).alias("categories"))
    )

    def build_graph(category: Column) -> Column:
        title = vocabulary.label("category", category, F.col("lang"))
        return F.struct(
            title.alias("title"),
            F.coalesce(F.col("categories")[category], null_shares).alias("data"),
        )

    null_shares = F.array_repeat(F.lit(None), len(SHIFTS))
    labels = F.transform(
        F.lit(list(SHIFTS)),
        lambda shift: vocabulary.label("shift", shift, F.col("lang")),
    )
    return _build_chart_payload(
        aggregated,
        vocabulary,
        by,
        labels,
        F.transform(F.lit(vocabulary.terms()), build_graph),
    )


def _listed_category_or_null(vocabulary: Vocabulary) -> Column:
    return F.when(F.col("category").isin(vocabulary.terms()), F.col("category")).alias(
        "category"
    )


def _collect_map(key_col: str, value: Column) -> Column:
    """Aggregate key-value pairs into a map, skipping null keys."""
    return F.map_from_entries(
        F.collect_list(F.when(F.col(key_col).isNotNull(), F.struct(key_col, value)))
    )


def _build_chart_payload(
    aggregated: DataFrame,
    vocabulary: Vocabulary,
    by: Sequence[str],
    labels: Column,
    graphs: Column,
) -> DataFrame:
    text = to_json_with_nulls(
        F.struct(labels.alias("labels"), graphs.alias("graphs"))
    ).alias("text")
    return aggregated.withColumn("lang", vocabulary.each_language()).select(
        *by, "lang", text
    )


def build_summary_payload(
    incidents: DataFrame,
    counts: DataFrame,
    zones: DataFrame,
    vocabulary: Vocabulary,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the map summary payload: category list, means per zone, legend range and localized latest date.

    ``mean_per_hex`` is keyed by label, like the map's properties, so categories that share a label are summed.
    ``category_details`` has one entry per category, in the same order as the category list. Logs a warning for each
    group that has more categories than the vocabulary lists.
    """
    stats = materialize(_collect_category_stats(incidents, counts, zones, by))
    n_listed = len(vocabulary.terms())
    drifted_groups = (
        stats.groupBy(*by)
        .agg(F.count("category").alias("n"))
        .filter(F.col("n") > n_listed)
    )
    for *group, n_categories in drifted_groups.toLocalIterator():
        suffix = "".join(f" of {name!r}" for name in group)
        logger.warning(
            "The incidents%s have %d categories, but only %d are listed",
            suffix,
            n_categories,
            n_listed,
        )

    lang_window = Window.partitionBy(*by, "lang")
    label_window = Window.partitionBy(*by, "lang", "category_label")
    means = {
        name: round_half_even(total / F.max("n_zones").over(lang_window), 1)
        for name, total in (
            ("mean_per_hex", F.col("total")),
            ("label_mean", F.sum("total").over(label_window)),
        )
    }
    first_of_label = F.min(F.when(F.col("total").isNotNull(), F.col("category"))).over(
        label_window
    )
    has_category = F.col("category").isNotNull()
    is_first_of_label = F.col("category") == F.col("first_of_label")
    label_means = _collect_ordered_list(
        "category", F.struct("category_label", "label_mean"), is_first_of_label
    )
    payload = F.struct(
        _collect_ordered_list("place", F.col("category_label"), has_category).alias(
            "crime_categories"
        ),
        F.map_from_entries(label_means).alias("mean_per_hex"),
        count_or_zero(F.max("most")).alias("max"),
        F.min("least").alias("min"),
        dates.localized_date(F.max("latest"), F.col("lang")).alias("latest_date"),
        _collect_ordered_list(
            "place", F.struct("category", "mean_per_hex"), has_category
        ).alias("category_details"),
    )
    return (
        translate_labels(stats, vocabulary)
        .repartition(*by, "lang")
        .withColumns(
            means
            | {
                "first_of_label": first_of_label,
                "place": F.struct("first_seen", "category"),
            }
        )
        .groupBy(*by, "lang")
        .agg(to_json_with_nulls(payload).alias("text"))
    )


def _collect_category_stats(
    incidents: DataFrame, counts: DataFrame, zones: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Combine per-category statistics from the three tables. The zone count is stored on the null-category row."""
    sources = [
        incidents.groupBy(*by, "category").agg(
            F.min("seq").alias("first_seen"), F.max("event_date").alias("latest")
        ),
        counts.filter("n > 0")
        .groupBy(*by, "category")
        .agg(
            F.sum("n").alias("total"),
            F.max("n").alias("most"),
            F.min("n").alias("least"),
        ),
        zones.groupBy(*by).agg(F.count("*").alias("n_zones")),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    metric_cols = combined.drop(*by, "category").columns
    return combined.groupBy(*by, "category").agg(
        *[F.max(name).alias(name) for name in metric_cols]
    )


def _collect_ordered_list(order_col: str, value: Column, condition: Column) -> Column:
    entry = F.struct(F.col(order_col).alias("place"), value.alias("value"))
    return F.sort_array(F.collect_list(F.when(condition, entry)))["value"]
