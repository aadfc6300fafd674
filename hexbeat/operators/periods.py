"""Averages and gap-filled time series by day, week and month.

The date range always comes from the whole table, so all categories share the same periods and divisors.
Incidents are not filtered by location, which is why these totals exceed the map's.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.dates import DateSpan
from hexbeat.functions.numbers import count_or_zero, round_half_even
from hexbeat.operators.categories import category_totals
from hexbeat.operators.counting import (
    WEIGHT_COL,
    filter_categorised,
    pre_aggregate,
    incident_count,
)
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_running_aggregate

PERIODS = ("day", "week", "month")
# When sorting, split each date into this many ``seq`` ranges so that a skewed date is spread across many tasks.
NUM_SEQ_RANGES = 1024


def get_date_span(incidents: DataFrame) -> DateSpan:
    return DateSpan(*incidents.agg(F.min("event_date"), F.max("event_date")).first())


def latest_date(incidents: DataFrame, order_by: str | None = None) -> DataFrame:
    """Return one row with ``latest_date``: the maximum date, or the last non-null date when sorted by ``order_by``."""
    latest = F.max_by("event_date", order_by) if order_by else F.max("event_date")
    return incidents.filter("event_date IS NOT NULL").agg(latest.alias("latest_date"))


def sort_by_date(incidents: DataFrame) -> DataFrame:
    """Add ``sort_pos``, the global row number by date and ``seq`` (null dates last), and ``event_year``.

    Each partition holds a contiguous range of row numbers, sorted within each year. Partition boundaries are computed
    from counts alone, so the incidents are shuffled and sorted only once.
    """
    n_rows, min_seq, max_seq = incidents.agg(
        F.count("*"), F.min("seq"), F.max("seq")
    ).first()
    seq_range = f"seq DIV {(max_seq - min_seq) // NUM_SEQ_RANGES + 1 if n_rows else 1} AS _range"
    keyed = incidents.selectExpr(
        "*", f"coalesce(unix_date(event_date), {2**31 - 1}) AS _day", seq_range
    )
    keys = ["_day", "_range"]
    offsets = with_running_aggregate(
        keyed.groupBy(*keys).count(), keys, "sum", "count", "_before"
    ).drop("count")

    n_partitions = int(incidents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_partition_id = lookup_join(keyed, offsets, keys).selectExpr(
        "*",
        f"int(_before DIV {n_rows // n_partitions + 1}) AS _part",
        "year(event_date) AS event_year",
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("event_year", "_part", "_before").orderBy("seq")
    )
    return with_partition_id.repartitionById(n_partitions, "_part").select(
        *incidents.columns,
        (F.col("_before") + local_row_number).alias("sort_pos"),
        "event_year",
    )


def complete_months(incidents: DataFrame, as_of: date | None = None) -> DataFrame:
    """Keep incidents from months that have ended by ``as_of``, which defaults to the latest date in the table."""
    as_of = as_of or get_date_span(incidents).last
    if as_of is None:
        return incidents.limit(0)
    cutoff = dates.month_end(F.lit(DateSpan(as_of, as_of).complete_months.stop - 1))
    return incidents.filter(F.col("event_date") <= cutoff)


def compute_period_averages(incidents: DataFrame) -> DataFrame:
    """Compute each category's ``total`` and its ``per_day``, ``per_week`` and ``per_month`` averages, to one decimal.

    The daily average divides by the number of distinct incident dates. The weekly and monthly averages divide by all
    periods from the first date to the last, including partial and empty ones.
    """
    daily = pre_aggregate(incidents, "category", "event_date")
    first, last, n_dates = daily.agg(
        F.min("event_date"), F.max("event_date"), F.count_distinct("event_date")
    ).first()
    span = DateSpan(first, last)
    divisors = zip(PERIODS, (n_dates, len(span.weeks), len(span.months)))
    return category_totals(daily).withColumns(
        {
            f"per_{period}": round_half_even(F.try_divide("total", F.lit(count)), 1)
            for period, count in divisors
        }
    )


def compute_average_per_period(incidents: DataFrame, period: str) -> DataFrame:
    """Return each ``category`` with its ``average`` count per day, week or month."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return compute_period_averages(incidents).select(
        "category", F.col(f"per_{period}").alias("average")
    )


def build_monthly_series(incidents: DataFrame) -> DataFrame:
    """Count incidents per ``category`` and ``month_end``, zero-filling gaps. An incomplete final month is excluded."""
    daily = pre_aggregate(incidents, "category", "event_date")
    series = _fill_gaps(
        daily, dates.month_index("event_date"), get_date_span(daily).complete_months
    )
    return series.select(
        "category", dates.month_end(F.col("period")).alias("month_end"), "n"
    )


def build_weekly_series(incidents: DataFrame) -> DataFrame:
    """Count incidents with a shift per ``category`` and ``week_end``, zero-filling gaps. Partial weeks are kept."""
    count_with_shift = incident_count(incidents, F.col("shift").isNotNull()).alias(
        WEIGHT_COL
    )
    daily = materialize(
        incidents.groupBy("category", "event_date").agg(count_with_shift)
    )
    series = _fill_gaps(
        daily, dates.week_index("event_date"), get_date_span(daily).weeks
    )
    return series.select(
        "category", dates.week_end(F.col("period")).alias("week_end"), "n"
    )


def _fill_gaps(daily: DataFrame, period: Column, periods: range) -> DataFrame:
    counts = daily.groupBy("category", period.alias("period")).agg(
        F.sum(WEIGHT_COL).alias("n")
    )
    calendar = (
        filter_categorised(daily)
        .select("category")
        .distinct()
        .withColumn("period", dates.explode_periods(periods))
    )
    return calendar.join(counts, ["category", "period"], "left").withColumn(
        "n", count_or_zero("n")
    )


def compute_seasonal_profile(incidents: DataFrame) -> DataFrame:
    """Count each category's incidents by month of the year and weekday (1 is Monday).

    ``season_index`` is the daily rate over the ``n_days`` matching days, divided by the category's overall daily rate.
    """
    daily = pre_aggregate(
        incidents.filter("event_date IS NOT NULL"), "category", "event_date"
    )
    span = get_date_span(daily)
    season_keys = [
        F.month("event_date").alias("month_no"),
        (F.weekday("event_date") + 1).alias("weekday"),
    ]

    calendar_date = F.date_add(
        dates.date_literal(span.first), F.col("id").cast("int")
    ).alias("event_date")
    days_per_season = (
        incidents.sparkSession.range(span.n_days)
        .select(calendar_date)
        .groupBy(*season_keys)
        .count()
    )
    # Twelve months by seven weekdays: at most 84 entries.
    all_seasons = days_per_season.agg(
        F.collect_list(F.struct("month_no", "weekday", F.col("count").alias("n_days")))
    )

    counts = daily.groupBy("category", *season_keys).agg(F.sum(WEIGHT_COL).alias("n"))
    return (
        category_totals(daily)
        .withColumn("seasons", all_seasons.scalar())
        .select("category", "total", F.inline("seasons"))
        .join(counts, ["category", "month_no", "weekday"], "left")
        .withColumn("n", count_or_zero("n"))
        .withColumn(
            "season_index",
            F.col("n") / F.col("n_days") / (F.col("total") / span.n_days),
        )
        .drop("total")
    )


def weekly_spikes(
    incidents: DataFrame,
    lookback_weeks: int = 52,
    min_count: int = 5,
    min_score: float = 3.0,
) -> DataFrame:
    """Find weeks in which a precinct's count for a category far exceeds its mean over the previous ``lookback_weeks``.

    ``score`` is the excess over that mean, in Poisson standard deviations. The window uses a range frame on the
    week index, so weeks with no incidents count as zero without needing a row.
    """
    weeks = get_date_span(incidents).weeks
    weekly = (
        incidents.dropna(subset=["precinct", "category", "event_date"])
        .groupBy("precinct", "category", dates.week_index("event_date").alias("week"))
        .agg(incident_count(incidents).alias("n"))
    )
    lookback_window = (
        Window.partitionBy("precinct", "category")
        .orderBy("week")
        .rangeBetween(-lookback_weeks, -1)
    )
    tolerance = 1e-9
    return (
        weekly.withColumn(
            "baseline", count_or_zero(F.sum("n").over(lookback_window)) / lookback_weeks
        )
        .withColumn("score", F.expr("(n - baseline) / sqrt(greatest(baseline, 1))"))
        .filter(F.col("week") >= weeks.start + lookback_weeks)
        .filter((F.col("n") >= min_count) & (F.col("score") > min_score + tolerance))
        .select(
            "precinct",
            "category",
            dates.week_end(F.col("week")).alias("week_end"),
            "n",
            "baseline",
            "score",
        )
    )
