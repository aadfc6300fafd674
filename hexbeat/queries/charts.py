"""Category, time series and shift aggregations for the report charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.dates import iso_date, localized_date
from hexbeat.operators import categories, labels, periods, precincts, shifts
from hexbeat.queries.inputs import (
    ALL_DAYS_SQL,
    ALL_WEEKS_SQL,
    FULL_MONTHS,
    IS_LOCATED_SQL,
    LANGUAGES_SQL,
    LISTED_CATEGORIES_SQL,
    label_sql,
    localized_date_sql,
    round_half_even_sql,
    week_end_sql,
)
from hexbeat.sources.tables import read_incidents, read_vocabulary


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category."""
    return categories.category_totals(read_incidents(spark, data_dir))


CATEGORY_TOTALS_SQL = "SELECT category, count(*) AS total FROM incidents WHERE category IS NOT NULL GROUP BY 1"


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories, ranked by first appearance."""
    return categories.list_categories(read_incidents(spark, data_dir))


CATEGORY_LIST_SQL = """
    SELECT category, CAST(row_number() OVER (ORDER BY min(seq)) AS INTEGER) AS list_pos
    FROM incidents WHERE category IS NOT NULL GROUP BY 1
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, misspelt and missing categories by comparing the data with the vocabulary."""
    return categories.detect_category_drift(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir)
    )


CATEGORY_DRIFT_SQL = f"""
    SELECT category,
        CASE WHEN list_pos IS NULL THEN 'absent' WHEN display_pos IS NULL THEN 'unknown' ELSE 'known' END AS status,
        coalesce(n, 0) AS n, list_pos, first_date, count(list_pos) OVER () > 6 AS too_many
    FROM (SELECT category, count(*) AS n, min(event_date) AS first_date FROM incidents GROUP BY 1)
    JOIN ({CATEGORY_LIST_SQL}) USING (category) FULL JOIN {LISTED_CATEGORIES_SQL} USING (category)
"""


def display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each category in the vocabulary, sorted in chart display order."""
    totals_df = categories.apply_display_order(
        category_totals(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return totals_df.fillna({"total": 0}).orderBy("display_pos")


DISPLAY_ORDER_SQL = f"""
    SELECT category, display_pos, count(seq) AS total FROM {LISTED_CATEGORIES_SQL} LEFT JOIN incidents USING (category) GROUP BY ALL
"""


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's normalized export field name and the number of categories that share it."""
    return categories.normalize_category_names(read_incidents(spark, data_dir))


# DuckDB lowercases per character, so this differs from full Unicode case mapping for a dotted I and a final sigma.
NORMALIZE_NAMES_SQL = f"""
    SELECT category, translate(replace(replace(lower(category), '/', ''), '  ', ' '), ' àé', '_ae') AS field_name,
        total AS n, count(*) OVER (PARTITION BY field_name) AS n_labels
    FROM ({CATEGORY_TOTALS_SQL})
"""


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's category and shift labels in each language."""
    translated_df = labels.translate_labels(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return translated_df.select("lang", "seq", "category_label", "shift_label")


TRANSLATE_LABELS_SQL = f"""
    SELECT lang, seq, {label_sql("category")} AS category_label, {label_sql("shift")} AS shift_label
    FROM incidents, {LANGUAGES_SQL} AS languages
"""


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each incident's date as an ISO 8601 string."""
    return read_incidents(spark, data_dir).select(
        "seq", iso_date("event_date").alias("iso_date")
    )


FORMAT_DATES_SQL = (
    "SELECT seq, strftime(event_date, '%Y-%m-%d') AS iso_date FROM incidents"
)


def localized_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct incident date in each language, with its incident count."""
    daily_counts_df = (
        read_incidents(spark, data_dir)
        .filter("event_date IS NOT NULL")
        .groupBy("event_date")
        .count()
    )
    return (
        daily_counts_df.withColumn(
            "lang", read_vocabulary(spark, data_dir).each_language()
        )
        .withColumn("local_date", localized_date(F.col("event_date"), F.col("lang")))
        .selectExpr("lang", "event_date", "local_date", "count AS n")
    )


LOCALIZED_DATES_SQL = f"""
    SELECT lang, event_date, {localized_date_sql("event_date")} AS local_date, count(*) AS n
    FROM incidents, {LANGUAGES_SQL} WHERE event_date IS NOT NULL GROUP BY 1, 2
"""


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest incident date."""
    return periods.latest_date(read_incidents(spark, data_dir))


LATEST_DATE_SQL = "SELECT max(event_date) AS latest_date FROM incidents"


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents, excluding the last month if it is incomplete."""
    return periods.complete_months(read_incidents(spark, data_dir))


COMPLETE_MONTHS_SQL = (
    f"SELECT * FROM incidents WHERE last_day(event_date) <= ({LATEST_DATE_SQL})"
)


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's total and its daily, weekly and monthly averages."""
    return periods.compute_period_averages(read_incidents(spark, data_dir))


PERIOD_AVERAGES_SQL = f"""
    SELECT category, total,
        {round_half_even_sql("total / nullif((SELECT count(DISTINCT event_date) FROM incidents), 0)")} AS per_day,
        {round_half_even_sql("total / nullif(n_weeks, 0)")} AS per_week,
        {round_half_even_sql("total / nullif(n_months, 0)")} AS per_month
    FROM ({CATEGORY_TOTALS_SQL}), (
        SELECT count(DISTINCT {week_end_sql("day")}) AS n_weeks, count(DISTINCT last_day(day)) AS n_months
        FROM {ALL_DAYS_SQL}
    )
"""


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily average over the dates that have an incident of any category."""
    return periods.compute_average_per_period(read_incidents(spark, data_dir), "day")


DAILY_AVERAGE_SQL = f"SELECT category, per_day AS average FROM ({PERIOD_AVERAGES_SQL})"


def weekly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weekly average over all weeks in the data's date range."""
    return periods.compute_average_per_period(read_incidents(spark, data_dir), "week")


WEEKLY_AVERAGE_SQL = (
    f"SELECT category, per_week AS average FROM ({PERIOD_AVERAGES_SQL})"
)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly average over all calendar months in the data's date range."""
    return periods.compute_average_per_period(read_incidents(spark, data_dir), "month")


MONTHLY_AVERAGE_SQL = (
    f"SELECT category, per_month AS average FROM ({PERIOD_AVERAGES_SQL})"
)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category and complete month, filling gaps with zero."""
    return periods.build_monthly_series(read_incidents(spark, data_dir))


MONTHLY_SERIES_SQL = f"""
    SELECT category, month_end, count(seq) AS n
    FROM (SELECT * FROM ({CATEGORY_TOTALS_SQL}), {FULL_MONTHS})
    LEFT JOIN (SELECT *, last_day(event_date) AS month_end FROM incidents) USING (category, month_end)
    GROUP BY ALL
"""


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category and week, filling gaps with zero."""
    return periods.build_weekly_series(read_incidents(spark, data_dir))


_BY_WEEK = f"(SELECT *, {week_end_sql('event_date')} AS week_end FROM incidents)"
WEEKLY_SERIES_SQL = f"""
    SELECT category, week_end, count(shift) AS n
    FROM (SELECT * FROM ({CATEGORY_TOTALS_SQL}), {ALL_WEEKS_SQL}) LEFT JOIN {_BY_WEEK} USING (category, week_end)
    GROUP BY ALL
"""


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly counts far above the trailing 52-week baseline for their precinct and category."""
    return periods.weekly_spikes(read_incidents(spark, data_dir))


WEEKLY_SPIKES_SQL = f"""
    WITH pair AS (
        SELECT DISTINCT precinct, category FROM incidents WHERE precinct IS NOT NULL AND category IS NOT NULL
    ), weekly AS (
        SELECT precinct, category, week_end, count(seq) AS n
        FROM (SELECT * FROM pair, {ALL_WEEKS_SQL}) LEFT JOIN {_BY_WEEK} USING (precinct, category, week_end) GROUP BY ALL
    )
    SELECT *, avg(n) OVER past AS baseline, (n - baseline) / sqrt(greatest(baseline, 1)) AS score
    FROM weekly
    WINDOW past AS (PARTITION BY precinct, category ORDER BY week_end ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past = 52 AND n >= 5 AND score > 3 + 1e-9
"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index by month of year and day of week."""
    return periods.compute_seasonal_profile(read_incidents(spark, data_dir))


SEASONAL_PROFILE_SQL = f"""
    WITH daily AS (
        SELECT category, day, count(seq) AS n
        FROM (SELECT DISTINCT category FROM incidents WHERE category IS NOT NULL AND event_date IS NOT NULL)
        CROSS JOIN {ALL_DAYS_SQL} LEFT JOIN (SELECT *, event_date AS day FROM incidents) USING (category, day) GROUP BY ALL
    )
    SELECT category, CAST(month(day) AS INTEGER) AS month_no, CAST(isodow(day) AS INTEGER) AS weekday,
        count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n, avg(n) / any_value(usual) AS season_index
    FROM (SELECT *, avg(n) OVER (PARTITION BY category) AS usual FROM daily) GROUP BY 1, 2, 3
"""


def shift_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per category, pivoted by shift."""
    return shifts.build_shift_crosstab(read_incidents(spark, data_dir))


SHIFT_CROSSTAB_SQL = """
    SELECT category,
        nullif(count(*) FILTER (shift = 'jour'), 0) AS jour,
        nullif(count(*) FILTER (shift = 'soir'), 0) AS soir,
        nullif(count(*) FILTER (shift = 'nuit'), 0) AS nuit,
        count(*) AS total
    FROM incidents WHERE category IS NOT NULL AND shift IN ('jour', 'soir', 'nuit') GROUP BY 1
"""


def shift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each category's incidents in each shift."""
    return shifts.compute_shift_shares(read_incidents(spark, data_dir))


SHIFT_SHARES_SQL = f"""
    SELECT category,
        {round_half_even_sql("jour / total", 3)} * 100 AS jour,
        {round_half_even_sql("soir / total", 3)} * 100 AS soir,
        {round_half_even_sql("nuit / total", 3)} * 100 AS nuit
    FROM ({SHIFT_CROSSTAB_SQL})
"""


def precinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incidents in a cube over precinct, year and category, including all subtotals."""
    return precincts.precinct_rollup(read_incidents(spark, data_dir))


PRECINCT_ROLLUP_SQL = f"""
    SELECT CAST(grouping(precinct, event_year, category) AS INTEGER) AS level, precinct, event_year, category,
        count(*) AS n, count(*) FILTER ({IS_LOCATED_SQL}) AS n_located, count(DISTINCT event_date) AS n_days
    FROM (SELECT *, CAST(year(event_date) AS INTEGER) AS event_year FROM incidents)
    GROUP BY CUBE (precinct, event_year, category) HAVING count(*) > 0
"""
