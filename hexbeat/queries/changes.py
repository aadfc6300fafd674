"""Year-over-year queries comparing the last three months with the same months of the prior year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.models import significance
from hexbeat.operators import changes
from hexbeat.operators.changes import PeriodComparison
from hexbeat.plans.lineage import materialize
from hexbeat.queries import inputs
from hexbeat.queries.inputs import (
    FULL_MONTHS,
    LISTED_CATEGORIES_SQL,
    LOCATED_INCIDENTS_SQL,
    ZONED_INCIDENTS_SQL,
    assign_zones_sql,
)
from hexbeat.sources.tables import (
    INCIDENT_VALUE_COLUMNS,
    read_incidents,
    read_vocabulary,
)


def _load_comparison(spark: SparkSession, data_dir: str) -> PeriodComparison:
    return PeriodComparison.latest(read_incidents(spark, data_dir))


def _load_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.count_by_window(
        inputs.load_zoned_incidents(spark, data_dir), _load_comparison(spark, data_dir)
    )


def comparison_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located incidents in both comparison periods, tagged with their period."""
    tagged_df = changes.tag_comparison_windows(
        inputs.load_located_incidents(spark, data_dir),
        _load_comparison(spark, data_dir),
    )
    return tagged_df.select("seq", "period", "window_start", *INCIDENT_VALUE_COLUMNS)


COMPARISON_WINDOWS_SQL = f"""
    SELECT seq, if(event_date >= start, 'current', 'prior') AS period,
        CAST(if(event_date >= start, start, start - INTERVAL 12 MONTH) AS DATE) AS window_start, * EXCLUDE (seq, start)
    FROM {LOCATED_INCIDENTS_SQL}, (SELECT date_trunc('month', max(event_date) - 1) - INTERVAL 2 MONTH AS start FROM {LOCATED_INCIDENTS_SQL})
    WHERE event_date >= start OR event_date BETWEEN start - INTERVAL 12 MONTH AND start - INTERVAL 9 MONTH
"""
_WINDOW_COUNTS = f"""(
    SELECT zone_id, category, count(*) FILTER (period = 'current') AS n_current,
        count(*) FILTER (period = 'prior') AS n_prior
    FROM {assign_zones_sql(f"({COMPARISON_WINDOWS_SQL})")} WHERE category IS NOT NULL GROUP BY ALL
)"""


def trailing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located incidents from the last three months."""
    return changes.filter_current_period(
        inputs.load_located_incidents(spark, data_dir),
        _load_comparison(spark, data_dir),
    )


TRAILING_MONTHS_SQL = f"""
    SELECT * EXCLUDE (period, window_start) FROM ({COMPARISON_WINDOWS_SQL}) WHERE period = 'current'
"""


def prior_year_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located incidents from the same three months of the prior year."""
    return changes.filter_prior_period(
        inputs.load_located_incidents(spark, data_dir),
        _load_comparison(spark, data_dir),
    )


PRIOR_YEAR_MONTHS_SQL = f"""
    SELECT * EXCLUDE (period, window_start) FROM ({COMPARISON_WINDOWS_SQL}) WHERE period = 'prior'
"""


def period_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both periods' counts per zone and category, with change flags using each period as the baseline."""
    return changes.compare_period_counts(_load_window_counts(spark, data_dir))


PERIOD_PAIRS_SQL = f"""
    SELECT *, (n_current / n_prior - 1) * 100 AS pct_change, n_prior >= 10 AND abs(pct_change) >= 20 AS flagged,
        (n_prior / n_current - 1) * 100 AS pct_reverse, n_current >= 10 AND abs(pct_reverse) >= 20 AS flagged_reverse
    FROM {_WINDOW_COUNTS} WHERE n_current > 0 AND n_prior > 0
"""


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year percent change for every zone and category with incidents in both periods."""
    return period_pairs(spark, data_dir).select("zone_id", "category", "pct_change")


PERCENT_CHANGE_SQL = f"SELECT zone_id, category, pct_change FROM ({PERIOD_PAIRS_SQL})"


def significant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones and categories that changed by 20% or more from a baseline of at least ten incidents."""
    return changes.filter_significant_changes(_load_window_counts(spark, data_dir))


SIGNIFICANT_CHANGES_SQL = f"""
    SELECT zone_id, category, n_current, n_prior, pct_change FROM ({PERIOD_PAIRS_SQL}) WHERE flagged
"""


def change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot changes to one row per flagged zone: listed categories in display order, then unlisted ones as JSON."""
    terms = read_vocabulary(spark, data_dir).terms()
    flagged_df = materialize(significant_changes(spark, data_dir))
    pct_cols = [f"pct_{position}" for position in range(1, len(terms) + 1)]
    unlisted_by_zone = flagged_df.filter(~F.col("category").isin(terms)).groupBy(
        "zone_id"
    )
    unlisted_df = unlisted_by_zone.agg(
        F.expr(
            "to_json(map_from_entries(sort_array(collect_list(struct(category, pct_change)))))"
        )
    )
    matrix_df = changes.pivot_changes(flagged_df, terms).toDF("zone_id", *pct_cols)
    return matrix_df.join(
        unlisted_df.toDF("zone_id", "pct_unlisted"), "zone_id", "left"
    )


CHANGE_MATRIX_SQL = f"""
    SELECT zone_id, {", ".join(f"max(pct_change) FILTER (display_pos = {position}) AS pct_{position}" for position in range(1, 7))},
        '{{' || string_agg(to_json(category) || ':' || pct_change, ',' ORDER BY category) FILTER (display_pos IS NULL)
            || '}}' AS pct_unlisted
    FROM ({SIGNIFICANT_CHANGES_SQL}) LEFT JOIN {LISTED_CATEGORIES_SQL} USING (category) GROUP BY 1
"""


def appeared_and_vanished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones and categories with at least ten incidents in one period and none in the other."""
    return changes.find_appeared_and_vanished(_load_window_counts(spark, data_dir))


APPEARED_AND_VANISHED_SQL = f"""
    SELECT *, if(n_prior = 0, 'appeared', 'vanished') AS kind FROM {_WINDOW_COUNTS}
    WHERE (n_current >= 10 AND n_prior = 0) OR (n_prior >= 10 AND n_current = 0)
"""


def rolling_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged changes as of each historical month end."""
    return changes.rolling_changes(
        inputs.load_zoned_incidents(spark, data_dir),
        inputs.load_complete_months(spark, data_dir),
    )


ROLLING_CHANGES_SQL = f"""
    SELECT month_end, zone_id, category,
        count(*) FILTER (datediff('month', event_date, month_end) BETWEEN 0 AND 2) AS n_current,
        count(*) FILTER (datediff('month', event_date, month_end) BETWEEN 12 AND 14) AS n_prior,
        (n_current / n_prior - 1) * 100 AS pct_change
    FROM {ZONED_INCIDENTS_SQL}, {FULL_MONTHS} WHERE t >= 14 AND category IS NOT NULL
    GROUP BY 1, 2, 3 HAVING n_current >= 1 AND n_prior >= 10 AND abs(pct_change) >= 20
"""


def tested_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's p-value and its false discovery rate across all tested zones."""
    comparison = _load_comparison(spark, data_dir)
    return significance.compute_change_significance(
        changes.count_by_window(
            inputs.load_zoned_incidents(spark, data_dir), comparison
        ),
        comparison,
    )
