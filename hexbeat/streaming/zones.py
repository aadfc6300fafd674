"""Streaming jobs that incrementally update zone-level tables from incidents.

Late incidents are always counted, so state cannot be evicted with a watermark. Running results are therefore kept
in stored tables rather than in executor state, and each micro-batch reads and rewrites only the affected zones.
The spatial join runs per micro-batch, against an index that is built once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hexbeat.functions.dates import date_literal
from hexbeat.operators.changes import (
    ChangeRule,
    PeriodComparison,
    filter_significant_changes,
    count_by_window,
)
from hexbeat.operators.counting import WEIGHT_COL, filter_categorised, pre_aggregate
from hexbeat.operators.episodes import (
    build_daily_runs,
    merge_runs,
    filter_mergeable_runs,
)
from hexbeat.operators.periods import get_date_span
from hexbeat.operators.zones import assign_zones, filter_valid_coordinates
from hexbeat.plans.lineage import materialize
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Commit, Store, Table
from hexbeat.storage.totals import upsert_totals
from hexbeat.streaming.sink import advance_latest_date, start_store_sink

ZONE_CATEGORY_KEY = ("zone_id", "category")
_ZONE_CATEGORY_SCHEMA = "zone_id bigint, category string"

LIVE_COUNTS = Table(
    "live_counts",
    f"{_ZONE_CATEGORY_SCHEMA}, n bigint, latest_date date",
    ZONE_CATEGORY_KEY,
    ranged_by="zone_id",
)
RECENT_DAYS = Table(
    "recent_days",
    f"{_ZONE_CATEGORY_SCHEMA}, event_date date, {WEIGHT_COL} bigint",
    ranged_by="zone_id",
)
ALERTS = Table(
    "alerts",
    f"{_ZONE_CATEGORY_SCHEMA}, n_current bigint, n_prior bigint, pct_change double",
    ZONE_CATEGORY_KEY,
)
RUNS = Table(
    "runs",
    f"{_ZONE_CATEGORY_SCHEMA}, first_date date, last_date date, n bigint",
    (*ZONE_CATEGORY_KEY, "first_date"),
    ranged_by="zone_id",
)
EPISODES = Table("episodes", RUNS.schema, RUNS.key)


def start_zone_counts(
    incidents: DataFrame, zones: ShapeIndex, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``LIVE_COUNTS``, the incident count and latest date per zone and category."""

    def update_counts(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        grouped = filter_categorised(assign_zones(batch_df, zones)).groupBy(
            *ZONE_CATEGORY_KEY
        )
        increments_df = grouped.agg(
            F.count("*").alias("n"), F.max("event_date").alias("latest_date")
        )
        upsert_totals(store, commit, LIVE_COUNTS, increments_df, maxima=["latest_date"])

    return start_store_sink(
        _select_required_columns(incidents), store_dir, update_counts, interval
    )


def start_change_alerts(
    incidents: DataFrame,
    zones: ShapeIndex,
    store_dir: str,
    interval: str | None = None,
    months: int = 3,
    rule: ChangeRule = ChangeRule(),
) -> StreamingQuery:
    """Start a query that maintains ``ALERTS``, the significant year-over-year changes.

    The comparison windows are anchored on the latest incident with valid coordinates. ``RECENT_DAYS`` retains the
    daily counts that can still fall within a window. While the windows are unchanged, a batch re-evaluates only the
    zone/category keys it contains. When they advance, about once a month, all keys are re-evaluated and expired
    days are dropped.
    """

    def update_alerts(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        previous_date, latest_date = advance_latest_date(
            store, commit, get_date_span(filter_valid_coordinates(batch_df)).last
        )
        if latest_date is None:
            return
        comparison = PeriodComparison.ending(latest_date, months)
        is_retained = F.col("event_date") >= date_literal(comparison.prior.start)
        new_counts_df = pre_aggregate(
            filter_categorised(assign_zones(batch_df.filter(is_retained), zones)),
            *ZONE_CATEGORY_KEY,
            "event_date",
        )
        windows_unchanged = (
            comparison.prior == PeriodComparison.ending(previous_date, months).prior
        )
        stored_counts_df = store.read(
            RECENT_DAYS, new_counts_df if windows_unchanged else None
        )
        daily_counts_df, existing_alerts_df = stored_counts_df.filter(
            is_retained
        ).unionByName(new_counts_df), store.read(ALERTS)
        if windows_unchanged:
            commit.append(RECENT_DAYS, new_counts_df)
            affected_keys_df = new_counts_df.select(*ZONE_CATEGORY_KEY).distinct()
            daily_counts_df, existing_alerts_df = (
                df.join(affected_keys_df, list(ZONE_CATEGORY_KEY), "left_semi")
                for df in (daily_counts_df, existing_alerts_df)
            )
        else:
            commit.replace(RECENT_DAYS, daily_counts_df)
        commit.upsert(
            ALERTS,
            filter_significant_changes(
                count_by_window(daily_counts_df, comparison), rule
            ),
            cleared=existing_alerts_df,
        )

    return start_store_sink(
        _select_required_columns(incidents), store_dir, update_alerts, interval
    )


def start_zone_episodes(
    incidents: DataFrame,
    zones: ShapeIndex,
    store_dir: str,
    interval: str | None = None,
    max_gap_days: int = 3,
    min_incidents: int = 5,
) -> StreamingQuery:
    """Start a query that maintains ``EPISODES``, the runs with at least ``min_incidents`` incidents.

    ``RUNS`` also stores runs below the threshold, because a late incident may extend one or merge two. Each batch
    reprocesses only the stored runs that are close enough to its dates to be merged.
    """

    def update_episodes(batch_df: DataFrame, store: Store, commit: Commit) -> None:
        new_runs_df = materialize(build_daily_runs(assign_zones(batch_df, zones)))
        affected_runs_df = materialize(
            filter_mergeable_runs(
                store.read(RUNS, new_runs_df), new_runs_df, max_gap_days
            )
        )
        merged_runs_df = materialize(
            merge_runs(new_runs_df.unionByName(affected_runs_df), max_gap_days)
        )
        is_episode = F.col("n") >= min_incidents
        commit.upsert(RUNS, merged_runs_df, cleared=affected_runs_df)
        commit.upsert(
            EPISODES,
            merged_runs_df.filter(is_episode),
            cleared=affected_runs_df.filter(is_episode),
        )

    return start_store_sink(
        _select_required_columns(incidents), store_dir, update_episodes, interval
    )


def _select_required_columns(incidents: DataFrame) -> DataFrame:
    """Select the required columns up front, since Catalyst cannot prune columns across ``foreachBatch``."""
    return incidents.select("seq", "category", "event_date", "lon", "lat")
