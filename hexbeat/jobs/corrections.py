"""Apply batches of updates incrementally to stored incidents and counts, without a full reload.

Merges are idempotent: a replayed batch finds its updates already stored and changes nothing, so no batch id is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexbeat.operators.corrections import (
    to_baseline_revisions,
    compute_count_deltas,
    select_latest_updates,
)
from hexbeat.operators.zones import assign_zones, count_by_zone_category
from hexbeat.plans.lineage import materialize
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS, INCIDENT_VALUES_SCHEMA
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Commit, Store, Table
from hexbeat.storage.totals import upsert_totals

# Withdrawn incidents are kept as tombstones, so a late-arriving older update cannot restore them.
REVISIONS = Table(
    "revisions",
    f"seq bigint, {INCIDENT_VALUES_SCHEMA}, update_id bigint, issued_at timestamp_ntz, withdrawn boolean",
    key=("seq",),
    ranged_by="seq",
    bucketed=True,
)
ZONE_COUNTS = Table(
    "zone_counts",
    "zone_id bigint, category string, n bigint",
    key=("zone_id", "category"),
    ranged_by="zone_id",
)


def load_incidents(
    store: Store, incidents: DataFrame, zones: ShapeIndex | None = None
) -> None:
    """Load the baseline incidents and, if ``zones`` is given, their counts. No-op if the store is already loaded."""
    if store.has(REVISIONS):
        return
    with store.commit() as commit:
        commit.replace(REVISIONS, to_baseline_revisions(incidents))
        if zones is not None:
            commit.replace(
                ZONE_COUNTS,
                materialize(count_by_zone_category(assign_zones(incidents, zones))),
            )


def apply_updates(
    store: Store, updates: DataFrame, zones: ShapeIndex | None = None
) -> None:
    """Merge one batch of updates. If the store was loaded with ``zones``, they are required to update its counts."""
    if store.has(ZONE_COUNTS) != (zones is not None):
        raise ValueError("Pass zones exactly if the store was loaded with zones")
    with store.commit() as commit:
        deltas = merge_updates(store, commit, updates)
        if zones is not None:
            upsert_totals(
                store,
                commit,
                ZONE_COUNTS,
                count_by_zone_category(assign_zones(materialize(deltas), zones)),
            )


def merge_updates(store: Store, commit: Commit, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into ``REVISIONS`` and return their net count deltas as weighted incidents."""
    revisions = store.read(REVISIONS, touched_by=updates)
    latest_updates = materialize(select_latest_updates(updates, revisions))
    commit.upsert(REVISIONS, latest_updates)
    return compute_count_deltas(latest_updates, revisions)


def read_current_incidents(store: Store) -> DataFrame:
    """Return the current state of each non-withdrawn incident, with its latest ``update_id`` (null if uncorrected)."""
    return (
        store.read(REVISIONS)
        .filter("NOT withdrawn")
        .select("seq", *INCIDENT_VALUE_COLUMNS, "update_id")
    )
