"""Tables updated from the stream of corrections and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hexbeat.jobs.corrections import REVISIONS, merge_updates
from hexbeat.operators.corrections import to_baseline_revisions, flag_late_updates
from hexbeat.operators.counting import incident_count
from hexbeat.plans.lineage import materialize
from hexbeat.sources.tables import SCHEMAS
from hexbeat.storage.store import Commit, Store, Table
from hexbeat.storage.totals import upsert_totals
from hexbeat.streaming.sink import start_store_sink

UPDATE_LOG = Table("update_log", f"{SCHEMAS['incident_updates']}, late boolean")
CORRECTED_SERIES = Table(
    "corrected_series",
    "category string, month_end date, n_original bigint, n_corrected bigint",
    key=("category", "month_end"),
)


def start_update_intake(
    updates: DataFrame, store_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates updates and appends them to ``UPDATE_LOG``, flagging late arrivals.

    A redelivery can arrive arbitrarily late, so no watermark could bound the state of a streaming deduplication.
    Each batch is anti-joined against the log instead, reading only IDs and only from files that overlap its ID range.
    """

    def log_batch(batch: DataFrame, store: Store, commit: Commit) -> None:
        deduplicated = materialize(batch.distinct())
        min_id, max_id = deduplicated.agg(
            F.min("update_id"), F.max("update_id")
        ).first()
        logged = store.read(UPDATE_LOG).filter(
            F.col("update_id").between(min_id, max_id)
        )
        commit.append(
            UPDATE_LOG,
            flag_late_updates(deduplicated.join(logged, "update_id", "left_anti")),
        )

    return start_store_sink(updates, store_dir, log_batch, interval)


def start_corrected_series(
    incidents: DataFrame,
    updates: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``CORRECTED_SERIES``, the monthly counts of the static ``incidents`` before and after the ``updates``.

    An update that takes precedence decrements its incident's previous month and category and increments the new ones.
    """
    initial_store = Store(incidents.sparkSession, store_dir)
    if not initial_store.has(REVISIONS):
        with initial_store.commit() as seed:
            seed.replace(REVISIONS, to_baseline_revisions(incidents))
            seed.replace(
                CORRECTED_SERIES,
                _count_by_month(incidents).withColumn(
                    "n_original", F.col("n_corrected")
                ),
            )

    def apply_corrections(batch: DataFrame, store: Store, commit: Commit) -> None:
        increments = _count_by_month(merge_updates(store, commit, batch)).withColumn(
            "n_original", F.lit(0)
        )
        upsert_totals(store, commit, CORRECTED_SERIES, increments)

    return start_store_sink(updates, store_dir, apply_corrections, interval)


def _count_by_month(incidents: DataFrame) -> DataFrame:
    return (
        incidents.dropna(subset=["category", "event_date"])
        .groupBy("category", F.last_day("event_date").alias("month_end"))
        .agg(incident_count(incidents).alias("n_corrected"))
    )
