"""Process incident corrections, late reports and withdrawals.

An update either carries the full incident record or withdraws it. Conflicts on a ``seq`` are resolved by last write
wins on ``issued_at``, with ties broken by the highest ``update_id``. The result is therefore unaffected by
out-of-order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.operators.counting import WEIGHT_COL
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS


def to_baseline_revisions(incidents: DataFrame) -> DataFrame:
    """Convert incidents to baseline revisions, which have the form of updates and are superseded by any real one."""
    return incidents.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "false AS withdrawn",
    )


def select_latest_updates(updates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest update for each ``seq``, if it is newer than the one stored in ``revisions``.

    Spark keeps only the top-ranked row per key in each partition before the shuffle, so an incident with many updates
    does not cause skew.
    """
    latest_first = Window.partitionBy("seq").orderBy(
        F.desc("issued_at"), F.desc("update_id")
    )
    latest = (
        updates.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )
    existing = revisions.filter("update_id IS NOT NULL").selectExpr(
        "seq AS held_seq", "struct(issued_at, update_id) AS held"
    )
    # Few revisions come from updates, so repartition them to match the ranked batch. Otherwise Spark would shuffle the
    # batch to match their bucketing.
    existing = existing.repartition("held_seq")
    return latest.join(
        existing,
        F.expr("seq = held_seq AND held >= struct(issued_at, update_id)"),
        "left_anti",
    )


def compute_count_deltas(latest_updates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the count deltas for the updates: superseded values with weight -1 and new values with weight 1."""
    superseded = revisions.join(latest_updates.select("seq"), "seq", "left_semi")
    retractions, additions = (
        df.filter("NOT withdrawn").select(
            "seq", *INCIDENT_VALUE_COLUMNS, F.lit(weight).alias(WEIGHT_COL)
        )
        for df, weight in ((superseded, -1), (latest_updates, 1))
    )
    return retractions.unionByName(additions)


def flag_late_updates(updates: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Add a ``late`` flag for updates received more than ``threshold_hours`` after they were issued."""
    return updates.withColumn(
        "late", F.expr(f"received_at > issued_at + INTERVAL {threshold_hours} HOURS")
    )


def summarize_daily_updates(update_log: DataFrame) -> DataFrame:
    """Count on-time changes, on-time withdrawals and late updates per issue date."""
    return update_log.groupBy(F.col("issued_at").cast("date").alias("issued_on")).agg(
        F.expr("count_if(NOT late AND NOT withdrawn) AS n_changed"),
        F.expr("count_if(NOT late AND withdrawn) AS n_withdrawn"),
        F.expr("count_if(late) AS n_late"),
    )
