"""Queries that apply the correction feed to stored tables incrementally, in batches ordered by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.jobs import corrections
from hexbeat.plans.lineage import new_scratch_path
from hexbeat.queries import inputs
from hexbeat.queries.inputs import IS_LOCATED_SQL, assign_zones_sql
from hexbeat.sources.tables import read_incidents, read_zones
from hexbeat.spatial.index import ShapeIndex
from hexbeat.storage.store import Store


def _build_corrected_store(
    spark: SparkSession, data_dir: str, zones: ShapeIndex | None = None
) -> Store:
    store = Store(spark, new_scratch_path(spark, "corrections"))
    corrections.load_incidents(store, read_incidents(spark, data_dir), zones)
    for batch_df in inputs.split_into_batches(spark, data_dir, "incident_updates"):
        corrections.apply_updates(store, batch_df, zones)
    return store


def incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored incidents after upserting corrections and late reports and applying withdrawals."""
    return corrections.read_current_incidents(_build_corrected_store(spark, data_dir))


INCIDENT_UPSERT_SQL = """
    SELECT *, CAST(NULL AS BIGINT) AS update_id FROM incidents ANTI JOIN incident_updates USING (seq)
    UNION ALL
    SELECT seq, category, event_date, shift, precinct, lon, lat, update_id
    FROM (SELECT DISTINCT ON (seq) * FROM incident_updates ORDER BY issued_at DESC, update_id DESC) WHERE NOT withdrawn
"""


def incremental_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored zone counts after applying all updates incrementally, without a full recompute."""
    return _build_corrected_store(
        spark, data_dir, ShapeIndex(read_zones(spark, data_dir))
    ).read(corrections.ZONE_COUNTS)


INCREMENTAL_ZONE_COUNTS_SQL = f"""
    SELECT zone_id, category, count(*) AS n
    FROM {assign_zones_sql(f"(SELECT * FROM ({INCIDENT_UPSERT_SQL}) WHERE {IS_LOCATED_SQL})")}
    WHERE category IS NOT NULL GROUP BY ALL
"""
