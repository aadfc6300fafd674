"""Ingest landed CSV downloads and shapefiles into stored tables, quarantining invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.operators.releases import find_superseding_releases
from hexbeat.sources.downloads import FILES_SCHEMA, Downloads, read_downloads
from hexbeat.sources.shapefiles import (
    read_layer_files,
    assign_zone_ids,
    zone_layer_scan,
)
from hexbeat.sources.tables import (
    INCIDENT_VALUE_COLUMNS,
    INCIDENT_VALUES_SCHEMA,
    POLYGONS_TYPE,
)
from hexbeat.storage.store import Commit, Store, Table

LOADED_FILES = Table("files", f"{FILES_SCHEMA}, readable boolean")
QUARANTINED_FILES = Table("misnamed_files", "name string, reason string")
QUARANTINED_RECORDS = Table(
    "quarantine", "file_id bigint, record_no bigint, status string, raw string"
)
RECORDS = Table(
    "records", f"file_id bigint, record_no bigint, {INCIDENT_VALUES_SCHEMA}"
)
CURRENT_RECORDS = Table(
    "current_records",
    f"publisher string, file_id bigint, released_on date, record_no bigint, {INCIDENT_VALUES_SCHEMA}",
    key=("publisher",),
    large_groups=True,
)

ZONES = Table(
    "zones",
    "zone_id bigint, layer string, record_no bigint, population double, name string, "
    f"polygons {POLYGONS_TYPE}, crs string",
)
QUARANTINED_LAYERS = Table(
    "refused_layers", "layer string, status string, reason string"
)


def ingest_downloads(spark: SparkSession, landing_dir: str, store_dir: str) -> Store:
    """Append the valid records from files that have not been loaded yet to ``RECORDS``."""
    store = Store(spark, store_dir)
    downloads = _read_new_downloads(store, landing_dir)
    with store.commit() as commit:
        _store_or_quarantine(
            commit, downloads.records.drop("publisher", "released_on"), RECORDS
        )
        mark_files_loaded(commit, downloads)
    return store


def refresh_releases(spark: SparkSession, landing_dir: str, store_dir: str) -> Store:
    """Load new files so that ``CURRENT_RECORDS`` contains each publisher's latest readable release.

    Only publishers with a newer release are overwritten. Unreadable or stale downloads leave the table unchanged.
    """
    store = Store(spark, store_dir)
    downloads = _read_new_downloads(store, landing_dir)
    newer_releases = find_superseding_releases(
        downloads.files, store.read(LOADED_FILES)
    )
    with store.commit() as commit:
        commit.clear(CURRENT_RECORDS, newer_releases)
        _store_or_quarantine(
            commit, downloads.chosen_or_rejected(newer_releases), CURRENT_RECORDS
        )
        mark_files_loaded(commit, downloads)
    return store


def mark_files_loaded(commit: Commit, downloads: Downloads) -> None:
    """Mark files as loaded in the same commit as their output, and overwrite the list of misnamed files."""
    commit.append(LOADED_FILES, downloads.files)
    commit.replace(QUARANTINED_FILES, downloads.misnamed)


def _store_or_quarantine(commit: Commit, records: DataFrame, table: Table) -> None:
    destination = F.when(F.col("status") == "ok", table.name).otherwise(
        QUARANTINED_RECORDS.name
    )
    commit.divide(records, destination, [table, QUARANTINED_RECORDS])


def as_incidents(records: DataFrame, *keep: str) -> DataFrame:
    """Convert stored records to the incident schema, with a ``seq`` ordered by file id, then record number."""
    seq_expr = "CAST(file_id AS DECIMAL(19)) * 1000000000000000 + record_no AS seq"
    return records.selectExpr(*keep, seq_expr, *INCIDENT_VALUE_COLUMNS)


def ingest_layers(spark: SparkSession, landing_dir: str, store_dir: str) -> Store:
    """Overwrite ``ZONES`` with the records of all landed layers. Zone ids are deterministic for the same layers."""
    store = Store(spark, store_dir)
    records, rejected_layers = zone_layer_scan(read_layer_files(spark, landing_dir))
    with store.commit() as commit:
        commit.replace(ZONES, assign_zone_ids(records))
        commit.replace(QUARANTINED_LAYERS, rejected_layers)
    return store


def _read_new_downloads(store: Store, landing_dir: str) -> Downloads:
    return read_downloads(
        store.spark,
        landing_dir,
        store.read(LOADED_FILES) if store.has(LOADED_FILES) else None,
    )
