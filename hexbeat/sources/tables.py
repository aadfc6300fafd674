"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.vocabulary import Vocabulary

INCIDENT_VALUE_COLUMNS = ("category", "event_date", "shift", "precinct", "lon", "lat")
INCIDENT_VALUES_SCHEMA = "category string, event_date date, shift string, precinct bigint, lon double, lat double"

# Nested as polygon, ring, vertex, [lon, lat]. Rings are closed. The exterior ring comes first and is
# counter-clockwise; holes are clockwise.
POLYGONS_TYPE = "array<array<array<array<double>>>>"

SCHEMAS = {
    "incidents": f"seq bigint, {INCIDENT_VALUES_SCHEMA}",
    "incident_updates": (
        "update_id bigint, seq bigint, withdrawn boolean, issued_at timestamp_ntz, received_at timestamp_ntz, "
        + INCIDENT_VALUES_SCHEMA
    ),
    "incident_files": "file_id bigint, publisher string, released_on date, content binary",
    "zones": f"zone_id bigint, layer string, population double, polygons {POLYGONS_TYPE}",
    "precincts": f"precinct bigint, population double, polygons {POLYGONS_TYPE}",
    "zone_files": "layer string, shp binary, shx binary, dbf binary, prj string, cpg string",
    "vocabulary": "kind string, term string, lang string, label string, display_pos int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, data_dir, "vocabulary"))
