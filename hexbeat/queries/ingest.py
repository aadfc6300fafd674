"""Ingestion queries for raw CSV releases and shapefiles. Archived files are first staged in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.dates import parse_date
from hexbeat.jobs import ingest
from hexbeat.operators import releases
from hexbeat.plans.lineage import new_scratch_path
from hexbeat.queries import inputs
from hexbeat.queries.inputs import LISTED_CATEGORIES_SQL
from hexbeat.sources import csv_records, shapefiles
from hexbeat.sources.downloads import (
    Downloads,
    scan_download_files,
    key_lines_by_file,
    read_downloads,
)
from hexbeat.sources.replay import land_downloads
from hexbeat.sources.tables import INCIDENT_VALUE_COLUMNS, read_vocabulary
from hexbeat.spatial.shapes import shape_measures


def _load_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    return read_downloads(spark, inputs.stage_downloads(spark, data_dir))


# DuckDB has no Latin-1 decoding function, so decode via JSON Unicode escapes.
_TEXT_RECORDS = r"""(
    WITH file AS (
        SELECT file_id, CAST('"' || replace(CAST(content AS VARCHAR), '\x', '\u00') || '"' AS JSON) ->> '$' AS text
        FROM incident_files
    ), line AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
        FROM (SELECT file_id, [l FOR l IN regexp_split_to_array(text, '\r?\n|\r$') IF l != ''] AS lines FROM file)
    ), record AS (
        SELECT file_id, record_no, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            nullif(if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]), '')
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields FROM line
    ), head AS (
        SELECT file_id, fields AS header FROM record
        WHERE record_no = 0 AND list_has_all(fields, ['CATEGORIE', 'DATE', 'QUART', 'PDQ', 'LONG', 'LAT'])
    )
    SELECT file_id, record_no, (len(fields) = len(header)) IS TRUE AS well_formed,
        fields[list_position(header, 'CATEGORIE')] AS category, fields[list_position(header, 'DATE')] AS date_text,
        fields[list_position(header, 'QUART')] AS shift, fields[list_position(header, 'PDQ')] AS precinct,
        fields[list_position(header, 'LONG')] AS lon, fields[list_position(header, 'LAT')] AS lat,
        if(date_text SIMILAR TO '\d{4}-\d\d-\d\d' AND date_text >= '0001', TRY_CAST(date_text AS DATE), NULL)
            AS event_date
    FROM record JOIN head USING (file_id)
)"""
_NUMBER = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
READABLE_FILES = f"(SELECT * EXCLUDE (content) FROM incident_files SEMI JOIN {_TEXT_RECORDS} USING (file_id))"
SOUND_RECORDS = f"""(
    SELECT file_id, record_no, category, event_date, shift,
        if(precinct SIMILAR TO '[+-]?[0-9]+', TRY_CAST(precinct AS BIGINT), NULL) AS precinct,
        if(lon SIMILAR TO {_NUMBER} AND isfinite(TRY_CAST(lon AS DOUBLE)), TRY_CAST(lon AS DOUBLE), NULL) AS lon,
        if(lat SIMILAR TO {_NUMBER} AND isfinite(TRY_CAST(lat AS DOUBLE)), TRY_CAST(lat AS DOUBLE), NULL) AS lat
    FROM {_TEXT_RECORDS} WHERE record_no > 0 AND well_formed AND (date_text IS NULL OR event_date IS NOT NULL)
)"""


def incident_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of all CSV files into typed incidents, with their source file ID and record number."""
    incidents_df = csv_records.read_incident_csv(
        spark, inputs.stage_downloads(spark, data_dir)
    )
    file_id_expr = (
        "bigint(substring_index(substring_index(seq.file, '/', -1), '_', 1)) AS file_id"
    )
    return incidents_df.selectExpr(
        file_id_expr, "seq.record_no", *INCIDENT_VALUE_COLUMNS
    )


INCIDENT_CSV_SCAN_SQL = f"SELECT * FROM {SOUND_RECORDS}"


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed date (null if invalid) and occurrence count."""
    landing_dir = inputs.stage_downloads(spark, data_dir)
    lines_df = key_lines_by_file(
        csv_records.read_text_lines(spark.read, landing_dir),
        scan_download_files(spark, landing_dir),
    )
    records_df = csv_records.extract_raw_records(
        lines_df, csv_records.compute_split_metadata(lines_df)
    ).filter("readable AND well_formed")
    date_counts_df = records_df.groupBy(F.col("event_date").alias("date_text")).agg(
        F.count("*").alias("n")
    )
    return date_counts_df.select(
        "date_text",
        parse_date(F.col("date_text"), strict=False).alias("event_date"),
        "n",
    )


PARSE_DATES_SQL = f"""
    SELECT date_text, event_date, count(*) AS n FROM {_TEXT_RECORDS} WHERE well_formed AND record_no > 0 GROUP BY ALL
"""


def incident_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files and return the stored and quarantined records. An unreadable file yields one row."""
    store = ingest.ingest_downloads(
        spark,
        inputs.stage_downloads(spark, data_dir),
        new_scratch_path(spark, "records"),
    )
    valid_df = store.read(ingest.RECORDS).selectExpr(
        "file_id", "record_no", "'ok' AS status", *INCIDENT_VALUE_COLUMNS
    )
    quarantined_df = store.read(ingest.QUARANTINED_RECORDS).filter(
        "status != 'bad_file' OR record_no = 0"
    )
    return valid_df.unionByName(quarantined_df.drop("raw"), allowMissingColumns=True)


INCIDENT_CSV_INGEST_SQL = f"""
    SELECT file_id, record_no, 'ok' AS status, * EXCLUDE (file_id, record_no) FROM {SOUND_RECORDS}
    UNION ALL BY NAME
    SELECT file_id, record_no, if(well_formed, 'bad_date', 'bad_fields') AS status FROM {_TEXT_RECORDS}
    WHERE record_no > 0 AND (NOT well_formed OR (date_text IS NOT NULL AND event_date IS NULL))
    UNION ALL BY NAME
    SELECT file_id, 0 AS record_no, 'bad_file' AS status FROM incident_files ANTI JOIN {READABLE_FILES} USING (file_id)
"""


def release_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a store after each batch of files lands, and return each publisher's latest readable release."""
    landing_dir = new_scratch_path(spark, "downloads")
    store_dir = new_scratch_path(spark, "releases")
    for batch_df in inputs.split_into_batches(spark, data_dir, "incident_files"):
        land_downloads(batch_df, landing_dir)
        store = ingest.refresh_releases(spark, landing_dir, store_dir)
    return store.read(ingest.CURRENT_RECORDS)


RELEASE_REFRESH_SQL = f"""
    SELECT publisher, file_id, released_on, * EXCLUDE (publisher, file_id, released_on)
    FROM (SELECT DISTINCT ON (publisher) * FROM {READABLE_FILES} ORDER BY released_on DESC, file_id DESC)
    JOIN {SOUND_RECORDS} USING (file_id)
"""


def release_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each download for data quality issues that would break the report."""
    return releases.validate_releases(
        _load_downloads(spark, data_dir), read_vocabulary(spark, data_dir)
    )


RELEASE_VALIDATION_SQL = f"""
    WITH checked AS (
        SELECT file_id, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status != 'ok') AS n_rejected,
            count(*) FILTER (status = 'ok' AND (lat > 45 AND lon < -70) IS NOT TRUE) AS n_unlocated,
            count(DISTINCT category) AS n_categories,
            count(DISTINCT category) FILTER (display_pos IS NULL) AS n_unknown,
            max(event_date) AS latest_date, arg_max(event_date, record_no) AS last_row_date,
            count(*) FILTER (event_date < reached) = 0 AS date_sorted
        FROM {READABLE_FILES} LEFT JOIN (
            SELECT *, max(event_date) OVER (PARTITION BY file_id ORDER BY record_no) AS reached
            FROM ({INCIDENT_CSV_INGEST_SQL})
        ) USING (file_id) LEFT JOIN {LISTED_CATEGORIES_SQL} USING (category) GROUP BY 1
    )
    SELECT file_id, n_ok IS NOT NULL AS readable, checked.* EXCLUDE (file_id)
    FROM incident_files LEFT JOIN checked USING (file_id)
"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed between each publisher's consecutive releases."""
    return releases.release_diff(_load_downloads(spark, data_dir))


_RELEASES = f"(SELECT publisher, released_on, max(file_id) AS file_id FROM {READABLE_FILES} GROUP BY ALL)"
RELEASE_DIFF_SQL = f"""
    WITH step AS (
        SELECT publisher, released_on, file_id AS later,
            lag(file_id) OVER (PARTITION BY publisher ORDER BY released_on) AS earlier
        FROM {_RELEASES} QUALIFY earlier IS NOT NULL
    )
    SELECT publisher, released_on, category, event_date, shift, precinct, lon, lat,
        count(*) FILTER (file_id = earlier) AS n_before, count(*) FILTER (file_id = later) AS n_after
    FROM (SELECT *, unnest([earlier, later]) AS file_id FROM step) JOIN {SOUND_RECORDS} USING (file_id)
    GROUP BY ALL HAVING n_before != n_after
"""


def series_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest values of monthly counts restated since they were first published."""
    return releases.series_restatement(_load_downloads(spark, data_dir))


SERIES_RESTATEMENT_SQL = f"""
    WITH record AS (SELECT *, last_day(event_date) AS month_end FROM {SOUND_RECORDS} JOIN {_RELEASES} USING (file_id)),
    coverage AS (
        SELECT publisher, month_end, min(released_on) AS first_released_on, max(released_on) AS last_released_on
        FROM (SELECT DISTINCT publisher, month_end FROM record)
        JOIN (SELECT publisher, released_on, max(event_date) AS latest FROM record GROUP BY ALL) USING (publisher)
        WHERE month_end <= latest GROUP BY ALL
    )
    SELECT publisher, category, month_end, first_released_on,
        count(*) FILTER (released_on = first_released_on) AS n_first,
        count(*) FILTER (released_on = last_released_on) AS n_latest
    FROM record JOIN coverage USING (publisher, month_end)
    JOIN (SELECT publisher, max(released_on) AS last_released_on FROM {_RELEASES} GROUP BY 1)
        USING (publisher, last_released_on)
    WHERE category IS NOT NULL GROUP BY ALL HAVING n_first != n_latest
"""


def _load_layer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df, _ = shapefiles.zone_layer_scan(
        shapefiles.read_layer_files(spark, inputs.stage_layers(spark, data_dir))
    )
    return records_df


def zone_layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable shapefiles, with size metrics for each geometry."""
    return (
        _load_layer_records(spark, data_dir)
        .withColumns(shape_measures())
        .drop("polygons")
    )


def zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zone IDs to the shapefile records."""
    return shapefiles.assign_zone_ids(
        _load_layer_records(spark, data_dir).drop("name", "polygons")
    )


def zone_layer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all shapefiles into one zone table and summarize each zone. A quarantined layer yields one row."""
    store = ingest.ingest_layers(
        spark, inputs.stage_layers(spark, data_dir), new_scratch_path(spark, "zones")
    )
    valid_df = store.read(ingest.ZONES).selectExpr(
        "layer",
        "record_no",
        "'ok' AS status",
        "zone_id",
        "population",
        "name",
        "polygons",
    )
    quarantined_df = store.read(ingest.QUARANTINED_LAYERS).selectExpr(
        "layer", "-1L AS record_no", "status"
    )
    return (
        valid_df.withColumns(shape_measures())
        .drop("polygons")
        .unionByName(quarantined_df, allowMissingColumns=True)
    )
