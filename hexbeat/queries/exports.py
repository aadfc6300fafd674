"""Queries that publish export files and read them back as flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.dates import date_literal
from hexbeat.jobs import exports, ingest, report, town_reports, zone_tables
from hexbeat.operators import features, hexagons, payloads, rasters, tiles
from hexbeat.plans.lineage import new_scratch_path
from hexbeat.queries import inputs
from hexbeat.queries.changes import SIGNIFICANT_CHANGES_SQL, significant_changes
from hexbeat.queries.charts import (
    CATEGORY_LIST_SQL,
    MONTHLY_SERIES_SQL,
    PERIOD_AVERAGES_SQL,
    SHIFT_SHARES_SQL,
    WEEKLY_SERIES_SQL,
)
from hexbeat.queries.inputs import (
    ZONE_COUNTS_SQL,
    ALL_WEEKS_SQL,
    FULL_MONTHS,
    LANGUAGES_SQL,
    LOCATED_INCIDENTS_SQL,
    MAPPABLE_INCIDENTS_SQL,
    label_sql,
    localized_date_sql,
)
from hexbeat.queries.maps import LEGEND_RANGE_SQL, ZONE_MEANS_SQL
from hexbeat.sources.replay import land_downloads
from hexbeat.sources.tables import (
    read_incidents,
    read_table,
    read_vocabulary,
    read_zones,
)
from hexbeat.storage.store import Store

# Zoom levels from the world view down to street level.
TILESET_ZOOMS = range(15)


def localized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report end to end from raw CSV releases and shapefiles, and return its metrics in each language."""
    landing_dirs = inputs.stage_downloads(spark, data_dir), inputs.stage_layers(
        spark, data_dir
    )
    run_dir = report.run_report(
        spark,
        *landing_dirs,
        read_vocabulary(spark, data_dir),
        new_scratch_path(spark, "report"),
    )
    return report.read_facts(spark, run_dir)


def report_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate report for each town from its own releases and layer, and return all metrics."""
    landing_dirs = inputs.stage_downloads(spark, data_dir), inputs.stage_layers(
        spark, data_dir
    )
    vocabulary = read_vocabulary(spark, data_dir)
    output_dir = new_scratch_path(spark, "towns")
    return town_reports.read_town_facts(
        spark,
        town_reports.run_town_reports(spark, *landing_dirs, vocabulary, output_dir),
    )


def report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published metrics changed by the releases on the latest release date, for a corrections notice."""
    files_df = read_table(spark, data_dir, "incident_files")
    vocabulary = read_vocabulary(spark, data_dir)
    is_latest = F.col("released_on") == date_literal(
        files_df.agg(F.max("released_on")).first()[0]
    )
    landing_dir = new_scratch_path(spark, "downloads")
    output_dir = new_scratch_path(spark, "report")
    layers_dir = inputs.stage_layers(spark, data_dir)
    snapshots = []
    layers = report.Layers(spark, layers_dir, output_dir)
    for batch_df in (files_df.filter(~is_latest), files_df.filter(is_latest)):
        land_downloads(batch_df, landing_dir)
        run_dir = report.run_report(
            spark, landing_dir, layers_dir, vocabulary, output_dir, layers=layers
        )
        facts_df = report.read_facts(spark, run_dir)
        is_empty = Store(spark, f"{output_dir}/incidents").is_empty(
            ingest.CURRENT_RECORDS
        )
        snapshots.append(facts_df.limit(0) if is_empty else facts_df)
    changes_df = report.changed_facts(*snapshots)
    export_dir = exports.publish_table(changes_df, f"{output_dir}/corrections", "lang")
    return (
        spark.read.schema(report.CORRECTIONS_SCHEMA)
        .parquet(export_dir)
        .select(*changes_df.columns)
    )


def site_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the site after each batch lands, and return the counts and changes served from its stable path."""
    landing_dir = new_scratch_path(spark, "downloads")
    output_dir = new_scratch_path(spark, "site")
    layers_dir = inputs.stage_layers(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    for batch_df in inputs.split_into_batches(spark, data_dir, "incident_files"):
        land_downloads(batch_df, landing_dir)
        report.run_report(spark, landing_dir, layers_dir, vocabulary, output_dir)
    return report.read_site(spark, f"{output_dir}/report")


def zone_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export zone counts and significant changes as wide tables in each language, with one column per category."""
    metric_dfs = inputs.counts(spark, data_dir), significant_changes(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    export_dir = zone_tables.publish_zone_tables(
        *metric_dfs, zones_df, vocabulary, new_scratch_path(spark, "tables")
    )
    return zone_tables.read_zone_tables(spark, export_dir)


def hex_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hexagon layer covering the precincts, with population apportioned by area."""
    layer_df = hexagons.build_hexagon_layer(read_table(spark, data_dir, "precincts"))
    published_df = spark.read.parquet(
        exports.publish_table(layer_df, new_scratch_path(spark, "hexagons"))
    )
    return published_df.select(
        "zone_id", "q", "r", "n_precincts", "land_area", "population"
    )


def _build_zone_features(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    zones_df = read_zones(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    return features.build_zone_features(
        inputs.counts(spark, data_dir), zones_df, vocabulary, keep=keep
    )


def zone_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each zone as a GeoJSON Feature in each language, with its counts per category."""
    export_dir = exports.publish_text(
        _build_zone_features(spark, data_dir), new_scratch_path(spark, "map")
    )
    return exports.read_zone_map(spark, export_dir)


ZONE_MAP_EXPORT_SQL = f"""
    WITH cell AS {ZONE_COUNTS_SQL},
    property AS (
        SELECT lang, category, {label_sql("category")} AS label
        FROM (SELECT DISTINCT category FROM cell), {LANGUAGES_SQL} AS languages
    ), feature AS (
        SELECT zone_id, CAST(coalesce(len(flatten(flatten(polygons))), 0) AS INTEGER) AS n_vertices FROM zones
    )
    SELECT lang, CAST(zone_id AS VARCHAR) AS feature_id, label, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, n_vertices
    FROM feature CROSS JOIN property LEFT JOIN cell USING (zone_id, category) GROUP BY ALL
"""


def zone_map_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone map as FeatureCollection files, for tools that cannot read newline-delimited GeoJSON."""
    collections_df = features.build_feature_collections(
        _build_zone_features(spark, data_dir, "layer", "zone_id")
    )
    export_dir = exports.publish_collections(
        collections_df, new_scratch_path(spark, "map")
    )
    return exports.read_zone_collections(spark, export_dir)


ZONE_MAP_COLLECTIONS_SQL = ZONE_MAP_EXPORT_SQL


def change_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a GeoJSON map of the zones with a significant increase or decrease in any category."""
    features_df = features.build_change_features(
        significant_changes(spark, data_dir), read_zones(spark, data_dir)
    )
    export_dir = exports.publish_text(features_df, new_scratch_path(spark, "changes"))
    return exports.read_change_map(spark, export_dir).drop("lang")


CHANGE_MAP_EXPORT_SQL = f"""
    WITH flag AS ({SIGNIFICANT_CHANGES_SQL})
    SELECT CAST(zone_id AS VARCHAR) AS feature_id, category, coalesce(pct_change, 0) AS pct_change
    FROM (SELECT DISTINCT zone_id FROM flag) CROSS JOIN (SELECT DISTINCT category FROM flag)
    LEFT JOIN flag USING (zone_id, category)
"""


def localized_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each incident with valid coordinates as a GeoJSON point in each language."""
    vocabulary = read_vocabulary(spark, data_dir)
    points_df = features.build_point_features(
        inputs.load_located_incidents(spark, data_dir), vocabulary
    )
    export_dir = exports.publish_compressed(
        points_df, vocabulary.languages, new_scratch_path(spark, "points")
    )
    return exports.read_points(spark, export_dir)


LOCALIZED_POINT_EXPORT_SQL = f"""
    SELECT lang, seq, lon, lat, {label_sql("category")} AS category_label, {label_sql("shift")} AS shift_label,
        strftime(event_date, '%Y-%m-%d') AS iso_date, {localized_date_sql("event_date")} AS local_date
    FROM {LOCATED_INCIDENTS_SQL}, {LANGUAGES_SQL} AS languages
"""


def series_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly line chart payload in each language."""
    payload_df = payloads.build_series_payload(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return exports.read_series(
        spark, exports.publish_text(payload_df, new_scratch_path(spark, "series"))
    )


_GRAPHS = """(
    SELECT lang, display_pos AS graph_pos, label AS title, term AS category FROM vocabulary WHERE kind = 'category'
)"""
SERIES_PAYLOAD_SQL = f"""
    SELECT lang, graph_pos, title, strftime(month_end, '%Y-%m-%d') AS month_end, coalesce(n, 0) AS n,
        coalesce(per_week, 0) AS average_week, coalesce(per_month, 0) AS average_month
    FROM {_GRAPHS} CROSS JOIN {FULL_MONTHS}
    LEFT JOIN ({MONTHLY_SERIES_SQL}) USING (category, month_end) LEFT JOIN ({PERIOD_AVERAGES_SQL}) USING (category)
"""


def weekly_series_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly line chart payload in each language."""
    payload_df = payloads.build_series_payload(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir), "week"
    )
    return exports.read_series(
        spark,
        exports.publish_text(payload_df, new_scratch_path(spark, "series")),
        "week",
    )


WEEKLY_SERIES_PAYLOAD_SQL = f"""
    SELECT lang, graph_pos, title, strftime(week_end, '%Y-%m-%d') AS week_end, coalesce(n, 0) AS n,
        coalesce(per_week, 0) AS average_week, coalesce(per_month, 0) AS average_month
    FROM {_GRAPHS} CROSS JOIN {ALL_WEEKS_SQL}
    LEFT JOIN ({WEEKLY_SERIES_SQL}) USING (category, week_end) LEFT JOIN ({PERIOD_AVERAGES_SQL}) USING (category)
"""


def share_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pie chart payload in each language."""
    payload_df = payloads.build_share_payload(
        read_incidents(spark, data_dir), read_vocabulary(spark, data_dir)
    )
    return exports.read_shares(
        spark, exports.publish_text(payload_df, new_scratch_path(spark, "shares"))
    )


SHARE_PAYLOAD_SQL = f"""
    SELECT lang, graph_pos, display_pos AS shift_pos, title, label AS shift_label,
        CASE term WHEN 'jour' THEN jour WHEN 'soir' THEN soir ELSE nuit END AS share
    FROM {_GRAPHS} JOIN vocabulary USING (lang) LEFT JOIN ({SHIFT_SHARES_SQL}) USING (category) WHERE kind = 'shift'
"""


def summary_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the map summary payload in each language."""
    incidents_df = read_incidents(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    counts_df = inputs.counts(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    payload_df = payloads.build_summary_payload(
        incidents_df, counts_df, zones_df, vocabulary
    )
    export_dir = exports.publish_text(payload_df, new_scratch_path(spark, "summary"))
    return exports.read_summary(spark, export_dir).drop("category")


SUMMARY_PAYLOAD_SQL = f"""
    SELECT lang, list_pos, {label_sql("category")} AS label, mean_per_hex, legend_max, legend_min,
        {localized_date_sql("latest")} AS latest_date
    FROM ({CATEGORY_LIST_SQL}) LEFT JOIN ({ZONE_MEANS_SQL}) USING (category),
        ({LEGEND_RANGE_SQL}), (SELECT max(event_date) AS latest FROM incidents), {LANGUAGES_SQL} AS languages
"""


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the incidents as an archive sorted by date, so a date range can be read without a full scan."""
    export_dir = exports.publish_archive(
        read_incidents(spark, data_dir), new_scratch_path(spark, "archive")
    )
    return exports.read_archive(spark, export_dir)


SORT_BY_DATE_SQL = """
    SELECT seq, row_number() OVER (ORDER BY event_date NULLS LAST, seq) AS sort_pos, * EXCLUDE (seq) FROM incidents
"""


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a tile pyramid of incident counts per web map tile, from the world view down to street level."""
    pyramid_df = rasters.count_by_map_tile(
        inputs.load_mappable_incidents(spark, data_dir)
    )
    export_dir = exports.publish_table(
        pyramid_df, new_scratch_path(spark, "pyramid"), "zoom"
    )
    return (
        spark.read.schema(pyramid_df.schema)
        .parquet(export_dir)
        .select(*pyramid_df.columns)
    )


MAP_TILE_COUNTS_SQL = f"""
    SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * pow(2, z)) AS INTEGER) AS tile_x,
        CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, z)) AS INTEGER) AS tile_y,
        category, count(*) AS n
    FROM {MAPPABLE_INCIDENTS_SQL}, range(17) AS zooms(z) WHERE category IS NOT NULL GROUP BY ALL
"""


def vector_tileset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export zones and their counts as vector tiles per language and zoom; return one row per file with its size."""
    zones_df = read_zones(spark, data_dir)
    vocabulary = read_vocabulary(spark, data_dir)
    tiles_df = tiles.build_vector_tiles(
        inputs.counts(spark, data_dir), zones_df, vocabulary, TILESET_ZOOMS
    )
    return exports.read_tile_index(
        spark, exports.publish_tileset(tiles_df, new_scratch_path(spark, "tileset"))
    )
