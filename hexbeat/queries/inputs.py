"""Intermediate tables shared by many queries, with their equivalent SQL definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.functions.positions import MAPPABLE_AREA
from hexbeat.operators import periods, zones
from hexbeat.plans.lineage import new_scratch_path
from hexbeat.sources.replay import land_downloads, land_layers, successive_batches
from hexbeat.sources.tables import read_incidents, read_table, read_zones

# Number of batches used to replay a table: one for the initial load and one for an incremental merge.
NUM_REPLAY_BATCHES = 2
# SQL expressions that give the original arrival order of each table's rows.
ARRIVAL_ORDER_EXPRS = {
    "incidents": "seq",
    "incident_updates": "unix_date(date(received_at))",
    "incident_files": "unix_date(released_on)",
}

IS_LOCATED_SQL = "(lat > 45 AND lon < -70 AND isfinite(lat) AND isfinite(lon))"
LISTED_CATEGORIES_SQL = "(SELECT DISTINCT term AS category, display_pos FROM vocabulary WHERE kind = 'category')"
LANGUAGES_SQL = "(SELECT DISTINCT lang FROM vocabulary)"


def split_into_batches(
    spark: SparkSession, data_dir: str, table: str
) -> list[DataFrame]:
    """Split a table into batches in arrival order."""
    return successive_batches(
        read_table(spark, data_dir, table),
        ARRIVAL_ORDER_EXPRS[table],
        NUM_REPLAY_BATCHES,
    )


def stage_downloads(spark: SparkSession, data_dir: str) -> str:
    """Write all archived CSV downloads to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "downloads")
    land_downloads(read_table(spark, data_dir, "incident_files"), landing_dir)
    return landing_dir


def stage_layers(spark: SparkSession, data_dir: str) -> str:
    """Write all archived shapefiles to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "layers")
    land_layers(read_table(spark, data_dir, "zone_files"), landing_dir)
    return landing_dir


def load_located_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.filter_valid_coordinates(read_incidents(spark, data_dir))


LOCATED_INCIDENTS_SQL = f"(SELECT * FROM incidents WHERE {IS_LOCATED_SQL})"


def load_mappable_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.filter_valid_coordinates(
        read_incidents(spark, data_dir), MAPPABLE_AREA
    )


MAPPABLE_INCIDENTS_SQL = (
    f"(SELECT * FROM {LOCATED_INCIDENTS_SQL} WHERE lat <= 85 AND lon >= -180)"
)


def edges_sql(shapes: str, key: str) -> str:
    return f"""(
        SELECT {key}, tail[1] AS x1, tail[2] AS y1, head[1] AS x2, head[2] AS y2
        FROM (
            SELECT {key}, unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head
            FROM (SELECT {key}, unnest(flatten(polygons)) AS ring FROM {shapes})
        )
    )"""


def ray_casting_sql(points: str, shapes: str = "zones", key: str = "zone_id") -> str:
    """Build point-in-polygon SQL with ``on_ring`` and ``inside`` flags for each point in a shape's bounding box."""
    return f"""(
        WITH edge AS {edges_sql(shapes, key)},
        box AS (
            SELECT {key}, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north,
                unnest(generate_series(floor(south * 100)::BIGINT, floor(north * 100)::BIGINT)) AS band
            FROM edge GROUP BY 1
        ), tested AS (
            SELECT *, (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1) AS side
            FROM (SELECT DISTINCT lon, lat FROM {points})
            JOIN box ON band = floor(lat * 100) AND lon BETWEEN west AND east AND lat BETWEEN south AND north
            JOIN edge USING ({key})
            WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
        )
        SELECT lon, lat, {key},
            bool_or(side = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
            count(*) FILTER ((y1 > lat) != (y2 > lat) AND (side > 0) = (y2 > y1)) % 2 = 1 AND NOT on_ring AS inside
        FROM tested GROUP BY 1, 2, 3
    )"""


def assign_zones_sql(points: str) -> str:
    return f"""(
        SELECT point.*, zone_id FROM {points} AS point JOIN {ray_casting_sql(points)} USING (lon, lat) WHERE inside
    )"""


def load_zoned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.assign_zones(
        read_incidents(spark, data_dir), read_zones(spark, data_dir)
    )


ZONED_INCIDENTS_SQL = assign_zones_sql(LOCATED_INCIDENTS_SQL)


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.count_by_zone_category(load_zoned_incidents(spark, data_dir))


ZONE_COUNTS_SQL = f"(SELECT zone_id, category, count(*) AS n FROM {ZONED_INCIDENTS_SQL} WHERE category IS NOT NULL GROUP BY ALL)"


def load_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.compute_zone_totals(
        load_zoned_incidents(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_TOTALS_SQL = f"""(
    SELECT zone_id, layer, population, count(seq) AS n FROM zones LEFT JOIN {ZONED_INCIDENTS_SQL} USING (zone_id) GROUP BY ALL
)"""


def load_complete_months(spark: SparkSession, data_dir: str) -> range:
    return periods.get_date_span(read_incidents(spark, data_dir)).complete_months


ALL_DAYS_SQL = """(
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day FROM incidents
)"""
FULL_MONTHS = f"""(
    SELECT day AS month_end, row_number() OVER (ORDER BY day) - 1 AS t FROM {ALL_DAYS_SQL} WHERE day = last_day(day)
)"""


def round_half_even_sql(expr: str, decimals: int = 1) -> str:
    return f"round_even(({expr}) * {10**decimals}, 0) / {10**decimals}"


def week_end_sql(date_expr: str) -> str:
    return f"({date_expr} + CAST(7 - isodow({date_expr}) AS INTEGER))"


ALL_WEEKS_SQL = (
    f"(SELECT DISTINCT {week_end_sql('day')} AS week_end FROM {ALL_DAYS_SQL})"
)


def label_sql(kind: str) -> str:
    """Build SQL that looks up the label for column ``kind`` in ``languages.lang``, falling back to the raw value."""
    condition = f"v.kind = '{kind}' AND v.term = {kind} AND v.lang = languages.lang"
    return f"coalesce((SELECT v.label FROM vocabulary AS v WHERE {condition}), {kind})"


def localized_date_sql(date_expr: str) -> str:
    french_months = "string_split('janvier février mars avril mai juin juillet août septembre octobre novembre décembre', ' ')"
    french_date = f"strftime({date_expr}, '%d ') || {french_months}[month({date_expr})] || strftime({date_expr}, ' %Y')"
    return f"CASE lang WHEN 'fr' THEN {french_date} ELSE strftime({date_expr}, '%B %d, %Y') END"
