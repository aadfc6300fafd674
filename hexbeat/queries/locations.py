"""Spatial point pattern queries on incident coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.operators import centres, clusters, repeats, sketches
from hexbeat.queries import inputs
from hexbeat.queries.inputs import LOCATED_INCIDENTS_SQL, MAPPABLE_INCIDENTS_SQL


def _within_distance_sql(metres: int) -> str:
    """Build a SQL predicate that checks whether rows ``a`` and ``b`` are within ``metres`` by haversine distance."""
    haversine = (
        "pow(sin(radians(a.lat - b.lat) / 2), 2)"
        " + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)"
    )
    lat_delta = metres / 100_000
    return f"b.lat BETWEEN a.lat - {lat_delta} AND a.lat + {lat_delta} AND 2 * 6371000 * asin(sqrt({haversine})) <= {metres}"


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact locations where a category recurs on multiple dates, with recurrence interval statistics."""
    return repeats.find_repeat_locations(inputs.load_located_incidents(spark, data_dir))


REPEAT_LOCATIONS_SQL = f"""
    SELECT lon, lat, category, count(*) AS n, count(DISTINCT event_date) AS n_days, min(event_date) AS first_date,
        max(event_date) AS last_date, CAST(min(nullif(gap, 0)) AS INTEGER) AS min_gap_days,
        count(*) FILTER (gap BETWEEN 1 AND 30) AS n_quick
    FROM (
        SELECT *, event_date - lag(event_date) OVER (PARTITION BY lon, lat, category ORDER BY event_date) AS gap
        FROM {LOCATED_INCIDENTS_SQL} WHERE category IS NOT NULL AND event_date IS NOT NULL
    ) GROUP BY ALL HAVING n_days > 1
"""


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count incidents of the same category within 200 metres in the preceding 14 days."""
    return repeats.count_near_repeats(inputs.load_mappable_incidents(spark, data_dir))


NEAR_REPEATS_SQL = f"""
    WITH known AS (SELECT * FROM {MAPPABLE_INCIDENTS_SQL} WHERE category IS NOT NULL AND event_date IS NOT NULL),
    pair AS (
        SELECT a.seq, CAST(gap AS INTEGER) AS gap
        FROM (SELECT *, event_date - CAST(gap AS INTEGER) AS earlier FROM known, range(1, 15) AS gaps(gap)) AS a
        JOIN known AS b ON b.category = a.category AND b.event_date = a.earlier AND {_within_distance_sql(200)}
    )
    SELECT seq, count(gap) AS n_before, min(gap) AS days_since FROM known LEFT JOIN pair USING (seq) GROUP BY 1
"""


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot spots of any shape with DBSCAN, where a core point has at least 30 incidents within 100 metres."""
    return clusters.find_density_clusters(
        inputs.load_mappable_incidents(spark, data_dir)
    )


DENSITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE spot AS (SELECT lon, lat, count(*) AS n, min(seq) AS id FROM {MAPPABLE_INCIDENTS_SQL} GROUP BY ALL),
    near AS MATERIALIZED (SELECT a.id, b.id AS other, b.n FROM spot AS a JOIN spot AS b ON {_within_distance_sql(100)}),
    core AS (SELECT id FROM near GROUP BY 1 HAVING sum(n) >= 30),
    step AS MATERIALIZED (SELECT * FROM near SEMI JOIN core USING (id)),
    reach AS (SELECT id AS origin, id FROM core UNION SELECT origin, other FROM reach JOIN step USING (id))
    SELECT lon, lat, n,
        CASE WHEN id IN (FROM core) THEN 'core' WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
        cluster_id
    FROM spot LEFT JOIN (SELECT id, min(origin) AS cluster_id FROM reach GROUP BY 1) USING (id)
"""


def precinct_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each precinct's incidents, used to place its map marker."""
    return centres.compute_precinct_median_centres(
        inputs.load_mappable_incidents(spark, data_dir)
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's number of distinct locations per month, per year and overall."""
    return sketches.estimate_distinct_locations(
        inputs.load_located_incidents(spark, data_dir)
    )


def approx_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounding box that contains nearly all of each precinct's incidents."""
    return sketches.estimate_map_extent(inputs.load_located_incidents(spark, data_dir))


def approx_heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: locations that account for at least 0.1% of incidents with valid coordinates."""
    return sketches.find_frequent_locations(
        inputs.load_located_incidents(spark, data_dir)
    )


APPROX_HEAVY_LOCATIONS_SQL = f"""
    SELECT lon, lat, count(*) AS n_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total
    FROM {LOCATED_INCIDENTS_SQL} GROUP BY 1, 2 QUALIFY 1000 * n_estimate >= total
"""


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 20 incidents per zone for a dot map."""
    return sketches.sample_map_points(inputs.load_zoned_incidents(spark, data_dir))
