"""Spatial queries based on zone adjacency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexbeat.operators import adjacency
from hexbeat.queries import inputs
from hexbeat.queries.inputs import ZONE_COUNTS_SQL, ZONE_TOTALS_SQL, edges_sql
from hexbeat.sources.tables import read_zones

_LINKS = f"""(
    WITH corner AS (
        SELECT DISTINCT zone_id, layer, x1, y1 FROM {edges_sql("zones", "zone_id")} JOIN zones USING (zone_id)
    )
    SELECT a.zone_id, b.zone_id AS neighbour_id, a.layer = b.layer AS same_layer, CAST(count(*) AS INTEGER) AS n_shared
    FROM corner AS a JOIN corner AS b USING (x1, y1) WHERE a.zone_id != b.zone_id GROUP BY ALL
)"""


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent zones with the incident count of each."""
    return adjacency.compare_neighbour_totals(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_NEIGHBOURS_SQL = f"""
    WITH total AS {ZONE_TOTALS_SQL}
    SELECT zone_id, neighbour_id, n_shared, n, n_neighbour
    FROM {_LINKS} JOIN total USING (zone_id)
    JOIN (SELECT zone_id AS neighbour_id, n AS n_neighbour FROM total) USING (neighbour_id)
"""


def hot_spot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's Getis-Ord Gi* hot spot score within its layer."""
    return adjacency.hot_spot_scores(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )


HOT_SPOT_SCORES_SQL = f"""
    WITH total AS (
        SELECT *, count(*) OVER town AS size, avg(n) OVER town AS mean, stddev_pop(n) OVER town AS spread
        FROM {ZONE_TOTALS_SQL} WINDOW town AS (PARTITION BY layer)
    ), around AS (
        SELECT zone_id, CAST(count(*) AS INTEGER) AS k, CAST(sum(n) AS BIGINT) AS n_local
        FROM (SELECT zone_id, neighbour_id FROM {_LINKS} WHERE same_layer UNION ALL SELECT zone_id, zone_id FROM zones)
        JOIN (SELECT zone_id AS neighbour_id, n FROM total) USING (neighbour_id) GROUP BY 1
    )
    SELECT zone_id, n, k, n_local,
        CASE WHEN spread > 0 AND k < size THEN (n_local - k * mean) / spread / sqrt(k * (size - k) / (size - 1)) END
            AS score
    FROM total JOIN around USING (zone_id)
"""


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation (Moran's I) of zone counts by layer and category."""
    return adjacency.spatial_autocorrelation(
        inputs.counts(spark, data_dir), read_zones(spark, data_dir)
    )


SPATIAL_AUTOCORRELATION_SQL = f"""
    WITH cell AS {ZONE_COUNTS_SQL},
    deviation AS (
        SELECT layer, category, zone_id, coalesce(n, 0) - avg(coalesce(n, 0)) OVER (PARTITION BY layer, category) AS d
        FROM (SELECT DISTINCT layer, category FROM cell JOIN zones USING (zone_id))
        JOIN zones USING (layer) LEFT JOIN cell USING (zone_id, category)
    ), linked AS (
        SELECT a.layer, a.category, count(*) AS n_links, sum(a.d * b.d) AS products
        FROM {_LINKS} AS link JOIN deviation AS a ON a.zone_id = link.zone_id
        JOIN deviation AS b ON b.zone_id = neighbour_id AND b.category = a.category WHERE same_layer GROUP BY ALL
    )
    SELECT layer, category, count(*) AS n_zones, coalesce(any_value(n_links), 0) AS n_links,
        count(*) * any_value(products / linked.n_links) / nullif(sum(d * d), 0) AS morans_i
    FROM deviation LEFT JOIN linked USING (layer, category) GROUP BY 1, 2
"""


def hot_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent zones with above-average counts into connected components."""
    return adjacency.cluster_hot_zones(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )


HOT_ZONE_CLUSTERS_SQL = f"""
    WITH RECURSIVE hot AS (SELECT zone_id, n FROM {ZONE_TOTALS_SQL} QUALIFY n > avg(n) OVER ()),
    link AS MATERIALIZED (SELECT * FROM {_LINKS} WHERE neighbour_id IN (SELECT zone_id FROM hot)),
    reach AS (
        SELECT zone_id AS origin, zone_id FROM hot
        UNION SELECT origin, neighbour_id FROM reach JOIN link USING (zone_id)
    )
    SELECT zone_id, n, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_zones,
        CAST(sum(n) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_n
    FROM hot JOIN reach USING (zone_id) GROUP BY 1, 2
"""


def hops_to_hot_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hop distance to the nearest peak, a zone with over four times the mean count."""
    return adjacency.compute_hops_to_hot_zone(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )


HOPS_TO_HOT_ZONE_SQL = f"""
    WITH RECURSIVE total AS {ZONE_TOTALS_SQL}, link AS MATERIALIZED {_LINKS},
    route(zone_id, hops, peak_id) USING KEY (zone_id) AS (
        SELECT zone_id, 0, zone_id FROM total WHERE n > 4 * (SELECT avg(n) FROM total)
        UNION ALL
        SELECT neighbour_id, min(hops) + 1, min(peak_id) FROM route JOIN link USING (zone_id)
        WHERE neighbour_id NOT IN (SELECT zone_id FROM recurring.route) GROUP BY 1
    )
    SELECT zone_id, n, hops, peak_id FROM total LEFT JOIN route USING (zone_id)
"""


def diffused_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth zone counts by diffusing them to adjacent zones."""
    return adjacency.diffuse_counts(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )
