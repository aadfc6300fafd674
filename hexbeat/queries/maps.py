"""Queries that aggregate incidents by zone and grid cell for maps and their legends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexbeat.functions.geojson import shape_geometry
from hexbeat.functions.numbers import round_half_even
from hexbeat.operators import features, legends, rasters, shifts, zone_series, zones
from hexbeat.queries import inputs
from hexbeat.queries.inputs import (
    ZONE_COUNTS_SQL,
    FULL_MONTHS,
    LISTED_CATEGORIES_SQL,
    LOCATED_INCIDENTS_SQL,
    MAPPABLE_INCIDENTS_SQL,
    ZONE_TOTALS_SQL,
    ZONED_INCIDENTS_SQL,
    edges_sql,
    round_half_even_sql,
)
from hexbeat.sources.tables import read_incidents, read_vocabulary, read_zones


def point_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's location as a WGS 84 point in (longitude, latitude) order."""
    return zones.add_point_geometry(read_incidents(spark, data_dir)).select(
        "seq", "geometry.*"
    )


POINT_GEOMETRY_SQL = "SELECT seq, lon AS x, lat AS y, 4326 AS srid FROM incidents"


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that have valid coordinates."""
    return inputs.load_located_incidents(spark, data_dir)


VALID_COORDINATES_SQL = f"SELECT * FROM {LOCATED_INCIDENTS_SQL}"


def point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each incident to every zone that contains it."""
    zoned_df = inputs.load_zoned_incidents(spark, data_dir)
    return zoned_df.select("seq", "zone_id", *zoned_df.drop("seq", "zone_id").columns)


POINT_IN_ZONE_SQL = (
    f"SELECT seq, zone_id, * EXCLUDE (seq, zone_id) FROM {ZONED_INCIDENTS_SQL}"
)


def zone_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by zone and category, omitting pairs with no incidents."""
    return inputs.counts(spark, data_dir)


ZONE_CATEGORY_COUNTS_SQL = f"SELECT * FROM {ZONE_COUNTS_SQL}"


def zone_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts to one row per non-empty zone and one column per listed category; missing pairs are null."""
    return zones.pivot_listed_counts(
        inputs.counts(spark, data_dir), read_vocabulary(spark, data_dir)
    )


ZONE_COUNT_MATRIX_SQL = f"""
    SELECT zone_id,
        {", ".join(f"CAST(sum(n) FILTER (display_pos = {position}) AS BIGINT) AS n_{position}" for position in range(1, 7))},
        CAST(sum(n) FILTER (display_pos IS NULL) AS BIGINT) AS n_other
    FROM {ZONE_COUNTS_SQL} LEFT JOIN {LISTED_CATEGORIES_SQL} USING (category) GROUP BY 1
"""


def dense_zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map's count matrix: a count per listed category for every zone, including empty zones."""
    return zones.densify_zone_matrix(
        zone_count_matrix(spark, data_dir), read_zones(spark, data_dir)
    )


DENSE_ZONE_MATRIX_SQL = f"""
    SELECT zone_id, coalesce(COLUMNS('^n_'), 0) FROM zones LEFT JOIN ({ZONE_COUNT_MATRIX_SQL}) USING (zone_id)
"""


def fill_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the count matrix for mapping software: cast IDs to strings and fill null counts with 0."""
    return zones.fill_and_cast(zone_count_matrix(spark, data_dir))


FILL_AND_CAST_SQL = f"""
    SELECT CAST(zone_id AS VARCHAR) AS zone_id, coalesce(COLUMNS('^n_'), 0) FROM ({ZONE_COUNT_MATRIX_SQL})
"""


def _build_zone_count_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.attach_zone_geometry(
        dense_zone_matrix(spark, data_dir), read_zones(spark, data_dir)
    )


def attach_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's counts with its GeoJSON geometry."""
    return (
        _build_zone_count_layer(spark, data_dir)
        .withColumn("geometry", shape_geometry(F.col("polygons")))
        .drop("polygons")
    )


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone as a GeoJSON Feature with its counts as properties."""
    return features.to_geojson_features(_build_zone_count_layer(spark, data_dir))


def empty_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones in which no incident of any category fell."""
    return zones.find_empty_zones(
        inputs.counts(spark, data_dir), read_zones(spark, data_dir)
    )


EMPTY_ZONES_SQL = f"""
    SELECT zone_id, layer, population, polygons IS NOT NULL AS has_shape FROM zones ANTI JOIN {ZONE_COUNTS_SQL} USING (zone_id)
"""


def zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean count per zone for each category."""
    return zones.compute_zone_means(
        inputs.counts(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_MEANS_SQL = f"""
    SELECT category, {round_half_even_sql("sum(n) / (SELECT count(*) FROM zones)")} AS mean_per_hex FROM {ZONE_COUNTS_SQL} GROUP BY 1
"""


def legend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of the map's colour scale."""
    return zones.compute_legend_range(inputs.counts(spark, data_dir))


LEGEND_RANGE_SQL = f"SELECT coalesce(max(n), 0) AS legend_max, min(n) AS legend_min FROM {ZONE_COUNTS_SQL}"


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of its zone, rounded half to even at three decimals like all published ratios."""
    share = F.col("n") / F.sum("n").over(Window.partitionBy("zone_id"))
    return inputs.counts(spark, data_dir).withColumn("share", round_half_even(share, 3))


ROUND_MEASURES_SQL = f"SELECT *, {round_half_even_sql('n / sum(n) OVER (PARTITION BY zone_id)', 3)} AS share FROM {ZONE_COUNTS_SQL}"


def layer_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean counts and legend ranges by layer (town) and category."""
    return zones.summarize_layers(
        inputs.counts(spark, data_dir), read_zones(spark, data_dir)
    )


LAYER_SUMMARIES_SQL = f"""
    SELECT layer, category, n_zones, count(*) AS n_hit, CAST(sum(n) AS BIGINT) AS total,
        {round_half_even_sql("sum(n) / n_zones")} AS mean_per_hex, max(n) AS legend_max, min(n) AS legend_min
    FROM {ZONE_COUNTS_SQL} JOIN (SELECT *, count(*) OVER (PARTITION BY layer) AS n_zones FROM zones) USING (zone_id)
    GROUP BY 1, 2, 3
"""


def zone_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's incident rate per 1,000 residents and per square kilometre."""
    return zones.compute_zone_rates(
        inputs.load_zone_totals(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_RATES_SQL = f"""
    WITH triangle AS (
        SELECT *, min(x1) OVER shape AS x0, min(y1) OVER shape AS y0,
            ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS area
        FROM {edges_sql("zones", "zone_id")} WINDOW shape AS (PARTITION BY zone_id)
    ), measured AS (
        SELECT zone_id, sum(area * (x0 + x1 + x2) / 3) / sum(area) AS centre_lon,
            sum(area * (y0 + y1 + y2) / 3) / sum(area) AS centre_lat,
            sum(area) * pow(111.195, 2) * cos(radians(centre_lat)) AS area_km2
        FROM triangle GROUP BY 1
    )
    SELECT zone_id, n, CASE WHEN population > 0 AND isfinite(population) THEN 1000 * n / population END AS per_1000,
        centre_lon, centre_lat, area_km2, n / area_km2 AS per_km2
    FROM {ZONE_TOTALS_SQL} LEFT JOIN measured USING (zone_id)
"""


def zone_shift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of incidents in each shift by zone and category, for map pop-ups."""
    return shifts.compute_zone_shift_shares(
        inputs.load_zoned_incidents(spark, data_dir)
    )


ZONE_SHIFT_SHARES_SQL = f"""
    SELECT zone_id, category, count(*) AS n,
        100 * count(*) FILTER (shift = 'jour') / n AS pct_jour,
        100 * count(*) FILTER (shift = 'soir') / n AS pct_soir,
        100 * count(*) FILTER (shift = 'nuit') / n AS pct_nuit,
        CASE greatest(pct_jour, pct_soir, pct_nuit) WHEN pct_jour THEN 'jour' WHEN pct_soir THEN 'soir' ELSE 'nuit' END
            AS main_shift
    FROM {ZONED_INCIDENTS_SQL} WHERE category IS NOT NULL AND shift IN ('jour', 'soir', 'nuit') GROUP BY 1, 2
"""


def zone_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly counts and rolling 12-month totals, for a map with a time slider."""
    months = inputs.load_complete_months(spark, data_dir)
    return zone_series.build_zone_month_series(
        inputs.load_zoned_incidents(spark, data_dir),
        read_zones(spark, data_dir),
        months,
    )


ZONE_MONTH_SERIES_SQL = f"""
    SELECT zone_id, month_end, count(seq) AS n, lag(n, 12) OVER in_order AS n_year_before,
        CASE WHEN t >= 11 THEN CAST(sum(n) OVER (in_order ROWS 11 PRECEDING) AS BIGINT) END AS n_trailing_year
    FROM (SELECT zone_id, month_end, t FROM zones, {FULL_MONTHS})
    LEFT JOIN (SELECT *, last_day(event_date) AS month_end FROM {ZONED_INCIDENTS_SQL}) USING (zone_id, month_end)
    GROUP BY zone_id, month_end, t WINDOW in_order AS (PARTITION BY zone_id ORDER BY t)
"""


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten zones by incident count for each category and year."""
    return zone_series.top_zones(inputs.load_zoned_incidents(spark, data_dir))


TOP_ZONES_SQL = f"""
    WITH ranked AS (
        SELECT category, CAST(year(event_date) AS INTEGER) AS event_year, zone_id, count(*) AS n,
            row_number() OVER (PARTITION BY category, event_year ORDER BY n DESC, zone_id) AS place,
            n / sum(n) OVER (PARTITION BY category, event_year) AS share
        FROM {ZONED_INCIDENTS_SQL} WHERE category IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT category, event_year, CAST(place AS INTEGER) AS place, zone_id, n, share, prior_place
    FROM ranked LEFT JOIN (SELECT category, event_year + 1 AS event_year, zone_id, place AS prior_place FROM ranked)
        USING (category, event_year, zone_id)
    WHERE place <= 10
"""


def legend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zones to five quantile classes per category, so that one outlier does not dominate the colour scale."""
    return legends.legend_classes(inputs.counts(spark, data_dir))


LEGEND_CLASSES_SQL = f"""
    WITH cell AS {ZONE_COUNTS_SQL},
    break AS (
        SELECT category, CAST(k AS INTEGER) AS class_no, sorted[(k * len(sorted) + 4) // 5] AS class_max
        FROM (SELECT category, list(n ORDER BY n) AS sorted FROM cell GROUP BY 1), range(1, 6) AS classes(k)
    )
    SELECT zone_id, category, n, min(class_no) AS class_no, min(class_max) AS class_max
    FROM cell JOIN break USING (category) WHERE class_max >= n GROUP BY ALL
"""


def natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five colour classes per category from the natural breaks in its zone counts."""
    return legends.compute_natural_breaks(inputs.counts(spark, data_dir))


def incident_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's Gini coefficient and how many zones account for 25%, 50% and 80% of its incidents."""
    return legends.incident_concentration(
        inputs.counts(spark, data_dir), read_zones(spark, data_dir)
    )


INCIDENT_CONCENTRATION_SQL = f"""
    SELECT category, total,
        min(place) FILTER (100 * held >= 25 * total) AS zones_25,
        min(place) FILTER (100 * held >= 50 * total) AS zones_50,
        min(place) FILTER (100 * held >= 80 * total) AS zones_80,
        sum(n * (n_zones + 1 - 2 * place)) / (n_zones * total) AS gini
    FROM (
        SELECT *, row_number() OVER from_top AS place, sum(n) OVER from_top AS held,
            CAST(sum(n) OVER (PARTITION BY category) AS BIGINT) AS total, (SELECT count(*) FROM zones) AS n_zones
        FROM {ZONE_COUNTS_SQL} WINDOW from_top AS (PARTITION BY category ORDER BY n DESC, zone_id)
    ) GROUP BY category, total, n_zones
"""


def hex_rebinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents on regular hexagonal grids at three resolutions."""
    return rasters.count_by_hexagon(inputs.load_mappable_incidents(spark, data_dir))


HEX_REBINNING_SQL = f"""
    WITH candidate AS (
        SELECT *, CAST(round(lat / (1.5 * s)) AS BIGINT) + dr AS r,
            CAST(round(lon / (s * sqrt(3)) - r / 2) AS BIGINT) + dq AS q
        FROM {MAPPABLE_INCIDENTS_SQL}, (VALUES (1, 2e-3), (2, 8e-3), (3, 32e-3)) AS grids(grid_no, s),
            range(-1, 2) AS up(dr), range(-1, 2) AS across(dq)
        WHERE category IS NOT NULL
    ), nearest AS (
        SELECT DISTINCT ON (seq, grid_no) * FROM candidate
        ORDER BY pow(lon - s * (q + r / 2) * sqrt(3), 2) + pow(lat - 1.5 * s * r, 2)
    )
    SELECT grid_no, q, r, category, count(*) AS n FROM nearest GROUP BY ALL
"""


def density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density heat map on a 0.001-degree raster."""
    return rasters.compute_kernel_density(
        inputs.load_mappable_incidents(spark, data_dir)
    )


DENSITY_SURFACE_SQL = f"""
    SELECT node_x, node_y, sum(pow(1 - pow(d / 0.003, 2), 2)) AS density
    FROM (
        SELECT CAST(round(lon * 1000) + dx AS INTEGER) AS node_x, CAST(round(lat * 1000) + dy AS INTEGER) AS node_y,
            sqrt(pow(lon - node_x / 1000, 2) + pow(lat - node_y / 1000, 2)) AS d
        FROM {MAPPABLE_INCIDENTS_SQL}, range(-3, 4) AS across(dx), range(-3, 4) AS up(dy)
    ) WHERE d < 0.003 GROUP BY ALL HAVING density >= 0.001
"""
