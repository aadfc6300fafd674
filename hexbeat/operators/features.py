"""Serialize GeoJSON Features to a ``text`` column, one per row, so they can be written in parallel at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions import geojson
from hexbeat.functions.dates import iso_date, localized_date
from hexbeat.operators.labels import translate_labels
from hexbeat.plans.joins import lookup_join, measure_size_bytes
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import repartition_if_small
from hexbeat.vocabulary import Vocabulary

# Upper bound on the ratio of in-memory size to JSON size for nested string arrays.
JSON_MEMORY_RATIO = 4


def build_zone_features(
    counts: DataFrame,
    zones: DataFrame,
    vocabulary: Vocabulary,
    group_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a Feature per ``lang`` and zone, with a count for each category on the map, keyed by its label.

    Missing counts default to 0, and categories that share a label are summed. Geometry is joined once, after the counts
    are aggregated per zone and before they are exploded per language. Each combination of ``group_cols`` produces a
    separate map. The output also includes ``group_cols`` and the zone columns listed in ``keep``.
    """
    counts = materialize(counts)
    # Every Feature includes every label, so a language's layout is no larger than one output line.
    layouts = (
        translate_labels(counts.select(*group_cols, "category").distinct(), vocabulary)
        .repartition(*group_cols, "lang")
        .groupBy(*group_cols, "lang", F.col("category_label").alias("label"))
        .agg(F.collect_list("category").alias("categories"))
        .withColumn("start", geojson.json_key_prefix(F.col("label")))
        .groupBy(*group_cols, "lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(label, start, categories))) AS layout"
            )
        )
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(lang, layout))) AS layouts"))
    )
    if group_cols:
        layouts = materialize(layouts)
        size_bytes = JSON_MEMORY_RATIO * measure_size_bytes(
            layouts.withColumn("layouts", F.to_json("layouts"))
        )
        zones_df = lookup_join(
            repartition_if_small(zones, *group_cols, "zone_id"),
            layouts,
            group_cols,
            "left",
            lookup_bytes=size_bytes,
        )
    else:
        zones_df = repartition_if_small(zones, "zone_id")
    layout = (F.col("layouts") if group_cols else layouts.scalar())[F.col("lang")]
    count_sql = (
        "aggregate(entry.categories, 0L, (sum, key) -> sum + zeroifnull(values[key]))"
    )
    members = F.expr(
        f"concat_ws(',', transform(layout, entry -> concat(entry.start, string({count_sql}))))"
    )
    feature_json = geojson.feature_from_json(
        F.col("zone_id"), F.concat(F.lit("{"), members, F.lit("}")), F.col("geometry")
    )
    return (
        zones_df.join(
            _collect_values_by_zone(counts, "n", *group_cols),
            [*group_cols, "zone_id"],
            "left",
        )
        .withColumn("geometry", geojson.shape_geometry(F.col("polygons")))
        .withColumn("lang", vocabulary.each_language())
        .withColumn("layout", layout)
        .select(*group_cols, *keep, "lang", feature_json.alias("text"))
    )


def build_change_features(changes: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a Feature per flagged zone, with a percent change for each category that is flagged in any zone.

    Categories not flagged in a zone default to 0. If ``changes`` has a ``lang`` column, each language produces a
    separate map.
    """
    changes, lang_cols = materialize(changes), {"lang"} & set(changes.columns)
    map_key = F.col("lang") if lang_cols else F.lit("")
    categories_by_map = changes.groupBy(map_key.alias("map")).agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )
    categories = categories_by_map.agg(
        F.map_from_entries(F.collect_list(F.struct("map", "categories")))
    ).scalar()[map_key]
    properties = F.expr(
        "map_from_arrays(categories, transform(categories, key -> zeroifnull(values[key])))"
    )
    feature_json = geojson.feature(
        F.col("zone_id"), properties, geojson.shape_geometry(F.col("polygons"))
    )
    flagged_zones = zones.join(
        _collect_values_by_zone(changes, "pct_change", *lang_cols), "zone_id"
    )
    return flagged_zones.withColumn("categories", categories).select(
        *lang_cols, feature_json.alias("text")
    )


def _collect_values_by_zone(
    measures: DataFrame, value_col: str, *group_cols: str
) -> DataFrame:
    return measures.groupBy(*group_cols, "zone_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", value_col))).alias(
            "values"
        )
    )


def to_geojson_features(wide_df: DataFrame) -> DataFrame:
    """Return ``zone_id`` and a Feature for each row of a table with ``polygons``. Other columns become properties."""
    property_cols = [
        name for name in wide_df.columns if name not in ("zone_id", "polygons")
    ]
    properties = F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in property_cols]
    )
    feature_json = geojson.feature(
        F.col("zone_id"), properties, geojson.shape_geometry(F.col("polygons"))
    )
    return wide_df.select("zone_id", feature_json.alias("text"))


def build_point_features(
    located_incidents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build a Point Feature per ``lang`` and incident, with translated labels and both ISO and localized dates."""
    properties = F.struct(
        "category_label",
        "shift_label",
        iso_date("event_date").alias("iso_date"),
        localized_date(F.col("event_date"), F.col("lang")).alias("local_date"),
    )
    feature_json = geojson.feature(F.col("seq"), properties, F.col("geometry"))
    with_geometry = located_incidents.withColumn(
        "geometry", geojson.point_geometry(F.col("lon"), F.col("lat"))
    )
    return translate_labels(with_geometry, vocabulary).select(
        "lang", feature_json.alias("text")
    )


def build_feature_collections(
    features: DataFrame, ids_per_page: int = 10_000
) -> DataFrame:
    """Group Features into one FeatureCollection per ``lang``, ``layer`` and ``page`` (a range of ``zone_id``).

    Intended for clients that cannot read newline-delimited GeoJSON. A zone's page depends only on its ID, so it is
    stable across languages and runs. ``n_features`` is the number of zones on the page.
    """
    page = F.expr(
        f"(zone_id - pmod(zone_id, {ids_per_page})) DIV {ids_per_page} AS page"
    )
    features_json = F.concat_ws(
        ",", F.sort_array(F.collect_list(F.struct("zone_id", "text")))["text"]
    )
    collection_json = F.concat(
        F.lit('{"type":"FeatureCollection","features":['), features_json, F.lit("]}")
    )
    return features.groupBy("lang", "layer", page).agg(
        F.count("*").alias("n_features"), collection_json.alias("text")
    )
