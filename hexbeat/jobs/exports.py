"""Publish results as files and read them back as flat tables.

Each ``publish`` function atomically replaces the previous output under ``output_dir`` and returns the folder that
contains the new files. The ``read`` functions take that folder and ``by``, the partition columns above ``lang``.
A ``Source`` is either a folder path or a DataFrame of its lines, with the ``by`` columns, ``lang`` and ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.dates import date_literal
from hexbeat.functions.geojson import parse_polygons
from hexbeat.operators.payloads import SERIES_SCHEMA, SHARES_SCHEMA, SUMMARY_SCHEMA
from hexbeat.operators.periods import sort_by_date
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import run_concurrently
from hexbeat.sources.landing import encode_file_stem
from hexbeat.sources.tables import INCIDENT_VALUES_SCHEMA
from hexbeat.spatial.shapes import vertex_count
from hexbeat.storage.blobs import write_files
from hexbeat.storage.files import Folder
from hexbeat.storage.versions import publishing

Source = str | DataFrame

# Gzip files are not splittable, so cap the number of lines per file.
LINES_PER_FILE = 250_000

_ZONE_FEATURE_SCHEMA = "id string, properties map<string, bigint>, geometry struct<type string, coordinates string>"


def write_text(documents: DataFrame, folder: str) -> None:
    """Write ``text`` as UTF-8, one row per line, partitioned by all other columns, such as ``lang``."""
    documents.write.partitionBy(*documents.drop("text").columns).text(folder)


def publish_text(documents: DataFrame, output_dir: str) -> str:
    """Publish documents in the ``write_text`` layout."""
    with publishing(documents.sparkSession, output_dir) as folder:
        write_text(documents, folder)
    return folder


def publish_compressed(
    documents: DataFrame, languages: Sequence[str], output_dir: str
) -> str:
    """Publish large text output as gzip files in the ``write_text`` layout, for the given ``lang`` values.

    Each language is written in a separate pass, because a single partitioned write would sort the text on disk.
    """
    with publishing(documents.sparkSession, output_dir) as folder:
        Folder(documents.sparkSession, folder).make()

        def write_language(lang: str) -> None:
            escaped = "".join(
                quote(char, safe="") if char.isascii() else char for char in lang
            )
            writer = documents.filter(F.col("lang") == lang).select("text").write
            writer.option("maxRecordsPerFile", LINES_PER_FILE).text(
                f"{folder}/lang={escaped}", compression="gzip"
            )

        run_concurrently(
            documents.sparkSession,
            *[partial(write_language, lang) for lang in languages],
        )
    return folder


def publish_table(df: DataFrame, output_dir: str, *partition_cols: str) -> str:
    """Publish a DataFrame as Parquet, partitioned by ``partition_cols``."""
    with publishing(df.sparkSession, output_dir) as folder:
        df.write.partitionBy(*partition_cols).parquet(folder)
    return folder


def publish_tileset(tiles: DataFrame, output_dir: str) -> str:
    """Publish vector tiles as ``<lang>/<zoom>/<x>/<y>.pbf``, a layout that a static web server can serve directly.

    The Parquet table ``index`` lists all files, so readers can avoid a recursive directory listing.
    """
    name_expr = "concat(concat_ws('/', lang, zoom, tile_x, tile_y), '.pbf') AS name"
    tiles = materialize(tiles.selectExpr("*", "length(tile) AS n_bytes", name_expr))
    with publishing(tiles.sparkSession, output_dir, list_files=False) as folder:
        write_files(tiles.withColumnRenamed("tile", "content"), folder)
        tiles.drop("tile").write.parquet(f"{folder}/index")
    return folder


def publish_collections(pages: DataFrame, output_dir: str) -> str:
    """Publish FeatureCollections as ``pages/lang=<lang>/<layer>.<page>.geojson``, with a JSON manifest in ``index``."""
    file_name = F.format_string(
        "lang=%s/%s.%s.geojson", "lang", encode_file_stem(F.col("layer")), "page"
    )
    pages = materialize(pages.withColumn("name", file_name))
    with publishing(pages.sparkSession, output_dir) as folder:
        write_files(
            pages.selectExpr("name", "binary(text) AS content"), f"{folder}/pages"
        )
        pages.drop("text").write.json(f"{folder}/index")
    return folder


def read_tile_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per tile file, with its metadata, size and relative path (``name``)."""
    return spark.read.parquet(f"{folder}/index")


def publish_archive(incidents: DataFrame, output_dir: str) -> str:
    """Publish incidents sorted by date and partitioned by year. Each file covers a contiguous date range."""
    return publish_table(sort_by_date(incidents), output_dir, "event_year")


def read_archive(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read archived incidents, optionally from ``start`` to ``end`` inclusive. Files outside the range are pruned."""
    schema = f"seq bigint, sort_pos bigint, {INCIDENT_VALUES_SCHEMA}, event_year int"
    archive = spark.read.schema(schema).parquet(folder)
    if start:
        archive = archive.filter(
            (F.col("event_year") >= start.year)
            & (F.col("event_date") >= date_literal(start))
        )
    if end:
        archive = archive.filter(
            (F.col("event_year") <= end.year)
            & (F.col("event_date") <= date_literal(end))
        )
    return archive.drop("event_year")


def read_zone_map(
    spark: SparkSession, folder: Source, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per language, Feature and property, with the vertex count of the Feature's geometry."""
    return _explode_zone_properties(
        _read_json(spark, folder, _ZONE_FEATURE_SCHEMA, by), by
    )


def read_zone_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_zone_map``, but for a map published as FeatureCollections."""
    collections = _read_json(
        spark, f"{folder}/pages", f"features array<struct<{_ZONE_FEATURE_SCHEMA}>>"
    )
    return _explode_zone_properties(collections.selectExpr("lang", "inline(features)"))


def _explode_zone_properties(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    with_counts = features.withColumn(
        "n_vertices", vertex_count(parse_polygons(F.col("geometry")))
    )
    return with_counts.selectExpr(
        *by,
        "lang",
        "id AS feature_id",
        "explode(properties) AS (label, n)",
        "n_vertices",
    )


def read_change_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per language, Feature and category. ``lang`` is null for an untranslated map."""
    features = _read_json(spark, folder, "id string, properties map<string, double>")
    return features.selectExpr(
        "lang", "id AS feature_id", "explode(properties) AS (category, pct_change)"
    )


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per language and incident."""
    property_fields = (
        "category_label string, shift_label string, iso_date string, local_date string"
    )
    schema = f"id string, properties struct<{property_fields}>, geometry struct<coordinates array<double>>"
    return _read_json(spark, folder, schema).selectExpr(
        "lang",
        "bigint(id) AS seq",
        "geometry.coordinates[0] AS lon",
        "geometry.coordinates[1] AS lat",
        "properties.*",
    )


def read_graphs(
    spark: SparkSession,
    folder: Source,
    schema: str = SERIES_SCHEMA,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per language and graph, with the chart document's ``labels`` and a 1-based ``graph_pos``."""
    graphs = _read_json(spark, folder, schema, by).selectExpr(
        "*", "posexplode(graphs) AS (place, graph)"
    )
    return graphs.selectExpr(*by, "lang", "labels", "place + 1 AS graph_pos", "graph.*")


def read_series(
    spark: SparkSession, folder: Source, period: str = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per language, graph and period (month or week)."""
    return read_graphs(spark, folder, by=by).selectExpr(
        *by,
        "lang",
        "graph_pos",
        "title",
        f"inline(arrays_zip(labels, data)) AS ({period}_end, n)",
        "averageWeek AS average_week",
        "averageMonth AS average_month",
    )


def read_shares(
    spark: SparkSession, folder: Source, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per language, graph and shift."""
    shares = read_graphs(spark, folder, SHARES_SCHEMA, by).selectExpr(
        "*", "posexplode(data) AS (place, share)"
    )
    return shares.selectExpr(
        *by,
        "lang",
        "graph_pos",
        "place + 1 AS shift_pos",
        "title",
        "labels[place] AS shift_label",
        "share",
    )


def read_summary_documents(
    spark: SparkSession, folder: Source, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per language, with the summary document's fields as columns."""
    return _read_json(spark, folder, SUMMARY_SCHEMA, by)


def read_summary(
    spark: SparkSession, folder: Source, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per language and category."""
    return (
        read_summary_documents(spark, folder, by)
        .selectExpr(
            "*",
            "posexplode(arrays_zip(crime_categories, category_details)) AS (place, entry)",
        )
        .selectExpr(
            *by,
            "lang",
            "place + 1 AS list_pos",
            "entry.crime_categories AS label",
            "entry.category_details.*",
            "max AS legend_max",
            "min AS legend_min",
            "latest_date",
        )
    )


def _read_json(
    spark: SparkSession, folder: Source, schema: str, by: Sequence[str] = ()
) -> DataFrame:
    if isinstance(folder, DataFrame):
        # The inline() generator blocks predicate pushdown, which would duplicate the JSON parsing in each filter.
        return folder.select(
            *by,
            "lang",
            F.inline(F.array(F.from_json("text", schema, {"mode": "FAILFAST"}))),
        )
    return spark.read.json(
        folder,
        ", ".join([schema, *(f"{name} string" for name in (*by, "lang"))]),
        mode="FAILFAST",
    )
