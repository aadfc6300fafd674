"""Per-town reports, each built from the town's releases and the layer with the same name.

All towns are computed together and published as one version under ``towns``, where ``current.json`` points to the
version folder. Each town has a ``town_key(publisher)`` subfolder with an ``index.json`` manifest that lists the
``artifact``, ``lang`` and ``name`` of each file. The ``index`` Parquet table lists the files of all towns. Executors
write and read the files by name, so the driver never lists or moves them.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.jobs import ingest, report
from hexbeat.operators.counting import filter_categorised, pre_aggregate
from hexbeat.operators.zones import assign_zones
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import repartition_if_small
from hexbeat.sources.landing import encode_file_stem
from hexbeat.storage.blobs import read_lines, write_files
from hexbeat.storage.versions import publishing
from hexbeat.vocabulary import Vocabulary

TOWN = ["publisher"]
# Large town maps are split into files of at most this many GeoJSON Features.
ZONES_PER_FILE = 2000


def run_town_reports(
    spark: SparkSession,
    downloads_dir: str,
    layers_dir: str,
    vocabulary: Vocabulary,
    output_dir: str,
    bounds: Bounds = SERVICE_AREA,
) -> str:
    """Ingest the landed files, publish a report for every publisher with records, and return the version folder.

    Zone IDs are record numbers in the town's layer. A town without a usable layer has charts and a summary, but no map.
    """
    records, all_zones = report.refresh_stores(
        spark, downloads_dir, layers_dir, output_dir
    )
    incidents = ingest.as_incidents(records, *TOWN)
    daily_counts = pre_aggregate(
        incidents, *TOWN, "category", "event_date", "shift", keep_first="seq"
    )
    towns = materialize(daily_counts.select(TOWN).distinct())
    zones = lookup_join(
        all_zones.withColumnRenamed("layer", "publisher"), towns, TOWN, "left_semi"
    )
    counts = materialize(
        filter_categorised(assign_zones(incidents, zones, bounds))
        .groupBy(*TOWN, "zone_id", "category")
        .agg(F.count("*").alias("n"))
        .join(zones, [*TOWN, "zone_id"])
        .selectExpr(*TOWN, "record_no AS zone_id", "category", "n")
    )
    town_zones = zones.selectExpr(*TOWN, "record_no AS zone_id", "polygons")
    with publishing(spark, f"{output_dir}/towns", list_files=False) as folder:
        index_dfs = report.write_artifacts(
            daily_counts,
            counts,
            town_zones,
            vocabulary,
            partial(_write_artifact, folder),
            TOWN,
        )
        _write_indexes(reduce(DataFrame.unionByName, index_dfs), folder)
    return folder


def town_key(publisher: Column | str) -> Column:
    """Return a fixed-length, path-safe folder name for a publisher: the first 32 hex digits of its SHA-256 hash."""
    return F.sha2(publisher, 256).substr(1, 32)


def read_town_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read facts like ``report.read_facts`` for every ``publisher``."""
    index = spark.read.schema(
        "publisher string, artifact string, lang string, name string"
    ).parquet(f"{folder}/index")

    def read_artifact_lines(artifact: str) -> DataFrame:
        return read_lines(
            repartition_if_small(index.filter(F.col("artifact") == artifact), "name"),
            folder,
        )

    return report.artifact_facts(spark, read_artifact_lines, TOWN)


def _write_artifact(folder: str, documents: DataFrame, artifact: str) -> DataFrame:
    """Write one file per town, language and page, and return the index rows for those files."""
    sort_key = F.col("zone_id") if "zone_id" in documents.columns else F.lit(0)
    page = F.floor(sort_key / ZONES_PER_FILE)
    name = F.format_string(
        f"%s/{artifact}.%s.%s.json",
        town_key("publisher"),
        encode_file_stem(F.col("lang")),
        "page",
    )
    lines = F.sort_array(F.collect_list(F.struct(sort_key, "text")))["text"]
    content = F.concat(F.array_join(lines, "\n"), F.lit("\n")).cast("binary")
    pages = (
        documents.withColumn("page", page)
        .groupBy(*TOWN, "lang", "page")
        .agg(content.alias("content"))
    )
    files = materialize(pages.withColumn("name", name))
    write_files(files, folder)
    return files.select(*TOWN, F.lit(artifact).alias("artifact"), "lang", "name")


def _write_indexes(files: DataFrame, folder: str) -> None:
    file_list = F.sort_array(
        F.collect_list(F.struct("artifact", "lang", "name"))
    ).alias("files")
    manifests = files.groupBy(*TOWN).agg(
        F.to_json(F.struct(*TOWN, file_list)).cast("binary").alias("content")
    )
    write_files(
        manifests.withColumn(
            "name", F.concat(town_key("publisher"), F.lit("/index.json"))
        ),
        folder,
    )
    files.hint("rebalance").write.parquet(f"{folder}/index")
