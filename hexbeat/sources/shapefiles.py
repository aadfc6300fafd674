"""Read zone layers from polygon shapefiles: ``<layer>.shp``, ``.shx``, ``.dbf`` and optionally ``.prj``, ``.cpg``.

Only file URIs and record ranges are shuffled. Each task reads just the bytes of its own records, so a large layer
is decoded in parallel on all cores and no file is ever fully loaded into memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexbeat.functions.positions import WGS84_SRID
from hexbeat.functions.text import parse_number
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_running_aggregate
from hexbeat.plans.tasks import register_pickle_by_value
from hexbeat.sources.landing import (
    SIDECAR_EXTENSION,
    scan_binary_files,
    resolve_file_names,
)
from hexbeat.sources.shapefile_format import (
    DECODING_ERRORS,
    attribute_column,
    count_records,
    decode_polygons,
    read_records,
)
from hexbeat.sources.tables import POLYGONS_TYPE
from hexbeat.storage.blobs import open_file

register_pickle_by_value(__name__)

EXTENSIONS = ("shp", "shx", "dbf", "prj", "cpg")
# DBF attributes that hold a zone's population and name.
POPULATION_ATTRIBUTE = "POP"
NAME_ATTRIBUTE = "NOM"
RECORDS_PER_TASK = 25_000
# Opening the files of a chunk costs about as much as decoding this many records.
FILE_OPEN_COST_RECORDS = 20

_GEOGRAPHIC_WGS84 = re.compile(
    r'(?is)\A\W*GEOGC(S|RS)\s*\[.*?\b(DATUM|ENSEMBLE)\s*\[\s*"(D_)?(WGS|World.Geodetic.System).?(19)?84'
)


def read_layer_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per ``layer`` in a landing directory, with a URI column per extension (null if missing)."""
    scan_df = scan_binary_files(spark, landing_dir, *EXTENSIONS, SIDECAR_EXTENSION)
    files_df = resolve_file_names(
        scan_df, F.expr("left(file_name, length(file_name) - 4)"), "layer"
    )
    uri_cols = [
        F.max(F.when(F.col("uri").endswith(ext), F.col("uri"))).alias(ext)
        for ext in EXTENSIONS
    ]
    return files_df.groupBy("layer").agg(*uri_cols)


def zone_layer_scan(
    layer_files: DataFrame, chunk_records: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Decode layers and return two DataFrames: the valid records and the rejected layers.

    Records have ``layer``, a zero-based ``record_no``, ``population``, ``name`` and ``polygons``. A layer is rejected
    as a whole, with a ``status`` and a ``reason``: ``bad_crs`` if it declares a coordinate system other than
    geographic WGS 84, ``bad_file`` if any part of it cannot be decoded.
    """
    parallelism = layer_files.sparkSession.sparkContext.defaultParallelism
    chunk_schema = "record_no bigint, n_records bigint, shp string, shx string, dbf string, cpg string"
    chunks_df = materialize(
        _flat_map_layer_rows(
            layer_files.repartition(parallelism, "layer"),
            lambda layer: _split_into_chunks(layer, chunk_records),
            chunk_schema,
        )
    )
    total_cost = (
        chunks_df.agg(
            F.sum(F.zeroifnull("n_records") + FILE_OPEN_COST_RECORDS)
        ).first()[0]
        or 0
    )
    repartitioned_df = chunks_df.repartition(
        max(parallelism, total_cost // RECORDS_PER_TASK), "layer", "record_no"
    )
    record_schema = (
        f"record_no bigint, population string, name string, polygons {POLYGONS_TYPE}"
    )
    decoded_df = materialize(
        _flat_map_layer_rows(repartitioned_df, _decode_chunk, record_schema)
    )

    rejected_df = (
        decoded_df.where("status IS NOT NULL")
        .groupBy("layer", "status")
        .agg(F.min("reason").alias("reason"))
    )
    records_df = decoded_df.join(rejected_df, "layer", "left_anti").select(
        "layer",
        "record_no",
        parse_number(F.col("population")).alias("population"),
        "name",
        "polygons",
    )
    return records_df, rejected_df


def assign_zone_ids(records: DataFrame) -> DataFrame:
    """Add a consecutive zero-based ``zone_id``, ordered by layer and record number, and a ``crs`` column."""
    counts_df = records.groupBy("layer").agg(F.count("*").alias("size"))
    offsets_df = with_running_aggregate(counts_df, ["layer"], "sum", "size", "first_id")
    joined_df = lookup_join(records, offsets_df, ["layer"])
    return joined_df.selectExpr(
        "first_id + record_no AS zone_id",
        *records.columns,
        f"'EPSG:{WGS84_SRID}' AS crs",
    )


def _split_into_chunks(layer: dict, chunk_records: int) -> Iterator[dict]:
    if layer["prj"] and not _GEOGRAPHIC_WGS84.match(_read_text(layer["prj"])):
        yield {
            "status": "bad_crs",
            "reason": "the coordinate system is not geographic WGS 84",
        }
        return
    if missing := [ext for ext in ("shp", "shx", "dbf") if not layer[ext]]:
        raise ValueError(f"{missing[0]} is missing")
    with open_file(layer["shp"]) as shp, open_file(layer["shx"]) as shx, open_file(
        layer["dbf"]
    ) as dbf:
        n_records = count_records(shp, shx, dbf)
    code_page = layer["cpg"] and _read_text(layer["cpg"])
    for start in range(0, n_records, chunk_records):
        yield layer | {
            "record_no": start,
            "n_records": min(chunk_records, n_records - start),
            "cpg": code_page,
        }


def _read_text(uri: str) -> str:
    with open_file(uri) as file:
        return file.read().decode("ascii", "ignore")


def _decode_chunk(chunk: dict) -> Iterator[dict]:
    if chunk["status"]:
        yield chunk
        return
    with open_file(chunk["shp"]) as shp, open_file(chunk["shx"]) as shx, open_file(
        chunk["dbf"]
    ) as dbf:
        shapes, table = read_records(
            shp, shx, dbf, chunk["record_no"], chunk["n_records"]
        )
    attributes = (
        attribute_column(table, name, chunk["cpg"])
        for name in (POPULATION_ATTRIBUTE, NAME_ATTRIBUTE)
    )
    for record_no, (shape, population, name) in enumerate(
        zip(shapes, *attributes), chunk["record_no"]
    ):
        yield {
            "record_no": record_no,
            "population": population,
            "name": name,
            "polygons": decode_polygons(shape),
        }


def _flat_map_layer_rows(
    df: DataFrame, func: Callable[[dict], Iterator[dict]], fields_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over layer rows. A row that fails to decode produces a single ``bad_file`` row instead."""
    schema = StructType.fromDDL(
        f"layer string, status string, reason string, {fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                try:
                    results = list(func(row))
                except DECODING_ERRORS as error:
                    results = [{"status": "bad_file", "reason": str(error)}]
                output_rows = [{"layer": row["layer"], **result} for result in results]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)
