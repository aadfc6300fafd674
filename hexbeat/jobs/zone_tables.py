"""Wide tables for spreadsheets and GIS tools: one row per zone, and one named column per category.

Categories define the schema, so their distinct values are collected to the driver. Cell values are never collected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.functions.text import field_name
from hexbeat.operators.changes import pivot_changes
from hexbeat.operators.labels import translate_labels
from hexbeat.operators.zones import densify_zone_matrix, pivot_zone_counts
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import run_concurrently
from hexbeat.storage.versions import publishing
from hexbeat.vocabulary import Vocabulary

_CELLS_SCHEMA = (
    "lang string, table_name string, zone_id bigint, place int, value double"
)
_COLUMNS_SCHEMA = "lang string, table_name string, place int, category string, label string, field_name string, column_name string"


class CategoryColumn(NamedTuple):
    lang: str
    table_name: str
    place: int
    category: str
    label: str
    field_name: str
    column_name: str


def publish_zone_tables(
    counts: DataFrame,
    changes: DataFrame,
    zones: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
) -> str:
    """Write ``<lang>/counts`` and ``<lang>/changes`` as Parquet, along with a ``columns`` metadata table.

    ``counts`` has every zone, with 0 for missing counts. ``changes`` has the flagged zones, with null where a
    category is not flagged. Categories are never merged.
    """
    spark = counts.sparkSession
    long_dfs = {"counts": materialize(counts), "changes": materialize(changes)}
    columns = {
        name: list(_build_category_columns(df, name, vocabulary))
        for name, df in long_dfs.items()
    }
    # Hex-encode categories before pivoting so they cannot collide with the key column or, ignoring case, each other.
    encoded_dfs = {
        name: df.withColumn("category", F.expr("'x' || hex(category)"))
        for name, df in long_dfs.items()
    }
    pivot_values = {
        name: sorted(
            {f"x{col.category.encode().hex().upper()}" for col in columns[name]}
        )
        for name in long_dfs
    }
    tables = {
        "counts": densify_zone_matrix(
            pivot_zone_counts(encoded_dfs["counts"], pivot_values["counts"]), zones
        ),
        "changes": pivot_changes(encoded_dfs["changes"], pivot_values["changes"]),
    }

    def write_table(name: str, folder: str) -> None:
        wide_df = materialize(tables[name])
        for lang in vocabulary.languages:
            column_names = [
                col.column_name for col in columns[name] if col.lang == lang
            ]
            wide_df.toDF("zone_id", *column_names).write.parquet(
                f"{folder}/{lang}/{name}"
            )

    with publishing(spark, output_dir) as folder:
        run_concurrently(
            spark, *(partial(write_table, name, folder) for name in tables)
        )
        metadata_df = spark.createDataFrame(
            columns["counts"] + columns["changes"], _COLUMNS_SCHEMA
        )
        metadata_df.hint("rebalance").write.parquet(f"{folder}/columns")
    return folder


def read_zone_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the published tables to one row per language, table, zone and category column, including null cells."""
    metadata_df = spark.read.schema(_COLUMNS_SCHEMA).parquet(f"{folder}/columns")
    long_dfs = [spark.createDataFrame([], _CELLS_SCHEMA).limit(0)]
    for lang, table_name, n_columns in (
        metadata_df.groupBy("lang", "table_name").count().collect()
    ):
        value_cols = [f"c{position}" for position in range(n_columns)]
        wide_df = spark.read.parquet(f"{folder}/{lang}/{table_name}").toDF(
            "zone_id", *value_cols
        )
        cells = F.expr(
            f"posexplode(CAST(array({', '.join(value_cols)}) AS ARRAY<DOUBLE>))"
        )
        long_dfs.append(
            wide_df.select(F.lit(lang), F.lit(table_name), "zone_id", cells)
        )
    joined_df = lookup_join(
        reduce(DataFrame.union, long_dfs), metadata_df, ["lang", "table_name", "place"]
    )
    return joined_df.select(
        "lang",
        "table_name",
        "zone_id",
        "category",
        "field_name",
        "column_name",
        "value",
    )


def _build_category_columns(
    df: DataFrame, table_name: str, vocabulary: Vocabulary
) -> Iterator[CategoryColumn]:
    """Name each column after its label, appending its position if the name is empty, duplicated or ``zone_id``."""
    labelled_df = translate_labels(df.select("category").distinct(), vocabulary)
    rows = labelled_df.select(
        "lang", "category", "category_label", field_name(F.col("category_label"))
    ).collect()
    for lang, group in groupby(sorted(rows), itemgetter(0)):
        lang_rows = list(group)
        name_counts = Counter(
            ["", "zone_id", *(base_name for *_, base_name in lang_rows)]
        )
        for position, (_, category, label, base_name) in enumerate(lang_rows):
            column_name = base_name
            while name_counts[column_name] > (column_name == base_name):
                column_name = f"{column_name}_{position}"
            name_counts[column_name] = 1
            yield CategoryColumn(
                lang, table_name, position, category, label, base_name, column_name
            )
