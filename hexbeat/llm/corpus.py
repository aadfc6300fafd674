"""Corpus table schemas, and helpers for attaching results to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its stored schema, including any columns not listed in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_key(*other_columns: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    hash_inputs = [
        expr
        for name in ("text", *other_columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct("doc_id", F.xxhash64(*hash_inputs).alias("digest"))


def normalize_whitespace(text_col: str) -> Column:
    """Collapse and trim whitespace, treating null as empty. The regex only matches whitespace that must change."""
    return F.trim(
        F.regexp_replace(F.coalesce(text_col, F.lit("")), r"\s(?:\s++|(?<! ))", " ")
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any with the same name. The struct is evaluated once."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
