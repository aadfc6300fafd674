"""Translate vocabulary terms in column values and column names."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.text import field_name
from hexbeat.vocabulary import Vocabulary


def translate_labels(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode each row per ``lang``, adding ``category_label`` and ``shift_label`` if their source columns exist."""
    kinds = [kind for kind in ("category", "shift") if kind in df.columns]
    return df.withColumn("lang", vocabulary.each_language()).withColumns(
        {
            f"{kind}_label": vocabulary.label(kind, F.col(kind), F.col("lang"))
            for kind in kinds
        }
    )


def translate_columns(
    wide_df: DataFrame, vocabulary: Vocabulary, lang: str, kind: str = "category"
) -> DataFrame:
    """Rename the columns of a pivoted table from terms to their labels in ``lang``."""
    labels = vocabulary.labels(kind, lang)
    return _rename_columns(
        wide_df, [labels.get(name, name) for name in wide_df.columns]
    )


def normalize_columns(wide_df: DataFrame) -> DataFrame:
    """Normalize the column names of a pivoted table to export-safe field names."""
    names_df = wide_df.sparkSession.range(1, numPartitions=1).select(
        F.transform(F.lit(wide_df.columns), field_name)
    )
    return _rename_columns(wide_df, names_df.first()[0])


def _rename_columns(wide_df: DataFrame, names: list[str]) -> DataFrame:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named {duplicates}")
    return wide_df.toDF(*names)
