"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.llm.corpus import SCHEMAS
from tests.builders import make_df

SYLLABLES = "ka lo mi ne pu ra si to vé zu".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


# Null, empty, blank, short and very long texts, special characters, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "  ÉTÉ\xa0x \x00\x1c 日本語 😀 e\u0301\n"),
    (905, generate_text(60_000, 905)),
    (906, "x" * 50_000),
    (907, generate_text(50, 907)),
    (907, generate_text(50, 907)),
    (907, generate_text(50, 908)),
    (None, generate_text(50, 909)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    document_rows = [
        (doc_id, text, "en", [*source, "web"][0], len(text or ""))
        for doc_id, text, *source in rows
    ]
    return make_df(spark, SCHEMAS["documents"], document_rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one whose name needs quoting."""
    conflicting_names = ("key", "Key_", "row", "record", "a.b`c", *extra_names)
    return df.withColumns({name: F.lit("mine") for name in conflicting_names})


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(data_dir, f"{name}.parquet").exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(conn.sql(sql))
