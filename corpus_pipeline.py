"""Build a tokenised training mix from raw documents: toxicity filtering, deduplication, source mixing and encoding.

Each stage reads the full output of the previous stage and writes its result as Parquet to the cluster's shared folder.
Every stage handles nulls in any column, empty and very long texts, duplicate rows and ids, empty input and extra
columns of any name. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.llm import mixing, queries, simhash, substrings, toxicity
from hexbeat.llm.corpus import read_corpus
from hexbeat.plans.lineage import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Nothing is dropped if there are no toxic labels. Null text is treated as empty.
    """
    return toxicity.drop_toxic(docs, queries.train_severity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long repeated substrings and update ``n_chars``.

    Documents that lose every word are dropped. Documents that were already blank are kept.
    """
    cleaned = substrings.remove_repeats(_pack_rows(docs), queries.MIN_REPEAT_WORDS)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    filtered = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return _unpack_rows(filtered, n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, and shuffle the result.

    A null source is treated as its own source. Blank texts are dropped.
    """
    return _unpack_rows(
        mixing.apply_mix(_pack_rows(docs), queries.plan_training_mix(docs))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return queries.round_trip(docs).select(
        "doc_id", "source", "ids", *queries.token_summary_columns()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack everything but the text into a ``row`` struct, so columns added by an operator cannot overwrite it."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _unpack_rows(docs: DataFrame, **overrides: Column) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return docs.select(row.alias("row")).select("row.*")
