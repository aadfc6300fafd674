"""Queries that apply the corpus operators to the tables in a data directory, with reference SQL where expressible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexbeat.llm import (
    bpe,
    chat,
    digests,
    extraction,
    mixing,
    neighbours,
    simhash,
    substrings,
    toxicity,
    urls,
)
from hexbeat.llm.corpus import WORD_PATTERN, read_corpus, normalize_whitespace

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_REPEAT_WORDS = 35
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)
NEIGHBOURS, QUERY_STEP = 20, 20
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict per page. Pages labelled toxic or low quality count as bad outcomes."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "toxic = 1 OR quality = 0 AS bad"
    )
    return urls.filter_urls(pages, pages.join(labels, "page_id"), URL_RULES).drop("url")


URL_RULE_MATCHES_SQL = f"""
    WITH located AS (
        SELECT page_id,
            coalesce(translate(regexp_extract(url, '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    ), rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)})
    SELECT page_id, host, path, (
        SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ) AS rule
    FROM located p
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", *token_summary_columns()
    )


def round_trip(documents: DataFrame) -> DataFrame:
    """Encode and decode each document, adding the token ``ids`` and the ``decoded`` text."""
    return bpe.round_trip(documents, bpe.resolve_tokenizer_path(TOKENIZER_FILE))


def token_summary_columns() -> list[Column]:
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours found by inner product for every 20th embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS
    )


EXACT_NEIGHBOURS_SQL = f"""
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings v ON q.vec_id != v.vec_id
    WHERE q.vec_id % {QUERY_STEP} = 0
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id) <= {NEIGHBOURS}
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return plan_training_mix(read_corpus(spark, data_dir, "documents")).usage()


def plan_training_mix(documents: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extraction.extract_articles(read_corpus(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask spans."""
    return chat.format_conversations(
        read_corpus(spark, data_dir, "conversations")
    ).drop("part")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity digest."""
    return digests.with_fingerprint(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, using a model trained on the labelled documents."""
    documents = read_corpus(spark, data_dir, "documents")
    scored = toxicity.with_severity(
        documents, train_severity_model(documents, data_dir)
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "severity")


def train_severity_model(documents: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_severity(documents, toxicity.severity_grades(labels))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in long repeated substrings, and a digest of the remaining words."""
    cleaned = substrings.remove_repeats(
        read_corpus(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


REPEAT_REMOVAL_SQL = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
        FROM documents
    ), words AS (
        SELECT row, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n FROM texts
    ), windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND {MIN_REPEAT_WORDS - 1} FOLLOWING) AS run
        FROM words
    ), judged AS (
        SELECT row, place, word, place + {MIN_REPEAT_WORDS - 1} <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated
        FROM windows
    ), kept AS (
        SELECT row, place, word FROM judged
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row ORDER BY place ROWS {MIN_REPEAT_WORDS - 1} PRECEDING)
    ), rest AS (
        SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY row
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN rest USING (row)
"""

QUERIES = (
    simhash_groups,
    url_verdicts,
    token_digests,
    nearest_vectors,
    source_mix,
    page_articles,
    formatted_conversations,
    document_fingerprints,
    toxicity_scores,
    repeat_removal,
)
