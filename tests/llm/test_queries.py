import re
import runpy
from collections import Counter
from hashlib import sha256
from html import unescape

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hexbeat.llm import bpe, queries
from hexbeat.llm.corpus import SCHEMAS, read_corpus
from tests.builders import make_df
from tests.comparison import assert_tables_equal, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_repeat_removal_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries.REPEAT_REMOVAL_SQL, medium_dir)
    assert_tables_equal(queries.repeat_removal(spark, medium_dir).toArrow(), expected)


def test_retained_text_digest_normalizes_only_ascii_whitespace(spark, tmp_path):
    whitespace_rows = list(
        enumerate(
            [
                "a\tb \nc\x0b\x0c d  e\r",
                "\n f",
                "g\x85h\u2003i\x1fj \xa0",
                "\x00 k \x01",
            ]
        )
    )
    make_documents_df(spark, whitespace_rows + EDGE_CASE_TEXTS[:5]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    normalized_texts = {
        doc_id: b" ".join((text or "").encode().split())
        for doc_id, text in whitespace_rows + EDGE_CASE_TEXTS[:5]
    }
    actual = (
        queries.repeat_removal(spark, str(tmp_path))
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert dict(actual) == {
        doc_id: sha256(text).hexdigest() for doc_id, text in normalized_texts.items()
    }


def test_token_digests_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = set()
    for row in read_corpus(spark, small_dir, "documents").collect():
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.add(
            (
                row.doc_id,
                len(token_ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert set(queries.token_digests(spark, small_dir).collect()) == expected


def test_url_rules_match_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(queries.URL_RULE_MATCHES_SQL, medium_dir)
    assert_tables_equal(
        queries.url_verdicts(spark, medium_dir).select(expected.column_names).toArrow(),
        expected,
    )


def test_vector_search_recall_against_exact_neighbours(spark, medium_dir):
    ground_truth = run_corpus_sql(queries.EXACT_NEIGHBOURS_SQL, medium_dir).to_pylist()
    exact_scores = {
        (row["query_id"], row["vec_id"]): row["score"] for row in ground_truth
    }
    results = queries.nearest_vectors(spark, medium_dir).collect()
    assert len(results) == len(exact_scores)
    assert sum(
        exact_scores.get((row.query_id, row.vec_id)) == pytest.approx(row.score)
        for row in results
    ) >= 0.9 * len(exact_scores)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.formatted_conversations]
)
def test_url_and_chat_queries_use_no_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(query(spark, small_dir))
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "page_articles", "--data", small_dir, "--output", f"{tmp_path}/out"],
    )
    runpy.run_module("hexbeat.llm", run_name="__main__")
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == read_corpus(spark, small_dir, "pages").count()
    )


def test_extracted_text_matches_article_element_on_sample_data(spark, medium_dir):
    expected = {}
    for page in read_corpus(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        )
        expected[page.page_id] = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
    assert (
        dict(
            queries.page_articles(spark, medium_dir).select("page_id", "text").collect()
        )
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # "dolt" is a placeholder for a toxic term.
    toxic_rows = [(doc_id, f"{generate_text(60, doc_id)} dolt") for doc_id in range(30)]
    clean_rows = [
        (doc_id, generate_text(60, doc_id) + "\n") for doc_id in range(30, 90)
    ]
    duplicate_rows = [
        (100, generate_text(60, 100)),
        (101, generate_text(60, 100).replace("k", "K")),
    ]
    shared_passage_rows = [
        (doc_id, f"{generate_text(200, doc_id)} {generate_text(55, 999)}")
        for doc_id in (110, 111)
    ]
    rows = [
        (*row, ("web", None)[i % 2])
        for i, row in enumerate(
            toxic_rows
            + clean_rows
            + duplicate_rows
            + shared_passage_rows
            + EDGE_CASE_TEXTS
        )
    ]
    labels = [(doc_id, 1, int(doc_id < 30)) for doc_id in range(10, 80)] + [
        (None, None, None),
        (900, None, 0),
    ]
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = input_df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "toxic",
        "n_words",
        "removed",
        "shard",
        "epoch",
        "ids",
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs_df.collect())

    non_toxic_ids, deduplicated_ids, trimmed_ids, mixed_ids, tokenized_ids = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert non_toxic_ids == Counter(row[0] for row in rows[30:])
    assert non_toxic_ids - deduplicated_ids == Counter([101, 901, 902, 907, None])
    assert trimmed_ids == deduplicated_ids
    changed_rows = {
        (row.doc_id, row.text, row.n_chars) for row in set(results[2]) - set(results[1])
    }
    assert changed_rows == {
        (doc_id, generate_text(200, doc_id), len(generate_text(200, doc_id)))
        for doc_id in (110, 111)
    }
    assert set(results[3]) <= set(results[2])
    assert max(Counter(results[3]).values()) == 2
    assert tokenized_ids == mixed_ids
    assert all(row.n_tokens == len(row.ids) > 0 for row in results[4])
