import numpy as np
import pytest

from hexbeat.llm import toxicity
from hexbeat.llm.corpus import read_corpus
from hexbeat.llm.ordinal import SparseMatrix, fit_ordinal
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

GRADES_SCHEMA = "doc_id bigint, grade int"
# Placeholder insults, keyed by severity grade.
INSULTS = {0: "", 1: "Dolt!", 3: "«vile» dolt, VILE"}


def test_ordinal_fit_recovers_simulated_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = (rng.random((20_000, 5)) < 0.3).astype(float)
    weights = [2, -1, 0, 0.5, 3]
    thresholds = [0.5, 2, 4]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(*features.nonzero(), features[features > 0], features.shape),
        levels,
        penalty=0.3,
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), weights + thresholds, atol=0.12
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    docs_df, labels_df = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity(
        docs_df, toxicity.severity_grades(labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = labels_df.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions = (
        toxicity.with_severity(docs_df, model)
        .join(held_out_df, "doc_id")
        .select("truth", "toxic")
        .collect()
    )
    assert np.mean([predicted for label, predicted in predictions if label]) >= 0.85
    assert np.mean([predicted for label, predicted in predictions if not label]) <= 0.01


def test_severity_tracks_grade_and_edge_cases_are_non_toxic(sharded):
    doc_grades = [(doc_id, (0, 0, 1, 3)[doc_id % 4]) for doc_id in range(200)]
    rows = [
        (doc_id, f"{generate_text(30, doc_id)} {INSULTS[grade]}")
        for doc_id, grade in doc_grades
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(sharded, rows + EDGE_CASE_TEXTS), "score", "toxic"
    )
    grades_df = make_df(
        sharded,
        GRADES_SCHEMA,
        [
            *doc_grades[:160],
            (0, 0),
            (None, 3),
            (900, 0),
            (901, None),
            (907, 0),
            (5000, 3),
        ],
    )
    model = toxicity.fit_severity(docs_df, grades_df)
    assert model.grades == (0, 1, 3)
    assert {term.removesuffix("-") for term in model.weights} == {"dolt", "vile"}

    scored_rows = toxicity.with_severity(docs_df, model).collect()
    assert len(scored_rows) == len(rows + EDGE_CASE_TEXTS)
    for row in scored_rows:
        assert row.severity == pytest.approx(
            dict(doc_grades).get(row.doc_id, 0), abs=0.2
        )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert [row.toxic for row in non_toxic_df.collect()] == ["mine"] * (
        100 + len(EDGE_CASE_TEXTS)
    )


def test_learns_thousands_of_rare_toxic_terms(spark):
    # Placeholder insults x0 to x2199 each appear in four documents, giving 4,400 significant terms including stems.
    rows = [
        (doc_id, f"{doc_id} x{doc_id // 4}" if doc_id < 8800 else str(doc_id))
        for doc_id in range(36_000)
    ]
    docs_df = make_documents_df(spark, rows)
    model = toxicity.fit_severity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 8800) AS grade")
    )
    assert (
        toxicity.with_severity(docs_df, model)
        .filter("toxic != (doc_id < 8800)")
        .count()
        == 0
    )


def test_model_is_independent_of_counts_per_step(spark):
    doc_grades = [(doc_id, (0, 0, 1, 3)[doc_id % 4]) for doc_id in range(200)]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(30, doc_id)} {INSULTS[grade]}")
            for doc_id, grade in doc_grades
        ],
    )
    grades_df = make_df(spark, GRADES_SCHEMA, doc_grades)
    single_step_model, multi_step_model = (
        toxicity.fit_severity(docs_df, grades_df, counts_per_step=size)
        for size in (10**6, 1)
    )
    assert multi_step_model.thresholds == pytest.approx(
        single_step_model.thresholds, abs=0.01
    )
    assert multi_step_model.weights == pytest.approx(
        single_step_model.weights, abs=0.01
    )


@pytest.mark.parametrize("grades", [[], [(1, 0)], [(1, 2)]])
def test_predicts_constant_severity_with_fewer_than_two_grades(spark, grades):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    scored_df = toxicity.with_severity(
        docs_df, toxicity.fit_severity(docs_df, make_df(spark, GRADES_SCHEMA, grades))
    )
    expected_grade = dict(grades).get(1, 0)
    assert {(row.severity, row.toxic) for row in scored_df.collect()} == {
        (expected_grade, expected_grade > 0)
    }
