"""Document toxicity scoring using ordinal regression on words and word stems."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.batches import WordBatch, segment_ids
from hexbeat.llm.corpus import unique_column_name
from hexbeat.llm.ordinal import SparseMatrix, fit_ordinal, weight_gradient
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum likelihood-ratio statistic for a term to be selected as a feature (p = 0.001 with two grades).
MIN_CHI_SQUARED = 10.83
# Word prefixes are also used as terms, so that variants of an insult unseen in training are recognised.
STEM_LENGTH = 5
# Term counts are slightly down-weighted in texts longer than about this many words.
SHORT_TEXT_WORDS = 100

_WORD_BYTES = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending ``grades``, ``thresholds`` between them, and term ``weights``. Stems end in ``-``."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]


def severity_grades(labels: DataFrame) -> DataFrame:
    """Map binary labels to ordinal severity grades: 0 is non-toxic, 1 is toxic, and 2 is toxic and low quality."""
    grade = "CASE WHEN toxic = 0 THEN 0 WHEN toxic = 1 AND quality = 0 THEN 2 WHEN toxic = 1 THEN 1 END AS grade"
    return labels.selectExpr("doc_id", grade)


def fit_severity(
    documents: DataFrame,
    grades: DataFrame,
    max_examples: int = 50_000,
    counts_per_step: int = 1_000_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a severity model on the documents whose ``doc_id`` has a ``grade`` on a small integer scale.

    At most ``max_examples`` documents are sampled by id hash. Feature selection runs on the cluster and keeps every
    significant term. Most weights end up zero, so training uses an active set: each step collects about
    ``counts_per_step`` more counts to the driver, until the gradient, aggregated on the cluster, shows that zero is
    optimal for all remaining terms. ``counts_per_step`` affects the cost, not the optimum.

    Null ids and grades are ignored. Examples are deduplicated by id and by text, keeping the highest grade.
    If only one grade occurs, the model always predicts that grade; if there are none, it predicts 0.
    """
    limit_arrow_batch_size(documents.sparkSession)
    examples = _build_training_examples(documents, grades, max_examples)
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    if len(grade_counts) < 2:
        return SeverityModel(tuple(grade_counts) or (0,), (), {})

    vocabulary, doc_frequencies = _select_informative_terms(examples, grade_counts)

    @F.arrow_udf(_SPARSE_ROW_SCHEMA)
    def vectorize(texts: pa.Array) -> pa.Array:
        return _pack_sparse_rows(_extract_features(texts, vocabulary))

    level = F.array_position(F.lit(list(grade_counts)), F.col("grade")) - 1
    features = materialize(
        examples.select("digest", level.alias("level"), vectorize("text").alias("row"))
    )
    active_mask = np.zeros(len(vocabulary), bool)
    candidates = np.arange(len(vocabulary))
    while True:
        n_to_add = max(
            np.searchsorted(
                np.cumsum(doc_frequencies[candidates]), counts_per_step, "right"
            ),
            1,
        )
        active_mask[candidates[:n_to_add]] = True
        weights, thresholds = _fit_selected_terms(features, active_mask, penalty)
        if active_mask.all():
            break
        candidates = np.flatnonzero(
            ~active_mask
            & (np.abs(_compute_gradient(features, weights, thresholds)) > penalty)
        )
        if not len(candidates):
            break
    nonzero_weights = {
        term: weight for term, weight in zip(vocabulary, weights.tolist()) if weight
    }
    return SeverityModel(
        tuple(grade_counts), tuple(thresholds.tolist()), nonzero_weights
    )


def with_severity(
    documents: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``toxic_probability`` (probability of a grade above 0) and a ``toxic`` flag.

    Existing columns with those names are replaced. Each row is scored independently on its full text, without a
    shuffle. Null or empty text gets the same score as text with no known terms.
    """
    limit_arrow_batch_size(documents.sparkSession)
    vocabulary = list(model.weights)
    weights = np.array(list(model.weights.values()))

    @F.arrow_udf("double")
    def linear_score(texts: pa.Array) -> pa.Array:
        return pa.array(_extract_features(texts, vocabulary).times(weights))

    score_col = unique_column_name(documents, "score")
    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col(score_col)))
            for threshold in model.thresholds
        ),
    ]
    severity = sum(
        (grade - prev_grade) * prob
        for (prev_grade, grade), prob in zip(pairwise((0, *model.grades)), tail_probs)
    )
    probability = next(
        (prob for grade, prob in zip(model.grades, tail_probs) if grade > 0), F.lit(0.0)
    )
    output_columns = {
        "severity": severity,
        "toxic_probability": probability,
        "toxic": probability >= min_probability,
    }
    return (
        documents.withColumn(score_col, linear_score("text"))
        .withColumns(output_columns)
        .drop(score_col)
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, min_probability: float = 0.5
) -> DataFrame:
    """Drop the rows that ``with_severity`` flags as toxic, leaving all input columns unchanged."""
    scored = with_severity(
        documents.select(F.struct("*").alias("row"), "text"), model, min_probability
    )
    return scored.filter("NOT toxic").select("row.*")


def _build_training_examples(
    documents: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    max_grades = (
        grades.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    matched_grades = max_grades.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_grades = matched_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = lookup_join(
        documents.select("doc_id", "text"), sampled_grades, ["doc_id"]
    )
    by_id = labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    by_text = by_id.groupBy(F.xxhash64("text").alias("digest"))
    return materialize(
        by_text.agg(F.max("grade").alias("grade"), F.max("text").alias("text"))
    )


def _select_informative_terms(
    examples: DataFrame, grade_counts: dict[int, int]
) -> tuple[list[str], np.ndarray]:
    """Return the terms significantly associated with the grade by a G-test, and their document frequencies.

    Common words are significant in a large sample but carry little information per document, so they are ranked last.
    """

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        n_words, word_ids, terms = _extract_terms(texts)
        text_indices, distinct_word_ids = np.divmod(
            pc.unique(segment_ids(n_words) * len(terms) + word_ids).to_numpy(),
            len(terms),
        )
        term_ids = np.column_stack(
            [distinct_word_ids, distinct_word_ids + len(terms) // 2]
        ).ravel()
        return pa.ListArray.from_arrays(
            2 * np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            terms.take(term_ids),
        )

    def g_test_contribution(grade: int) -> Column:
        observed = F.count_if(F.col("grade") == grade)
        return F.zeroifnull(
            2
            * observed
            * F.log(
                observed
                / F.count("*")
                * sum(grade_counts.values())
                / grade_counts[grade]
            )
        )

    occurrences = examples.select(
        "grade", F.explode(F.array_distinct(tokenize("text"))).alias("term")
    )
    term_stats = occurrences.groupBy("term").agg(
        sum(map(g_test_contribution, grade_counts)).alias("association"),
        F.count("*").alias("n"),
    )
    significant = term_stats.filter(F.col("association") >= MIN_CHI_SQUARED)
    ranked = sorted(
        significant.collect(), key=lambda row: (row.n / row.association, row)
    )
    return [row.term for row in ranked], np.array([row.n for row in ranked], np.int64)


def _fit_selected_terms(
    features: DataFrame, active_mask: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds on the terms in ``active_mask``. Only those features are collected to the driver."""

    @F.arrow_udf(_SPARSE_ROW_SCHEMA)
    def select_active_terms(rows: pa.Array) -> pa.Array:
        return _pack_sparse_rows(
            _unpack_sparse_rows(rows, len(active_mask)).only_columns(active_mask)
        )

    table = (
        features.withColumn("row", select_active_terms("row"))
        .toArrow()
        .sort_by("digest")
    )
    matrix = _unpack_sparse_rows(table["row"].combine_chunks(), int(active_mask.sum()))
    weights = np.zeros(len(active_mask))
    weights[active_mask], thresholds = fit_ordinal(
        matrix, table["level"].to_numpy(), penalty
    )
    return weights, thresholds


def _compute_gradient(
    features: DataFrame, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the loss with respect to every term weight, summed over all examples."""

    def sum_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in batches:
            matrix = _unpack_sparse_rows(batch["row"], len(weights))
            total += weight_gradient(
                matrix, batch["level"].to_numpy(), weights, thresholds
            )
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["term", "slope"]
        )

    partial_sums = features.mapInArrow(
        sum_partition_gradient, "term long, slope double"
    )
    gradient = np.zeros(len(weights))
    totals = partial_sums.groupBy("term").agg(F.sum("slope").alias("slope")).toArrow()
    gradient[totals["term"].to_numpy()] = totals["slope"].to_numpy()
    return gradient


def _pack_sparse_rows(matrix: SparseMatrix) -> pa.Array:
    offsets = np.searchsorted(matrix.row, np.arange(matrix.shape[0] + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (matrix.column.astype(np.int32), matrix.value)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _unpack_sparse_rows(rows: pa.Array, n_columns: int) -> SparseMatrix:
    columns, values = rows.flatten()
    row_indices = segment_ids(columns.value_lengths().to_numpy())
    return SparseMatrix(
        row_indices,
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(rows), n_columns),
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's word count, each word's dictionary index, and the distinct words followed by their stems.

    Words are lowercased runs of letters and digits.
    """
    words = WordBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _WORD_BYTES,
    )
    encoded = words.strings().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.string())
    stems = pc.utf8_replace_slice(
        distinct_words, STEM_LENGTH, len(words.data) + STEM_LENGTH, "-"
    )
    return (
        words.counts,
        encoded.indices.to_numpy(),
        pa.concat_arrays([distinct_words, stems]),
    )


def _extract_features(texts: pa.Array, vocabulary: list[str]) -> SparseMatrix:
    """Build a sparse document-term matrix of ``log1p`` term counts, down-weighted by text length."""
    n_words, word_ids, terms = _extract_terms(texts)
    vocab_indices = (
        pc.index_in(terms, pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
    )
    columns = vocab_indices.reshape(2, -1)[:, word_ids]
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (segment_ids(n_words) * n_columns + columns)[columns >= 0], return_counts=True
    )
    row, column = np.divmod(flat_indices, n_columns)
    values = np.log1p(counts) / np.log(np.e + n_words[row] / SHORT_TEXT_WORDS)
    return SparseMatrix(
        row, column, values.astype(np.float32), (len(texts), len(vocabulary))
    )
