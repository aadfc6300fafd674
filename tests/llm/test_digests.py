import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hexbeat.llm import digests
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    generate_text(150, 1),
    "",
    "short",
    "a" * 200 + generate_text(40, 2),
    generate_text(300, 3),
]


def levels_of(text):
    levels = digests._compute_entropy_levels(*digests._pad_texts(pa.array([text])))
    return levels[levels < digests.ENTROPY_LEVELS].tolist()


@pytest.mark.parametrize("text", TEXTS)
def test_rolling_entropy_matches_per_window_entropy(text):
    data = text.encode().ljust(64, b"\0")
    window_counts = [
        Counter(data[offset : offset + 64]).values() for offset in range(len(data) - 63)
    ]
    entropies = [
        sum(n / 64 * math.log2(64 / n) for n in byte_counts)
        for byte_counts in window_counts
    ]
    np.testing.assert_allclose(
        levels_of(text), np.array(entropies) / 6 * 1000 - 0.5, atol=0.55
    )


def test_selects_features_with_lowest_rank_in_enough_sliding_windows():
    rank_by_level = np.append(np.random.default_rng(0).permutation(1001), 1001)
    doc_indices, _ = digests._extract_features(pa.array(TEXTS), rank_by_level)
    for doc_index, text in enumerate(TEXTS):
        ranks = rank_by_level[levels_of(text)]
        spans = [
            range(max(end - 64, 0), min(end, len(ranks)))
            for end in range(1, len(ranks) + 64)
        ]
        votes = Counter(min(span, key=ranks.__getitem__) for span in spans)
        assert (doc_indices == doc_index).sum() == len(
            {
                text.encode()[offset : offset + 64]
                for offset, n in votes.items()
                if n >= 16
            }
        )


def test_entropy_ranks_are_ordered_by_corpus_frequency(spark):
    ranks = digests.compute_entropy_ranks(
        make_documents_df(spark, list(enumerate(TEXTS)))
    )
    counts = Counter(level for text in TEXTS for level in levels_of(text))
    assert sorted(range(1001), key=ranks.__getitem__) == sorted(
        range(1001), key=counts.__getitem__
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(4000, 1)
    other_text = generate_text(4000, 2)
    variants = [
        text,
        "moved " + text,
        text[: len(text) // 2] + other_text[len(other_text) // 2 :],
        other_text,
        None,
    ]
    df = make_documents_df(spark, list(enumerate(variants)))
    ranks = digests.compute_entropy_ranks(df)
    similarity = digests.fingerprint_similarity(
        digests.fingerprint(F.lit(text), ranks),
        digests.fingerprint(F.col("text"), ranks),
    )
    identical, shifted, half_overlap, unrelated, empty = (
        score for _, score in sorted(df.select("doc_id", similarity).collect())
    )
    assert identical == 1
    assert shifted > 0.9
    assert 0.35 < half_overlap < 0.65
    assert max(unrelated, empty) < 0.08


def test_edge_case_texts_get_bloom_filter_fingerprints(spark):
    rows = digests.with_fingerprint(
        with_conflicting_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS), "fingerprint"
        )
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    filter_counts = {
        row.doc_id: len(base64.b64decode(row.fingerprint)) / 256 for row in rows
    }
    assert filter_counts[900] == filter_counts[906] == 1
    assert filter_counts[905] > 20
