import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexbeat.llm.automaton import SuffixAutomaton, find_internal_repeated_spans
from hexbeat.llm.substrings import remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=15)


def reference_remove_duplicate_substrings(rows, window):
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        tokens[i : i + window]
        for tokens in tokenized_docs
        for i in range(len(tokens) - window + 1)
    )
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        duplicate_starts = [
            i
            for i in range(len(tokens) - window + 1)
            if ngram_counts[tokens[i : i + window]] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(tokens), len(removed_positions), b" ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def summarize_cleaned_rows(cleaned_df):
    rows = cleaned_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return Counter(
        (*fields, b" ".join((text or "").encode().split())) for *fields, text in rows
    )


@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 2)), max_size=4), SEQUENCES)
def test_matching_statistics_equal_longest_repeated_suffix_lengths(passages, text):
    def count_occurrences(pattern):
        return sum(
            n_copies
            for tokens, n_copies in passages
            for i in range(len(tokens))
            if tokens[i : i + len(pattern)] == pattern
        )

    ends = range(1, len(text) + 1)
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in ends
    ]
    assert list(SuffixAutomaton.of(passages).matching_statistics(text)) == expected


@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 2)), max_size=4), st.integers(1, 5))
def test_internal_repeated_spans_match_automaton_scan(passages, min_words):
    automaton = SuffixAutomaton.of(passages)
    assert find_internal_repeated_spans(passages, min_words) == [
        automaton.repeated_spans(tokens, min_words) for tokens, _ in passages
    ]


@pytest.mark.parametrize("broadcast_words", [0, 1500, 10**6])
def test_removal_matches_brute_force_for_any_broadcast_limit(sharded, broadcast_words):
    shared_passage_rows = [
        (
            doc_id,
            f"{generate_text(40, doc_id)}\n{generate_text(60, 0)}  {generate_text(40, -doc_id - 99)}",
        )
        for doc_id in range(1, 40)
    ]
    borderline_rows = [
        (100 + 2 * n + k, f"{n}{k} {generate_text(n, 100 + n)} {k}")
        for n in (34, 35, 36)
        for k in (0, 1)
    ]
    periodic_rows = [
        (200, "a " * 35),
        (201, "b " * 36),
        (202, "c d e " * 400),
        (203, " x ".join([generate_text(35, 203)] * 2)),
    ]
    rows = shared_passage_rows + borderline_rows + periodic_rows + EDGE_CASE_TEXTS
    cleaned_df = remove_repeats(
        make_documents_df(sharded, rows),
        35,
        shard_words=3000,
        broadcast_words=broadcast_words,
    )
    assert summarize_cleaned_rows(cleaned_df) == Counter(
        reference_remove_duplicate_substrings(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 12])
def test_removal_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ] + [(60, "c")]
    cleaned_df = remove_repeats(
        make_documents_df(spark, rows), window, shard_words=2000, broadcast_words=1000
    )
    assert summarize_cleaned_rows(cleaned_df) == Counter(
        reference_remove_duplicate_substrings(rows, window)
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " Kept\tas is.\n\nx y z end\n"),
        (2, "x  y\nz tail"),
        (3, "head\nx y z\n"),
        (4, " a\n b "),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "n_removed"
    )
    cleaned_df = remove_repeats(docs_df, 3).orderBy("doc_id")
    assert cleaned_df.columns == [*docs_df.columns, "n_words", "removed"]
    assert [
        (row.text, row.removed, row.n_removed, row.key, row.spans)
        for row in cleaned_df.collect()
    ] == [
        (" Kept\tas is.\n\nend\n", [[3, 6]], 3, "mine", "mine"),
        ("tail", [[0, 3]], 3, "mine", "mine"),
        ("head\n", [[1, 4]], 3, "mine", "mine"),
        (" a\n b ", [], 0, "mine", "mine"),
        (None, [], 0, "mine", "mine"),
    ]
