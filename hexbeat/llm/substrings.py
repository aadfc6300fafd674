"""Substring deduplication: remove long word sequences that occur more than once in a corpus.

Candidate passages are partitioned into reference shards, and a suffix automaton is built for each shard. Matching
statistics against those automata determine which spans are removed.

Shards of the most frequent passages are broadcast, up to a size limit, and documents are matched against them
map-side. Broadcasting every shard of a large corpus would copy the whole corpus to each executor, so each remaining
passage is matched once, in the task that holds its shard, and its spans are joined back to the documents containing it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.automaton import Passage, SuffixAutomaton, find_internal_repeated_spans
from hexbeat.llm.batches import WordBatch, segment_ids
from hexbeat.llm.budgets import most_used_within_budget
from hexbeat.llm.corpus import document_key, unique_column_name, with_struct_fields
from hexbeat.llm.passages import (
    PassageBatch,
    find_candidate_passages,
    deduplicate_passages,
    build_reference_shards,
    max_stored_words,
)
from hexbeat.plans.joins import estimate_fixed_row_bytes, lookup_join
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

Spans = list[list[int]]

_SPANS_TYPE = "array<array<long>>"
_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor", "digest", "first", "end")]
)
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.list_(pa.int64())),
    }
)


def remove_repeats(
    documents: DataFrame,
    min_words: int = 35,
    shard_words: int = 20_000,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs at another position in any document.

    All occurrences are removed. Adds ``n_words``, ``n_removed`` and ``removed`` (the maximal ``[start, end)`` spans of
    word indices), replacing existing columns with those names. Whitespace outside the spans is preserved. Words are
    compared by 64-bit hash. ``shard_words`` and ``broadcast_words`` bound task and broadcast memory and do not affect
    the result.

    Every input row is returned. Null, empty and short texts are unchanged. Duplicate rows count as repeats, and ids
    may be null or non-unique. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long")
    limit_arrow_batch_size(documents.sparkSession)
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    keyed_documents = documents.withColumn(key_col, document_key())
    texts = keyed_documents.select("doc_id", "text", F.col(key_col).alias("key"))
    candidates = find_candidate_passages(texts, min_words)
    passages = deduplicate_passages(candidates)

    is_frequent = most_used_within_budget(
        passages,
        "anchor",
        F.col("anchor_uses"),
        max_stored_words(min_words, shard_words),
        broadcast_words,
    )
    automata = _broadcast_automata(
        build_reference_shards(
            texts, passages.filter(is_frequent), min_words, shard_words, few=True
        )
    )
    if (
        n_remaining_words := passages.filter(~is_frequent)
        .agg(F.sum("words"))
        .first()[0]
    ):
        shards = build_reference_shards(
            texts, passages.filter(~is_frequent), min_words, shard_words, few=False
        )
        document_spans = _find_spans_by_document(
            candidates, shards, min_words, n_remaining_words
        )
        keyed_documents = keyed_documents.join(
            document_spans.toDF(key_col, spans_col), key_col, "left"
        )
    else:
        keyed_documents = keyed_documents.withColumn(
            spans_col, F.lit(None).cast(_SPANS_TYPE)
        )

    @F.arrow_udf(f"text string, n_words long, n_removed long, removed {_SPANS_TYPE}")
    def clean_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _PassageMatcher(automata.value, min_words)
        for batch, joined_spans in batches:
            words = WordBatch.of(batch)
            spans_by_row = [spans or [] for spans in joined_spans.to_pylist()]
            for text_index, spans in matcher.spans(words):
                spans_by_row[text_index] += spans
            is_valid = batch.is_valid().to_pylist()
            yield pa.array(
                [
                    _remove_spans(words, row, spans_by_row[row], is_valid[row])
                    for row in range(len(batch))
                ],
                _RESULT_TYPE,
            )

    return with_struct_fields(
        keyed_documents, clean_texts.asNondeterministic()("text", spans_col)
    ).drop(key_col, spans_col)


def _hash_passages(shard: pa.Table) -> list[Passage]:
    words = WordBatch.of(shard["text"].combine_chunks())
    hashes = words.hashes().tolist()
    bounds = pairwise(words.firsts.tolist())
    return [
        (hashes[start:end], copies)
        for (start, end), copies in zip(bounds, shard["copies"].to_pylist())
    ]


def _broadcast_automata(shards: DataFrame) -> Broadcast:
    """Build each shard's automaton on the executors, then broadcast the automata with their anchors."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(_hash_passages(shard))
        anchors = (
            shard["members"]
            .combine_chunks()
            .flatten()
            .field("anchor")
            .unique()
            .to_pylist()
        )
        return pa.table({"packed": [pickle.dumps((anchors, tuple(automaton)))]})

    serialized_shards = (
        shards.groupBy("shard").applyInArrow(build_automaton, "packed binary").collect()
    )
    return shards.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.packed) for row in serialized_shards]
    )


def _find_spans_by_document(
    candidates: DataFrame, shards: DataFrame, min_words: int, n_words: int
) -> DataFrame:
    """Find the repeated spans within each shard and group them by document key.

    ``n_words``, the total word count of the passages, is an upper bound on the number of spans.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        repeated_spans = find_internal_repeated_spans(_hash_passages(shard), min_words)
        members = shard["members"].combine_chunks()
        columns = segment_ids(members.value_lengths().to_numpy()), *map(
            np.asarray, members.flatten().flatten()
        )
        span_rows = [
            (anchor, digest, max(start - offset, 0), min(end - offset, length))
            for passage_index, anchor, digest, offset, length in np.column_stack(
                columns
            ).tolist()
            for start, end in repeated_spans[passage_index]
        ]
        return pa.table(
            list(np.array(span_rows, np.int64).reshape(-1, 4).T), _SPAN_SCHEMA
        )

    spans = shards.groupBy("shard").applyInArrow(
        match_shard, "anchor long, digest long, first long, end long"
    )
    candidate_spans = lookup_join(
        candidates,
        spans,
        ["anchor", "digest"],
        lookup_bytes=n_words * estimate_fixed_row_bytes(spans),
    )
    return candidate_spans.groupBy("key").agg(
        F.expr("collect_list(array(start + first, start + end))")
    )


class _PassageMatcher:
    """Matches document passages against the broadcast automata that contain their anchors.

    Results are cached, so each distinct passage is matched once per task. Every cached passage is also in the
    automata, which bounds the cache size.
    """

    def __init__(self, shards: list[tuple[list[int], tuple]], min_words: int) -> None:
        self._min_words = min_words
        self._automata = defaultdict(list)
        for anchors, arrays in shards:
            automaton = SuffixAutomaton(*arrays)
            for anchor in anchors:
                self._automata[anchor].append(automaton)
        self._streamed: dict[bytes, Spans] = {}

    def spans(self, words: WordBatch) -> Iterator[tuple[int, Spans]]:
        hashes = words.hashes()
        text_indices, start, end, anchor, _ = PassageBatch.of(
            words, hashes, self._min_words
        )
        has_automaton = np.fromiter(
            map(self._automata.__contains__, anchor.tolist()), bool, len(anchor)
        )
        locations = np.column_stack(
            [text_indices, start - words.firsts[text_indices], start, end, anchor]
        )[has_automaton]
        for row, offset, start, end, anchor in locations.tolist():
            yield row, [
                [offset + span_start, offset + span_end]
                for span_start, span_end in self._repeats(hashes[start:end], anchor)
            ]

    def _repeats(self, passage: np.ndarray, anchor: int) -> Spans:
        if (cache_key := passage.tobytes()) not in self._streamed:
            matches = (
                automaton.repeated_spans(passage.tolist(), self._min_words)
                for automaton in self._automata[anchor]
            )
            self._streamed[cache_key] = list(chain.from_iterable(matches))
        return self._streamed[cache_key]


def _remove_spans(
    words: WordBatch, row: int, spans: Spans, is_valid: bool
) -> tuple[bytes | None, int, int, Spans]:
    """Remove each span from a text with its trailing whitespace, or its leading whitespace if it ends the text."""
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    word_start, word_end = words.firsts[row : row + 2].tolist()
    starts = words.starts[word_start:word_end]
    ends = words.ends[word_start:word_end]
    bounds = [words.offsets[row]]
    for start, end in merged:
        if end < len(starts):
            bounds += [starts[start], starts[end]]
        else:
            bounds += [ends[start - 1] if start else starts[0], ends[-1]]
    bounds.append(words.offsets[row + 1] - 1)
    cleaned_text = b"".join(
        words.data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
    )
    return (
        cleaned_text if is_valid else None,
        len(starts),
        sum(end - start for start, end in merged),
        merged,
    )
