"""Partition a corpus into reference shards so that duplicate word sequences are co-located in one shard.

Each sliding window of words has an anchor (its minimizer): the smallest hash among its n-grams, so identical windows
have the same anchor. Consecutive windows with the same anchor form a passage. Every window belongs to exactly one
passage, and a passage whose anchor occurs nowhere else cannot contain a duplicate.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched, chain, groupby, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hexbeat.llm.batches import (
    WordBatch,
    splitmix64,
    concat_ranges,
    slice_hashes,
    sliding_min,
)
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

ANCHOR_WORDS = 8
# Periodic text keeps the same anchor indefinitely, so passages are capped at this many windows.
MAX_PASSAGE_WINDOWS = 256
MAX_CACHED_WINDOWS = 200_000
PIECES_PER_BATCH = 2048

_MEMBER_TYPE = pa.struct(
    dict.fromkeys(("anchor", "digest", "start", "words"), pa.int64())
)
_PIECE_TYPE = pa.struct(
    {
        "shard": pa.int64(),
        "copies": pa.int64(),
        "text": pa.binary(),
        "members": pa.list_(_MEMBER_TYPE),
    }
)


class PassageBatch(NamedTuple):
    """A batch's passages: document index, word range in the batch, anchor, and whether it recurs in the passage."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, hashes: np.ndarray, window_size: int) -> PassageBatch:
        ngram_size = min(ANCHOR_WORDS, window_size)
        ngram_hashes = hashes
        for offset in range(1, ngram_size):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[offset:]
            )
        ngram_hashes = splitmix64(ngram_hashes)
        # Pack the position into the low 32 bits, so the minimum also gives its position and ties go to the leftmost.
        minimizers = sliding_min(
            ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64),
            window_size - ngram_size + 1,
        )
        window_starts = concat_ranges(
            words.firsts[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        anchor_positions = (minimizers[window_starts] & 0xFFFFFFFF).view(np.int64)
        anchors = ngram_hashes[anchor_positions].view(np.int64)

        is_run_start = np.isin(window_starts, words.firsts, kind="table")
        is_run_start[1:] |= anchors[1:] != anchors[:-1]
        window_idx = np.arange(len(window_starts))
        first = np.flatnonzero(
            (window_idx - np.maximum.accumulate(window_idx * is_run_start))
            % MAX_PASSAGE_WINDOWS
            == 0
        )
        last = np.append(first, len(window_starts))[1:] - 1
        doc_idx = np.searchsorted(words.firsts, window_starts[first], "right") - 1
        return cls(
            doc_idx,
            window_starts[first],
            window_starts[last] + window_size,
            anchors[first],
            anchor_positions[first] != anchor_positions[last],
        )


def find_candidate_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``key``, ``start``, ``words``, ``anchor`` and ``digest`` for passages whose anchor is not unique."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch.of(batch["text"])
            hashes = words.hashes()
            passage_batch = PassageBatch.of(words, hashes, window_size)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(passage_batch.owner),
                    "start": passage_batch.start - words.firsts[passage_batch.owner],
                    "words": passage_batch.end - passage_batch.start,
                    "anchor": passage_batch.anchor,
                    "digest": slice_hashes(
                        hashes, passage_batch.start, passage_batch.end
                    ).view(np.int64),
                    "recurs": passage_batch.recurs,
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start long, words long, anchor long, digest long, recurs boolean"
    passages = materialize(texts.mapInArrow(split_into_passages, schema))
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.expr("count(*) > 1 OR any(recurs) AS shared"))
        .where("shared")
    )
    return materialize(
        lookup_join(
            passages.drop("recurs"),
            repeated_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
        )
    )


def deduplicate_passages(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its ``copies`` and per-anchor ``anchor_words`` and ``anchor_uses``."""
    distinct_passages = materialize(
        candidates.groupBy("anchor", "digest", "words")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
        )
        .select("anchor", "digest", "words", "copies", "place.*")
    )
    anchor_stats = distinct_passages.groupBy("anchor").agg(
        F.sum("words").alias("anchor_words"), F.avg("copies").alias("anchor_uses")
    )
    return materialize(lookup_join(distinct_passages, anchor_stats, ["anchor"]))


def build_reference_shards(
    texts: DataFrame, passages: DataFrame, window_size: int, shard_words: int, few: bool
) -> DataFrame:
    """Extract the windows of distinct passages as pieces of ``text``, in shards of about ``shard_words`` words.

    ``members`` lists the passages that a piece represents, each with its start offset relative to the piece. Set
    ``few`` when the number of passages is known to be small enough for a broadcast join.
    """

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _PassageExtractor(window_size, n_shards, shard_words)
        for batch in batches:
            documents = zip(
                batch["text"].cast(pa.large_binary()).to_pylist(),
                batch["wanted"].to_pylist(),
            )
            for pieces in batched(
                chain.from_iterable(starmap(extractor.pieces, documents)),
                PIECES_PER_BATCH,
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    n_shards = math.ceil(
        (
            passages.agg(F.sum(max_stored_words(window_size, shard_words))).first()[0]
            or 1
        )
        / shard_words
    )
    requests = passages.groupBy("key").agg(
        F.sort_array(F.collect_list(F.array(*_PassageRequest._fields))).alias("wanted")
    )
    pieces = texts.join(F.broadcast(requests) if few else requests, "key").mapInArrow(
        extract_pieces, from_arrow_type(_PIECE_TYPE)
    )
    # Fix the partition count so AQE does not coalesce by size: a shard takes far longer to index than its bytes suggest.
    return pieces.repartition(
        min(n_shards, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        "shard",
    )


def max_stored_words(window_size: int, shard_words: int) -> Column:
    """Return an upper bound on the number of words that a distinct passage adds to the shards."""
    exploded_words = (F.col("words") - window_size + 1) * window_size
    return F.when(F.col("anchor_words") > shard_words, exploded_words).otherwise(
        F.col("words")
    )


class _PassageRequest(NamedTuple):
    start: int
    words: int
    anchor: int
    digest: int
    copies: int
    anchor_words: int

    @property
    def end(self) -> int:
        return self.start + self.words

    @property
    def is_unrivalled(self) -> bool:
        """Whether the passage has duplicates and no other passage shares its anchor, so it can go to any shard."""
        return self.copies > 1 and self.anchor_words == self.words


class _PassageExtractor:
    """Extracts the requested passages from the documents of a single Spark task."""

    def __init__(self, window_size: int, n_shards: int, shard_words: int) -> None:
        self._window = window_size
        self._n_shards = n_shards
        self._shard_words = shard_words
        self._sent = Counter()

    def pieces(self, text: bytes, requests: list[list[int]]) -> Iterator[tuple]:
        words = text.split()
        for shard_key, copies, start, end, members in self._stretches(
            words, list(starmap(_PassageRequest, requests))
        ):
            member_rows = [
                (member.anchor, member.digest, member.start - start, member.words)
                for member in members
            ]
            yield shard_key % self._n_shards, copies, b" ".join(
                words[start:end]
            ), member_rows

    def _stretches(
        self, words: list[bytes], requests: list[_PassageRequest]
    ) -> Iterator[tuple]:
        """Yield spans keyed by anchor, merging adjacent ``is_unrivalled`` passages so their overlap is stored once."""
        runs = []
        for passage in requests:
            extends_run = (
                runs
                and runs[-1][-1].is_unrivalled
                and runs[-1][-1].end == passage.start + self._window - 1
            )
            if passage.anchor_words > self._shard_words:
                yield from self._windows(words, passage)
            elif (
                extends_run
                and passage.is_unrivalled
                and passage.end - runs[-1][0].start <= self._shard_words
            ):
                runs[-1].append(passage)
            else:
                runs.append([passage])
        yield from (
            (run[0].anchor, run[0].copies, run[0].start, run[-1].end, run)
            for run in runs
        )

    def _windows(self, words: list[bytes], passage: _PassageRequest) -> Iterator[tuple]:
        """Handle a skewed anchor whose passages exceed one shard by partitioning each window by its own hash.

        Two occurrences are enough to confirm a duplicate, so a task sends no more than that to a window's shard.
        Further occurrences are partitioned by passage digest instead.
        """
        if len(self._sent) > MAX_CACHED_WINDOWS:
            self._sent.clear()
        duplicate_starts = []
        for start in range(passage.start, passage.end - self._window + 1):
            window_hash = xxhash.xxh3_128_intdigest(
                b" ".join(words[start : start + self._window])
            )
            if self._sent[window_hash] > 1:
                duplicate_starts.append(start)
            else:
                self._sent[window_hash] += passage.copies
                yield window_hash, passage.copies, start, start + self._window, [
                    passage
                ]
        for _, run in groupby(
            enumerate(duplicate_starts), lambda pair: pair[1] - pair[0]
        ):
            starts = [start for _, start in run]
            yield passage.digest, 2, starts[0], starts[-1] + self._window, [passage]
