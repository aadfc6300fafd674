"""Similarity digests from statistically improbable features (Roussev, 2010).

Every 64-byte window of a text is ranked by how rare its entropy is in the corpus. A window is selected as a feature if
it is the rarest in enough of the neighbourhoods that contain it, so selection depends only on nearby text. Features are
inserted into a sequence of small Bloom filters, and similarity is the filters' bit overlap beyond what chance predicts.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.batches import uint64_windows, splitmix64, sliding_min, to_utf8_buffer
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 64
ENTROPY_LEVELS = 1001
MIN_POPULARITY = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# c * log2(c) for each possible count c of a byte in a window. Fixed point keeps the rolling sum from drifting.
_ENTROPY_TERMS = np.array(
    [round(c * math.log2(c or 1) * 1024) for c in range(WINDOW_BYTES + 1)], np.int32
)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)


def compute_entropy_ranks(documents: DataFrame) -> list[int]:
    """Return the rank of each entropy level by its frequency over all windows in the corpus, rarest first.

    Digests are only comparable if they were built with the same ranks. Ties are broken by lowest entropy; for an empty
    table, all levels tie.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ENTROPY_LEVELS, np.int64)
        for batch in batches:
            totals += np.bincount(
                _compute_entropy_levels(*_pad_texts(batch["text"])),
                minlength=ENTROPY_LEVELS + 1,
            )[:-1]
        yield pa.record_batch(
            {"level": np.flatnonzero(totals), "windows": totals[totals > 0]}
        )

    limit_arrow_batch_size(documents.sparkSession)
    counts_df = (
        documents.select("text")
        .mapInArrow(count_levels, "level long, windows long")
        .groupBy("level")
        .sum("windows")
    )
    window_counts = dict(counts_df.collect())
    return np.argsort(
        sorted(range(ENTROPY_LEVELS), key=lambda level: window_counts.get(level, 0))
    ).tolist()


def with_fingerprint(
    documents: DataFrame, ranks: Sequence[int] | None = None
) -> DataFrame:
    """Add or overwrite ``fingerprint``, computed over each full ``text``. All rows are kept and none are shuffled."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn(
        "fingerprint",
        fingerprint(F.col("text"), ranks or compute_entropy_ranks(documents)),
    )


def fingerprint(text: Column, ranks: Sequence[int]) -> Column:
    """Return a text's Base64-encoded Bloom filters: at least one filter, and about 4 percent of the text's size.

    A text shorter than one window is a single feature, and null is treated as empty. Equal texts get equal digests.
    """
    rank_by_level = np.array([*ranks, ENTROPY_LEVELS], np.int64)

    @F.arrow_udf("string")
    def digest_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_bloom_filters(*_extract_features(texts, rank_by_level), len(texts)),
            pa.string(),
        )

    return digest_udf(text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Score two fingerprints from 0 (unrelated) to 1 (identical), or null if either is null.

    The score approximates the fraction of shared text. Each filter is matched with the most similar filter of the other
    fingerprint, and the match scores are averaged, weighted by the number of set bits.
    """

    @F.arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_digest_similarity(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return similarity_udf(first, second)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a window of zeros to each text, so short texts fill a window and no neighbourhood spans two texts."""
    return to_utf8_buffer(texts, bytes(WINDOW_BYTES))


def _compute_entropy_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy level of the window starting at each byte, or ``ENTROPY_LEVELS`` if none starts there."""
    n_equal_before, n_equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        n_equal_before[distance:] += is_equal
        n_equal_after[:-distance] += is_equal
    deltas = _ENTROPY_TERM_DELTAS.take(n_equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_TERM_DELTAS.take(n_equal_after[:-WINDOW_BYTES])
    term_sums = np.roll(np.cumsum(deltas, dtype=np.int32), 1 - WINDOW_BYTES)
    levels = (
        (_ENTROPY_TERMS[-1] - term_sums) * (ENTROPY_LEVELS - 1) // _ENTROPY_TERMS[-1]
    )

    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - 2 * WINDOW_BYTES + 1, 1)
    is_invalid = np.repeat(
        np.tile([False, True], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )
    levels[is_invalid] = ENTROPY_LEVELS
    return levels


def _extract_features(
    texts: pa.Array, rank_by_level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature, in order of occurrence and deduplicated within each text."""
    data, offsets = _pad_texts(texts)
    ranks = rank_by_level.take(
        np.pad(
            _compute_entropy_levels(data, offsets),
            (WINDOW_BYTES - 1, 0),
            constant_values=ENTROPY_LEVELS,
        )
    )
    rarest = sliding_min(ranks << 32 | np.arange(len(ranks)), WINDOW_BYTES)
    run_bounds = np.concatenate(
        [[0], np.flatnonzero(rarest[1:] != rarest[:-1]) + 1, [len(rarest)]]
    )
    popular = rarest[run_bounds[:-1][np.diff(run_bounds) >= MIN_POPULARITY]]
    starts = (popular[popular >> 32 < ENTROPY_LEVELS] & 0xFFFFFFFF) - (WINDOW_BYTES - 1)

    uint64_values = uint64_windows(data)
    hashes = np.ones(len(starts), np.uint64)
    for byte_offset in range(0, WINDOW_BYTES, 8):
        hashes = splitmix64(hashes ^ uint64_values[starts + byte_offset])
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    unique_idx = np.sort(
        np.unique(hashes + text_idx.view(np.uint64), return_index=True)[1]
    )
    return text_idx[unique_idx], hashes[unique_idx]


def _build_bloom_filters(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> list[str]:
    n_features = np.bincount(text_idx, minlength=n_texts)
    filter_offsets = np.append(0, np.cumsum(-(-n_features // FEATURES_PER_FILTER)))
    feature_idx = (
        np.arange(len(text_idx)) - (np.cumsum(n_features) - n_features)[text_idx]
    )
    filter_idx = filter_offsets[text_idx] + feature_idx // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[start:end]).decode()
        for start, end in pairwise(filter_offsets.tolist())
    ]


def _decode_bloom_filters(digest: str) -> list[tuple[int, int]]:
    """Return each filter as an integer bitset, paired with its number of set bits."""
    raw = base64.b64decode(digest)
    filter_bytes = FILTER_BITS // 8
    filters = (
        int.from_bytes(raw[start : start + filter_bytes])
        for start in range(0, len(raw), filter_bytes)
    )
    return [(bits, bits.bit_count()) for bits in filters]


def _digest_similarity(first: str, second: str) -> float:
    left = _decode_bloom_filters(first)
    right = _decode_bloom_filters(second)
    weighted_sum = sum(
        n
        * max(
            _filter_correlation((bits & other_bits).bit_count(), n, m)
            for other_bits, m in other_filters
        )
        for filters, other_filters in ((left, right), (right, left))
        for bits, n in filters
    )
    return weighted_sum / sum(n for _, n in left + right)


def _filter_correlation(n_common: int, n: int, m: int) -> float:
    """Return the correlation of two filters with ``n`` and ``m`` set bits, clamping negative values to 0."""
    return max(n_common * FILTER_BITS - n * m, 0) / math.sqrt(
        n * (FILTER_BITS - n) * m * (FILTER_BITS - m)
    )
