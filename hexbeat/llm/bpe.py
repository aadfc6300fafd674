"""Byte-pair encoding (BPE) that caches the token ids of text shared between documents.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the preceding bytes only, so shared
text yields identical chunks at any offset. Duplicate chunks are encoded once and broadcast. A boundary may fall inside
a word, so a growing window around each one (a seam) is re-encoded until both ends match the chunks' own token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexbeat.llm.batches import splitmix64, to_utf8_buffer
from hexbeat.llm.budgets import most_used_within_budget
from hexbeat.llm.corpus import with_struct_fields
from hexbeat.llm.word_encoder import WordEncoder, find_word_boundaries
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES, MIN_CHUNK_BYTES = 1024, 64
SHARED_CACHE_BYTES = 2**25
# Number of words re-encoded on each side of a chunk boundary on the first attempt. Each part of a split word counts.
INITIAL_SEAM_WIDTH = 2

_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    cache_bytes: int = SHARED_CACHE_BYTES,
) -> DataFrame:
    """Add ``ids``, the ``tokenizers`` encoding of each full ``text``, without added tokens, truncation or padding.

    ``chunk_bytes`` is the average chunk size. The most frequent chunks are cached, up to ``cache_bytes`` of text, which
    bounds the broadcast size; the rest are encoded in the task that reads them. Neither setting affects the ids. The
    documents are never shuffled. Tokenizers whose tokens span word boundaries are rejected.

    Null or empty text yields an empty array. All rows and columns are preserved, except that ``ids`` is overwritten.
    """
    encode_fn = _make_encode_fn(
        documents,
        _broadcast_tokenizer(documents, tokenizer_path),
        chunk_bytes,
        cache_bytes,
    )
    return documents.withColumn("ids", F.arrow_udf(encode_fn, "array<int>")("text"))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens. Null and unknown ids are skipped."""
    definition = _broadcast_tokenizer(encoded_df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_or_build(definition, _decoding), batches)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    cache_bytes: int = SHARED_CACHE_BYTES,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single UDF, so each task needs one Python worker instead of two."""
    definition = _broadcast_tokenizer(documents, tokenizer_path)
    encode_fn = _make_encode_fn(documents, definition, chunk_bytes, cache_bytes)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_fn = _get_or_build(definition, _decoding)
        return (
            pa.StructArray.from_arrays([ids, decode_fn(ids)], ["ids", "decoded"])
            for ids in encode_fn(batches)
        )

    return with_struct_fields(documents, round_trip_udf("text"))


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    limit_arrow_batch_size(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )


def _get_or_build[Built](
    definition: Broadcast, factory: Callable[[str], Built]
) -> Built:
    """Return ``factory(definition.value)``, cached on the broadcast variable so a worker reuses it across tasks."""
    cache = vars(definition).setdefault("built", {})
    if factory.__name__ not in cache:
        cache[factory.__name__] = factory(definition.value)
    return cache[factory.__name__]


def _make_encode_fn(
    documents: DataFrame, definition: Broadcast, chunk_bytes: int, cache_bytes: int
) -> Callable:
    """Encode and broadcast the shared chunks, then return a function that maps batches of texts to token ids."""
    WordEncoder(definition.value).check()
    chunk_cache = _encode_shared_chunks(
        documents.select("text"), definition, chunk_bytes, cache_bytes
    )
    cache_broadcast = documents.sparkSession.sparkContext.broadcast(chunk_cache)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_or_build(definition, WordEncoder)
        for texts in batches:
            yield _encode_and_splice_chunks(
                Chunks.of(texts, chunk_bytes), encoder, cache_broadcast.value
            )

    return encode_batches


def _decoding(definition: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    vocab = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )
    decoder = tokenizer.decoder

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(vocab))
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        token_lists = pa.ListArray.from_arrays(offsets, vocab.take(ids[in_vocab]))
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    return decode_batch


class Chunks(NamedTuple):
    """A batch's UTF-8 bytes, with text boundaries (``offsets``) and chunk boundaries (``cuts``, a superset of them)."""

    data: np.ndarray
    offsets: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, chunk_bytes: int) -> Chunks:
        """Split each text at character boundaries where the gear hash of the last 16 bytes is within a threshold."""
        data, offsets = to_utf8_buffer(texts)
        rolling_hash = _GEAR_TABLE.take(data)
        for step in (1, 2, 4, 8):
            rolling_hash[step:] += rolling_hash[:-step] << step
        candidates = np.flatnonzero(rolling_hash[:-1] <= 2**16 // chunk_bytes) + 1
        cuts = np.union1d(candidates[data[candidates] & 0xC0 != 0x80], offsets)
        # Each chunk must contain a word boundary, or a very long word would be re-encoded at every cut inside it.
        n_bounds_before = np.searchsorted(find_word_boundaries(data, offsets), cuts)
        valid_cuts = cuts[1:][
            (np.diff(cuts) >= MIN_CHUNK_BYTES) & (np.diff(n_bounds_before) > 0)
        ]
        return cls(data, offsets, np.union1d(valid_cuts, offsets))

    def contents(self) -> list[bytes]:
        buffer = self.data.tobytes()
        return [buffer[start:end] for start, end in pairwise(self.cuts.tolist())]


def _encode_shared_chunks(
    texts: DataFrame, definition: Broadcast, chunk_bytes: int, budget: int
) -> dict[bytes, bytes]:
    """Return packed token ids by chunk digest. One scan counts digests; a second fetches the selected chunks' text."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := Chunks.of(batch["text"], chunk_bytes).contents():
                yield pa.record_batch(
                    {
                        "digest": list(map(_digest, chunks)),
                        "size": list(map(len, chunks)),
                    }
                )

    sizes_df = texts.mapInArrow(hash_chunks, "digest binary, size long").filter(
        F.col("size") >= MIN_CHUNK_BYTES
    )
    dupes_df = materialize(
        sizes_df.groupBy("digest", "size").count().filter("count > 1")
    )
    selected_df = dupes_df.filter(
        most_used_within_budget(
            dupes_df, "digest", F.col("count"), F.col("size"), budget
        )
    )
    selected_digests = texts.sparkSession.sparkContext.broadcast(
        {bytes(row.digest) for row in selected_df.collect()}
    )

    def fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = Chunks.of(batch["text"], chunk_bytes).contents()
            matches = [
                chunk for chunk in chunks if _digest(chunk) in selected_digests.value
            ]
            yield pa.record_batch({"chunk": pa.array(matches, pa.binary())})

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_or_build(definition, WordEncoder)
        for batch in batches:
            digests = list(map(_digest, batch["chunk"].to_pylist()))
            yield pa.record_batch(
                {"digest": digests, "ids": encoder.texts(batch["chunk"])}
            )

    if not selected_digests.value:
        return {}
    ids_df = (
        texts.mapInArrow(fetch_chunks, "chunk binary")
        .distinct()
        .mapInArrow(encode_chunks, "digest binary, ids binary")
    )
    return {bytes(digest): bytes(ids) for digest, ids in ids_df.collect()}


def _digest(chunk: bytes) -> bytes:
    return xxhash.xxh3_128_digest(chunk)


def _encode_and_splice_chunks(
    chunks: Chunks, encoder: WordEncoder, cache: dict[bytes, bytes]
) -> pa.Array:
    """Look up each chunk's ids in ``cache``, encode the misses, and splice each text's chunks together at the seams."""
    data, offsets, cuts = chunks
    word_bounds = find_word_boundaries(data, offsets)
    ids = [cache.get(_digest(chunk)) for chunk in chunks.contents()]
    misses = np.flatnonzero([cached_ids is None for cached_ids in ids])
    for idx, chunk_ids in zip(
        misses.tolist(),
        encoder.spans(data, word_bounds, cuts[misses], cuts[misses + 1]),
    ):
        ids[idx] = chunk_ids

    seams = _resolve_seams(chunks, word_bounds, encoder)
    packed_ids = bytearray()
    chunk_ends = [0]
    for idx, chunk_ids in enumerate(ids):
        n_before, seam_ids, n_after = seams.get(idx, (0, b"", 0))
        packed_ids[len(packed_ids) - n_before :] = seam_ids + chunk_ids[n_after:]
        chunk_ends.append(len(packed_ids))
    values = np.frombuffer(packed_ids, encoder.id_type)
    text_ends = np.take(chunk_ends, np.searchsorted(cuts, offsets)) // values.itemsize
    return pa.ListArray.from_arrays(text_ends, values.astype(np.int32))


def _resolve_seams(
    chunks: Chunks, bounds: np.ndarray, encoder: WordEncoder
) -> dict[int, tuple[int, bytes, int]]:
    """Re-encode the text around each chunk boundary that falls inside a text.

    Returns, by chunk index, the bytes of packed ids to replace before the boundary, the seam's ids, and the bytes to
    replace after it. A seam is accepted once each end either matches the standalone encoding of its outermost word or
    has reached its limit: the start of the text on the left, the end of the chunk on the right.
    """
    data, offsets, cuts = chunks
    pending = np.flatnonzero(~np.isin(cuts, offsets))
    width = INITIAL_SEAM_WIDTH
    seams = {}
    while len(pending):
        cut, chunk_end = cuts[pending], cuts[pending + 1]
        text_start = offsets[np.searchsorted(offsets, cut) - 1]
        first, last = (
            np.searchsorted(bounds, cut) - width,
            np.searchsorted(bounds, cut, "right") + width - 1,
        )
        start, first_end = (
            np.clip(bounds.take(i, mode="clip"), text_start, cut)
            for i in (first, first + 1)
        )
        last_start, end = (
            np.clip(bounds.take(i, mode="clip"), cut, chunk_end)
            for i in (last - 1, last)
        )
        first_end = np.where(start > text_start, first_end, start)
        last_start = np.where(end < chunk_end, last_start, end)

        spans = [(start, cut), (cut, end), (start, first_end), (last_start, end)]
        span_ids = [encoder.spans(data, bounds, *span) for span in spans]
        window_ids = encoder.directly(
            [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
        )
        for idx, seam_ids, left_ids, right_ids, first_word, last_word in zip(
            pending.tolist(), window_ids, *span_ids
        ):
            if seam_ids.startswith(first_word) and seam_ids.endswith(last_word):
                seams[idx] = len(left_ids), seam_ids, len(right_ids)
        pending = pending[~np.isin(pending, list(seams))]
        width = 2 * width
    return seams
