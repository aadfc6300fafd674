"""Vectorised NumPy helpers for processing Arrow text batches as bytes and words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

NON_WHITESPACE_BYTES = np.array([not bytes([value]).isspace() for value in range(256)])
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(
    texts: pa.Array, padding: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each followed by ``padding``, and their offsets. Nulls count as empty."""
    binary_type = pa.large_binary()
    padded = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(b"", binary_type),
        pa.scalar(padding, binary_type),
    )
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(texts) + 1)
    return np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]), offsets


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 to ``len(data) + 8``, zero-padded past the end."""
    return np.ndarray(
        len(data) + 9,
        "<u8",
        np.concatenate([data, np.zeros(16, np.uint8)]),
        strides=(1,),
    )


def pack_short_values(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each value's first 15 bytes and their count into two uint64s. Also return a mask of the values that fit."""
    data, offsets = to_utf8_buffer(values)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    windows = uint64_windows(data)
    low = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return (
        np.column_stack([low, high | np.minimum(lengths, 15).view(np.uint64) << 56]),
        lengths <= 15,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


class WordBatch(NamedTuple):
    """A batch of texts tokenised into words. Text ``i`` has the word indices ``[firsts[i], firsts[i + 1])``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = NON_WHITESPACE_BYTES
    ) -> WordBatch:
        data, offsets = to_utf8_buffer(texts, b" ")
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def strings(self) -> pa.Array:
        boundaries = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return separators_and_words.take(np.arange(1, len(boundaries), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes, the common case, are hashed as two uint64s."""
        lengths = self.ends - self.starts
        windows = uint64_windows(self.data)
        low = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        high = windows[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        hashes = splitmix64(splitmix64(low) ^ high) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 16)
        hashes[long_indices] = slice_hashes(
            self.data, self.starts[long_indices], self.ends[long_indices]
        )
        return hashes


def slice_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each ``values[start:end]``."""
    slices = map(
        memoryview(values).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts))
