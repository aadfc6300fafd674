"""Word-level byte-pair encoding with caching, so that a worker rarely encodes the same word twice."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hexbeat.llm.batches import (
    splitmix64,
    concat_ranges,
    pack_short_values,
    to_utf8_buffer,
)
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of 32-byte slots in the hash table that caches short words and their token ids.
TABLE_SLOTS = 2**21
# Size limit, in bytes of words, of the second-level cache that holds recent words of any length.
MAX_CACHED_BYTES = 2**20

_LETTERS = [
    chr(code)
    for code in (*range(0x41, 0x7B), *range(0xC0, 0x100))
    if chr(code).isalpha()
]
# A word matching this pattern is a single pre-token and can be normalised letter by letter.
_PLAIN_WORD = f"[{''.join(_LETTERS)}]+"
_PROBE = "It's  a Test,\n\n of 12.5 cafés...\nÉ é ́x\xa0 y. 日本 語 " + "".join(
    _LETTERS
)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: between texts, before whitespace, and between a letter and "." or ","."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII spaces all start with the byte C2, E1, E2 or E3, and a run of whitespace must not be split.
    after_word = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = after_word & ((data == 0x20) | (data == 0x0A)) | after_letter & (
        (data == ord(".")) | (data == ord(","))
    )
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """A tokenizer with a bounded word cache. Token ids are returned as packed bytes with the type code ``id_type``."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = "H" if self._tokenizer.get_vocab_size() <= 2**16 else "I"
        self._merge = self._tokenizer.model.tokenize
        self._symbols = {
            ord(char): self._pre_token(char) for char in (" ", "\n", *_LETTERS)
        }
        drops_whitespace = not " \n".translate(self._symbols)
        self._is_plain = re.compile(
            ("[ \n]*" if drops_whitespace else " ?") + _PLAIN_WORD
        ).fullmatch
        self._table = np.zeros((TABLE_SLOTS, 4), np.uint64)
        self._words: dict[bytes, bytes] = {}
        self._n_cached_bytes = 0

    def check(self) -> None:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE, *added_tokens, _PROBE]).encode()
        if self.texts(pa.array([probe])) != self.directly([probe]):
            raise ValueError(
                "This tokenizer does not encode words independently, so chunks cannot be joined exactly"
            )

    def directly(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text with the full tokenizer pipeline, bypassing the word caches."""
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [array(self.id_type, encoding.ids).tobytes() for encoding in encodings]

    def texts(self, texts: pa.Array) -> list[bytes]:
        data, offsets = to_utf8_buffer(texts)
        return self.spans(
            data, find_word_boundaries(data, offsets), offsets[:-1], offsets[1:]
        )

    def spans(
        self, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[bytes]:
        """Encode each span of ``data`` independently by splitting it at ``bounds`` and concatenating its words' ids."""
        first_word = np.searchsorted(bounds, starts, "right") - 1
        n_words = np.where(starts < ends, np.searchsorted(bounds, ends) - first_word, 0)
        content = b"".join(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        offsets = np.maximum(
            bounds[concat_ranges(first_word, n_words)], np.repeat(starts, n_words)
        )
        offsets = np.append(
            offsets + np.repeat(np.cumsum(ends - starts) - ends, n_words), len(content)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        span_offsets = np.frombuffer(ids.buffers()[1], np.int32)[
            np.append(0, np.cumsum(n_words))
        ]
        span_ids = pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(span_offsets), ids.buffers()[2]],
        )
        return span_ids.to_numpy(False).tolist()

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        """Look up all words in the hash table and encode the misses. Slots store the full word, so hits are exact."""
        keys, is_short = pack_short_values(words)
        slots = (
            splitmix64(splitmix64(keys[:, 0]) ^ keys[:, 1]) % len(self._table)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_hit = (
            is_short & (entries[:, 0] == keys[:, 0]) & (entries[:, 1] == keys[:, 1])
        )
        misses = np.flatnonzero(~is_hit)
        miss_ids = pa.array(
            self._of_words(words.take(misses).to_numpy(False).tolist()), pa.binary()
        )

        values, fits_slot = pack_short_values(miss_ids)
        cacheable = np.flatnonzero(fits_slot & is_short[misses])
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._table[write_slots] = np.hstack([keys[misses], values])[
            cacheable[first_idx]
        ]

        starts = 32 * np.arange(len(words)) + 16
        offsets = np.append(
            0, np.column_stack([starts, starts + entries.view(np.uint8)[:, -1]])
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.ravel())]
        gaps_and_ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        indices = 2 * np.arange(len(words)) + 1
        indices[misses] = len(gaps_and_ids) + np.arange(len(misses))
        return pa.concat_arrays([gaps_and_ids, miss_ids]).take(indices)

    def _of_words(self, words: list[bytes]) -> list[bytes]:
        if self._n_cached_bytes > MAX_CACHED_BYTES:
            self._words, self._n_cached_bytes = {}, 0
        return [
            ids or self._learn(word)
            for word, ids in zip(words, map(self._words.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            ids = [token.id for token in self._merge(text.translate(self._symbols))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        self._n_cached_bytes += len(word)
        return self._words.setdefault(word, array(self.id_type, ids).tobytes())

    def _pre_token(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )
