import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from hexbeat.llm import bpe, word_encoder
from hexbeat.llm.word_encoder import WordEncoder
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Fragments whose tokenization depends on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2000\u200b\u2028\u3000'.,!sdtK1éÉß×\u0301\u0338Σİ日😀\u1100\u1161<|>",
    *("  ", "'ll", "'re", "the", "tion", " and", "<|endoftext|>", "<|startoftext|>"),
]


def generate_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(1500)))
        for _ in range(count)
    ]


def split_into_chunks(texts, chunk_bytes):
    chunks = bpe.Chunks.of(pa.array(texts), chunk_bytes)
    return [
        chunks.contents()[start:end]
        for start, end in pairwise(chunks.cuts.searchsorted(chunks.offsets))
    ]


def test_shared_text_yields_same_chunks_at_any_offset():
    shared_text = generate_text(5000, 0)
    texts = [
        shared_text,
        generate_text(77, 1) + shared_text + generate_text(9, 2),
        "",
        "a" * 10_000,
    ]
    original, shifted, empty, uniform = split_into_chunks(texts, 256)
    assert [
        b"".join(chunks).decode() for chunks in (original, shifted, empty, uniform)
    ] == texts
    assert len(original) > 50
    assert len(set(original) - set(shifted)) <= 3
    assert len(uniform) == 1


@pytest.mark.parametrize("name", TOKENIZERS)
def test_spliced_chunks_match_full_text_encoding(name):
    tokenizer_json = Path(bpe.resolve_tokenizer_path(name)).read_text("utf-8")
    texts = generate_edge_case_texts(300)
    ids = bpe._encode_and_splice_chunks(
        bpe.Chunks.of(pa.array(texts), 64), WordEncoder(tokenizer_json), {}
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert ids.to_pylist() == [encoding.ids for encoding in expected]


@pytest.mark.parametrize(
    ("name", "shared_bytes"), [(TOKENIZERS[0], 2**25), (TOKENIZERS[1], 2000)]
)
def test_encode_and_decode_match_tokenizers_library(spark, name, shared_bytes):
    path = bpe.resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(name))
    rows = [
        (doc_id, text + generate_text(900, 0))
        for doc_id, text in enumerate(generate_edge_case_texts(10))
    ] + EDGE_CASE_TEXTS
    df = with_conflicting_columns(make_documents_df(spark, rows), "ids", "decoded")
    result = bpe.decode(bpe.encode(df, path, 128, shared_bytes), path).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    for row in result:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


@pytest.mark.parametrize("budget", [1500, 10**6])
def test_caches_most_frequent_chunks_within_budget(spark, budget):
    texts = (
        [generate_text(200, 1)] * 8
        + [generate_text(2000, 2)] * 2
        + [generate_text(2000, 3)]
    )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(bpe.resolve_tokenizer_path(TOKENIZERS[0])).read_text("utf-8")
    )
    chunk_cache = bpe._encode_shared_chunks(
        make_documents_df(spark, list(enumerate(texts))),
        tokenizer_broadcast,
        128,
        budget,
    )
    chunk_counts = Counter(
        chunk for doc_chunks in split_into_chunks(texts, 128) for chunk in doc_chunks
    )
    cached_chunks = {
        chunk for chunk in chunk_counts if bpe._digest(chunk) in chunk_cache
    }
    expected_chunks = {
        chunk
        for chunk, n in chunk_counts.items()
        if n >= (8 if budget == 1500 else 2) and len(chunk) >= 64
    }
    assert expected_chunks <= cached_chunks
    assert sum(map(len, cached_chunks)) <= budget
    assert min(chunk_counts[chunk] for chunk in cached_chunks) > 1


def test_decode_skips_null_and_unknown_ids(spark):
    df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([None, 64, -1, 10**6, 65],)]
    )
    assert [
        row.decoded
        for row in bpe.decode(df, bpe.resolve_tokenizer_path(TOKENIZERS[1])).collect()
    ] == ["", "", "ab"]


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        path := str(tmp_path / "across.json")
    )
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(make_documents_df(spark, []), path)


def test_word_cache_is_reused_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_CACHED_BYTES", 0)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(bpe.resolve_tokenizer_path(TOKENIZERS[0])).read_text("utf-8")
    )
    encode_fn = bpe._make_encode_fn(
        make_documents_df(spark, []), tokenizer_broadcast, 1024, 0
    )
    texts = pa.array(["One two,\nthree."])
    first_result = list(encode_fn([texts]))
    monkeypatch.setattr(
        WordEncoder, "_learn", lambda _, word: pytest.fail(f"{word} was encoded again")
    )
    assert list(encode_fn([texts])) == first_result


@pytest.mark.parametrize("name", TOKENIZERS)
def test_hash_collisions_do_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "TABLE_SLOTS", 7)
    encoder = WordEncoder(Path(bpe.resolve_tokenizer_path(name)).read_text("utf-8"))
    similar_words = [
        prefix + char * length
        for length in range(20)
        for char in "q\0"
        for prefix in ("", " ", "\n", " \n\n")
    ]
    texts = [text.encode() for text in similar_words + generate_edge_case_texts(5)]
    for batch in (texts, *([text] for text in texts for _ in range(2))):
        assert encoder.texts(pa.array(batch)) == encoder.directly(batch)
