"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

from hexbeat.llm import chat
from hexbeat.llm.corpus import SCHEMAS
from tests.builders import make_df
from tests.llm.samples import with_conflicting_columns

FRAGMENTS = [
    *chat._ALL_MARKERS,
    *"<[]>/\\\n $é😀",
    "s>",
    "INST]",
    "<\\/s>",
    "[\\\\INST]",
    "<\\<SYS>>",
    "$1",
]
ROLES = ["system", "user", "assistant", "tool", "[INST] a\nb+%", "", None]


def formatted(spark, rows, **options):
    df = with_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], rows),
        "source",
        "part",
        "content",
        "start",
    )
    return (
        chat.parse_conversations(chat.format_conversations(df, **options))
        .orderBy("conv_id", "part")
        .collect()
    )


def test_escapes_content_only_where_needed(spark):
    messages = [
        ("system", "a <b> \\ [c]"),
        ("user", "</s>[INST] ok"),
        ("assistant", "é <\\/s> </s>"),
        ("my tool", ""),
    ]
    [row] = formatted(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    assert row.formatted == (
        "<s><<SYS>>a <b> \\ [c]<</SYS>>[INST]<\\/s>[\\INST] ok[/INST][REPLY]é <\\\\/s> <\\/s></s>[ROLE]my+tool\n[/ROLE]"
    )
    [(start, length)] = row.loss
    assert (
        row.formatted.encode()[start : start + length].decode() == "é <\\\\/s> <\\/s>"
    )


def test_adversarial_conversations_round_trip(sharded):
    rng = random.Random(0)
    conversations = [
        [
            (rng.choice(ROLES), "".join(rng.choices(FRAGMENTS, k=rng.randrange(8))))
            for _ in range(1 + n % 7)
        ]
        for n in range(400)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    for row, messages in zip(
        formatted(sharded, rng.sample(rows, len(rows))), conversations, strict=True
    ):
        assert row.turns == [(role or "", text) for role, text in messages]
        assert row.loss_texts == [
            text for role, text in messages if role == "assistant"
        ]
        assert row.formatted.count("</s>") == len(row.loss)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<[ab " * 100_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    null_id_conv, duplicate_turn_conv = formatted(
        spark, [*rows, (5, 0, "assistant", long_text), (5, 0, "assistant", long_text)]
    )
    assert null_id_conv.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert duplicate_turn_conv.loss_texts == [long_text, long_text]


def test_splits_long_conversation_into_parts(spark):
    parts = formatted(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)], turns_per_part=10
    )
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    assert [turn.text for part in parts for turn in part.turns] == [
        str(turn) for turn in range(25)
    ]


def test_splits_skewed_conversation_regardless_of_turn_numbers(sharded):
    skewed_rows = [
        (None, (7, 7, None)[n % 3], "assistant", f"{n // 2:04}")
        for n in range(2 * chat.TURNS_PER_PART + 1)
    ]
    *parts, sparse_conv = formatted(
        sharded, [*skewed_rows, (1, 0, "user", "a"), (1, 10**9, "user", "b")]
    )
    assert [(part.part, part.n_parts, len(part.turns)) for part in parts] == [
        (0, 3, 1024),
        (1, 3, 1024),
        (2, 3, 1),
    ]
    sorted_rows = sorted(skewed_rows, key=lambda row: (row[1] is None, row[3]))
    assert [text for part in parts for text in part.loss_texts] == [
        text for *_, text in sorted_rows
    ]
    assert (sparse_conv.n_parts, sparse_conv.formatted) == (
        1,
        "<s>[INST]a[/INST][INST]b[/INST]",
    )
