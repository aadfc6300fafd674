r"""Format conversations for training, escaping content that could be parsed as a marker. Uses only Spark built-ins.

    conversation = "<s>" turn*
    turn         = "<<SYS>>" content "<</SYS>>"                 system
                 | "[INST]" content "[/INST]"                   user
                 | "[REPLY]" content "</s>"                     assistant
                 | "[ROLE]" name "\n" content "[/ROLE]"         any other role, its name URL-encoded
    content      = any text without a marker

A marker is escaped by a backslash after its first character, and the parser removes one such backslash. Each turn is
rendered, parsed and compared with its source, and the escaping level is raised until it round-trips.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_row_number

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1024

_PART_COLUMNS = ("conv_id", "part", "n_parts")
_ALL_MARKERS = (
    BOS_TOKEN,
    *FALLBACK_ROLE_MARKERS,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)


def _marker_tail_pattern(consumed_backslashes: str, lookahead_backslashes: str) -> str:
    """Build a regex that matches just after the first character of any marker."""
    return "|".join(
        f"(?<={re.escape(marker[0])}){consumed_backslashes}(?={lookahead_backslashes}{re.escape(marker[1:])})"
        for marker in _ALL_MARKERS
    )


# Where each escaping level inserts a backslash: first in markers only, then also in text that looks already escaped.
_ESCAPE_PATTERNS = [
    rf"([<\[])(?:{_marker_tail_pattern('', lookahead)})" for lookahead in ("", r"\\*+")
]
_UNESCAPE_PATTERN = rf"([<\[])(?:{_marker_tail_pattern(r'\\', r'\\*+')})"
_CONTENT_PATTERN = (
    rf"[^<\[]*+(?:(?!{'|'.join(map(re.escape, _ALL_MARKERS))})[<\[][^<\[]*+)*+"
)
_TURN_PATTERN = "|".join(
    [
        *(
            re.escape(opening) + _CONTENT_PATTERN + re.escape(closing)
            for opening, closing in ROLE_MARKERS.values()
        ),
        rf"{re.escape(FALLBACK_ROLE_MARKERS[0])}[\w.*+%-]*+\n{_CONTENT_PATTERN}{re.escape(FALLBACK_ROLE_MARKERS[1])}",
    ]
)


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with its ``loss`` spans.

    ``loss`` holds the zero-based ``start`` and the ``length`` of each assistant message, in UTF-8 bytes. Conversations
    longer than ``turns_per_part`` rows are split into ``n_parts`` independently parseable parts, indexed by ``part``
    from 0, so no task has to hold a whole one. The job fails if the output does not parse back to its turns.

    A null text or role is treated as empty, and null ids form one conversation. Null turn numbers sort last, with ties
    broken by role and text. Duplicate rows are kept, other columns are ignored, and empty input yields no rows.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    message = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    parts_df = _split_into_parts(
        turns.select("conv_id", "turn", message.alias("source")), turns_per_part
    )
    opening, closing = _role_markers(F.col("source.role"))
    markers_df = parts_df.withColumns({"opening": opening, "closing": closing})
    escaped_df = markers_df.withColumn("content", _escape_minimally(F.col("source")))

    turn_text = F.concat("opening", "content", "closing")
    window = Window.partitionBy(*_PART_COLUMNS).orderBy(*_turn_order())
    offset = F.zeroifnull(
        F.sum(F.octet_length(turn_text)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    offsets_df = escaped_df.withColumn(
        "start", len(BOS_TOKEN) + offset + F.octet_length("opening")
    )
    entry = F.struct(
        "start",
        F.octet_length("content").cast("long").alias("length"),
        "source",
        turn_text.alias("whole"),
    )
    grouped_df = offsets_df.groupBy(*_PART_COLUMNS).agg(
        F.sort_array(F.collect_list(entry)).alias("turns")
    )

    formatted = F.concat(F.lit(BOS_TOKEN), F.array_join("turns.whole", ""))
    loss_turns = F.filter("turns", lambda turn: turn["source"]["role"] == TRAINED_ROLE)
    return grouped_df.select(
        *_PART_COLUMNS,
        F.when(parse_turns(formatted) == F.col("turns.source"), formatted)
        .otherwise(_round_trip_error())
        .alias("formatted"),
        F.transform(loss_turns, lambda turn: turn.dropFields("source", "whole")).alias(
            "loss"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse the ``role`` and unescaped ``text`` of each well-formed turn. Content ends at the first marker."""
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), _parse_turn
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add the parsed ``turns`` of formatted conversations, and ``loss_texts``, the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        start, length = (span[name].cast("int") for name in ("start", "length"))
        return _unescape(F.substring("loss_texts", start + 1, length).cast("string"))

    binary_df = conversations.withColumn(
        "loss_texts", F.col("formatted").cast("binary")
    )
    return binary_df.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss_texts": F.transform("loss", extract_span),
        }
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("source")]


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only the turns of long conversations are ranked, using a distributed sort."""
    single_part = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")
    ).alias("key")
    part_counts_df = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / turns_per_part).alias("n_parts")
    )
    oversized_df = materialize(
        part_counts_df.filter("n_parts > 1").select(join_key, "n_parts")
    )
    if oversized_df.isEmpty():
        return turns.withColumns(single_part)

    keyed_df = turns.select("*", join_key)
    ranked_df = with_row_number(
        lookup_join(keyed_df, oversized_df, ["key"]), ["key", *_turn_order()], "rank"
    )
    joined_df = lookup_join(
        ranked_df,
        ranked_df.groupBy("key").agg(F.min("rank").alias("first_rank")),
        ["key"],
    )
    split_df = joined_df.selectExpr(
        *turns.columns, f"(rank - first_rank) DIV {turns_per_part} AS part", "n_parts"
    )
    return (
        lookup_join(keyed_df, oversized_df, ["key"], "left_anti")
        .drop("key")
        .withColumns(single_part)
        .unionByName(split_df)
    )


def _escape_minimally(source: Column) -> Column:
    """Return the least escaped form of the text for which the rendered turn parses back to ``source``."""

    def keep_if_round_trips(content: Column) -> Column:
        return F.when(
            parse_turns(F.concat("opening", content, "closing")) == F.array(source),
            content,
        )

    candidates = [
        source["text"],
        *(
            F.regexp_replace(source["text"], pattern, r"$1\\")
            for pattern in _ESCAPE_PATTERNS
        ),
    ]
    return F.coalesce(*map(keep_if_round_trips, candidates), _round_trip_error())


def _role_markers(role: Column) -> tuple[Column, Column]:
    opening = F.concat(F.lit(FALLBACK_ROLE_MARKERS[0]), F.url_encode(role), F.lit("\n"))
    closing = F.lit(FALLBACK_ROLE_MARKERS[1])
    for name, (role_opening, role_closing) in ROLE_MARKERS.items():
        opening = F.when(role == name, role_opening).otherwise(opening)
        closing = F.when(role == name, role_closing).otherwise(closing)
    return opening, closing


def _parse_turn(turn: Column) -> Column:
    def to_message(role: Column, opening_length: Column, closing: str) -> Column:
        content = F.substring(
            turn, opening_length + 1, F.length(turn) - opening_length - len(closing)
        )
        return F.struct(role.alias("role"), _unescape(content).alias("text"))

    header = F.substring_index(turn, "\n", 1)
    custom_role = F.try_url_decode(
        F.substr(header, F.lit(len(FALLBACK_ROLE_MARKERS[0]) + 1))
    )
    parsed = to_message(custom_role, F.length(header) + 1, FALLBACK_ROLE_MARKERS[1])
    for role, (opening, closing) in ROLE_MARKERS.items():
        parsed = F.when(
            turn.startswith(opening),
            to_message(F.lit(role), F.lit(len(opening)), closing),
        ).otherwise(parsed)
    return parsed


def _unescape(content: Column) -> Column:
    return F.when(
        content.contains("\\"), F.regexp_replace(content, _UNESCAPE_PATTERN, "$1")
    ).otherwise(content)


def _round_trip_error() -> Column:
    return F.raise_error(
        F.format_string("Conversation %s does not parse back to its turns", "conv_id")
    )
