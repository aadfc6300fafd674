"""Wrapper induction: infer a union-free regular expression for a site by aligning its pages (Crescenzi et al., 2001).

Each page starts as an expression that matches itself. Aligning two expressions generalises them: recurring markup
becomes a repeated group, markup on only one side becomes optional, and text that differs becomes a slot. The result is
also an expression, so the pages of a large site can be aligned in separate batches and the partial results merged.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import repeat

import xxhash

from hexbeat.llm.markup import Element, Line
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT_LABEL = "#text"
MAX_GROUP_TERMS = 4
_LENGTH_SHIFT = 32


@dataclass(slots=True)
class Term:
    """A node of a wrapper expression: an element, a group of terms or a text node.

    A text node tracks the number of ``pages`` that contain it and their total ``chars`` and ``link_chars``. Its
    ``literals`` are the lines that all of those pages share at this position, encoded as length and checksum; any
    other line is a slot value. ``lines`` holds the line numbers within a single page and is not serialised.
    """

    label: str
    parts: list[Term]
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    literals: set[int] = field(default_factory=set)
    lines: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, node: Element | Line) -> Term:
        if isinstance(node, Line):
            return cls(
                TEXT_LABEL,
                [],
                False,
                False,
                1,
                len(node.text),
                node.link_chars,
                {hash_literal(node.text)},
                [node.number],
            )
        parts = _fold_repeats([cls.of(child) for child in node.children])
        # Plain divs all have the same label, so disambiguate them by their first child.
        return cls(
            (
                f"div>{parts[0].label.partition('>')[0]}"
                if node.label == "div" and parts
                else node.label
            ),
            parts,
        )

    @classmethod
    def loads(cls, serialized: str) -> Term:
        def build_term(label: str, parts: list, *rest: object) -> Term:
            return cls(
                label, [build_term(*part) for part in parts], *rest[:-1], set(rest[-1])
            )

        return build_term(*json.loads(serialized))

    def dumps(self) -> str:
        def encode_term(term: Term) -> list:
            counts = term.pages, term.chars, term.link_chars
            return [
                term.label,
                term.parts,
                int(term.optional),
                int(term.repeated),
                *counts,
                sorted(term.literals),
            ]

        return json.dumps(self, default=encode_term, separators=(",", ":"))

    def __str__(self) -> str:
        """Format the term as an expression, such as ``ul(li(#text)+)?``."""
        inner = f"({' '.join(map(str, self.parts))})" if self.parts else ""
        return (
            ("" if self.is_group else self.label)
            + inner
            + ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        )

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def literal_chars(self) -> int:
        return sum(literal >> _LENGTH_SHIFT for literal in self.literals)

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.parts

    def absorb(self, other: Term, same_page: bool = False, grow: bool = True) -> None:
        """Merge ``other`` into this term in place, consuming it. New terms are added only if ``grow`` is true."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.chars += other.chars
        self.link_chars += other.link_chars
        if same_page:
            self.literals |= other.literals
            self.lines += other.lines
        else:
            self.literals &= other.literals
            self.pages += other.pages
        if self.parts or other.parts:
            pairs, self.parts = _align_terms(self.parts, other.parts), []
            for part, other_part in pairs:
                if part and other_part:
                    part.absorb(other_part, same_page, grow)
                else:
                    (part or other_part).optional = True
                if part or grow:
                    self.parts.append(part or other_part)

    def learn_from(self, wrapper: Term) -> None:
        """Align this page with its site's wrapper and copy the site-wide counts and literals to the matched terms."""
        self.pages, self.chars, self.link_chars = (
            wrapper.pages,
            wrapper.chars,
            wrapper.link_chars,
        )
        self.literals = wrapper.literals
        if self.parts:
            for part, wrapper_part in _align_terms(self.parts, wrapper.parts):
                if part and wrapper_part:
                    part.learn_from(wrapper_part)


class SlotIndex:
    """Assigns slot ids to text nodes that are consistent across a site's pages without merging them into one wrapper.

    A term that aligns with a wrapper term takes that term's id. Any other term's id is a hash of its parent's id, its
    label and its rank among the unmatched siblings with that label.
    """

    def __init__(self, wrapper: Term) -> None:
        self._wrapper = wrapper
        self._numbers = {
            id(term): slot_id for slot_id, term in enumerate(wrapper.walk())
        }

    def of_texts(self, page: Term) -> list[tuple[Term, int]]:
        """Return each text node of the page with its slot id, in ``walk`` order."""
        slot_ids = {id(page): 0}
        stack = [(page, self._wrapper)]
        while stack:
            parent, wrapper_parent = stack.pop()
            ranks = Counter()
            for part, wrapper_part in _match_parts(parent, wrapper_parent):
                if wrapper_part:
                    slot_ids[id(part)] = self._numbers[id(wrapper_part)]
                else:
                    ranks[part.label] += 1
                    slot_key = (
                        f"{slot_ids[id(parent)]} {ranks[part.label]} {part.label}"
                    )
                    slot_ids[id(part)] = (
                        xxhash.xxh3_64_intdigest(slot_key.encode()) >> 1
                    )
                if part.parts:
                    stack.append((part, wrapper_part))
        return [
            (term, slot_ids[id(term)])
            for term in page.walk()
            if term.label == TEXT_LABEL
        ]


def hash_literal(text: str) -> int:
    return len(text) << _LENGTH_SHIFT | zlib.crc32(text.encode())


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _make_group(terms: list[Term]) -> Term:
    return Term(f"({' '.join(_labels(terms))})", terms) if len(terms) > 1 else terms[0]


def _fold_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a run of terms into one repeated term, shortest runs first."""
    for width in range(1, MAX_GROUP_TERMS + 1):
        if len(terms) < 2 * width:
            break
        labels, folded, start = _labels(terms), [], 0
        while start < len(terms):
            run = labels[start : start + width]
            end = start + width
            if labels[end : end + width] != run:
                folded.append(terms[start])
                start += 1
                continue
            folded.append(_make_group(terms[start:end]))
            while labels[end : end + width] == run:
                folded[-1].absorb(_make_group(terms[end : end + width]), same_page=True)
                end += width
            folded[-1].repeated, start = True, end
        terms = folded
    return terms


def _align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by label, preserving order. Unmatched terms are paired with ``None``."""
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    left, right = _match_grouping(left, right), _match_grouping(right, left)
    pairs = []
    matcher = SequenceMatcher(None, _labels(left), _labels(right), autojunk=False)
    for tag, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_run = left[left_start:left_end]
        right_run = right[right_start:right_end]
        pairs += (
            zip(left_run, right_run)
            if tag == "equal"
            else [*zip(left_run, repeat(None)), *zip(repeat(None), right_run)]
        )
    return pairs


def _match_parts(term: Term, other: Term | None) -> Iterator[tuple[Term, Term | None]]:
    """Yield each part of ``term``, flattening groups, with the aligned part of ``other`` or ``None``."""
    for part, other_part in (
        _align_terms(term.parts, other.parts)
        if other
        else zip(term.parts, repeat(None))
    ):
        if part and part.is_group:
            yield from _match_parts(part, other_part)
        elif part:
            yield part, other_part


def _match_grouping(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """For each group found only in ``other_terms``, wrap the first matching run of ``terms`` in an equivalent group."""
    for label in sorted(
        {other.label for other in other_terms if other.is_group}.difference(
            _labels(terms)
        )
    ):
        runs = (
            (start, start + width)
            for start in range(len(terms))
            for width in range(2, MAX_GROUP_TERMS + 1)
        )
        for start, end in runs:
            if (
                label.startswith(terms[start].label, 1)
                and (group := _make_group(terms[start:end])).label == label
            ):
                terms = [*terms[:start], group, *terms[end:]]
                break
    return terms
