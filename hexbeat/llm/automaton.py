"""A suffix automaton over word hashes for detecting repeated substrings."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from hexbeat.llm.batches import segment_ids, concat_ranges
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A passage's word hashes and its occurrence count.
Passage = tuple[Sequence[int], int]


class SuffixAutomaton(NamedTuple):
    """Flat arrays of about 50 bytes per word. The edges of state ``s`` start at ``first_edge[s]``, sorted by symbol."""

    first_edge: array
    symbols: array
    targets: array
    links: array
    lengths: array
    repeat_lengths: array

    @classmethod
    def of(cls, passages: Sequence[Passage]) -> SuffixAutomaton:
        edges, links, lengths, repeat_lengths, _ = _build_automaton(passages)
        degrees = np.fromiter(map(len, edges), np.int64)
        symbols = np.fromiter(chain.from_iterable(edges), np.uint64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        order = np.lexsort((symbols, segment_ids(degrees)))
        return cls(
            _to_int_array(np.append(0, np.cumsum(degrees))),
            array("Q", symbols[order].tobytes()),
            *map(_to_int_array, (targets[order], links, lengths, repeat_lengths)),
        )

    def matching_statistics(self, words: Iterable[int]) -> Iterator[int]:
        """Yield the length of the longest substring ending at each word that occurs at least twice in the passages."""
        first_edge, symbols, targets, links, lengths, repeat_lengths = self
        state = match_length = 0
        for word in words:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(symbols, word, first_edge[state], end)
                if edge < end and symbols[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            yield min(match_length, repeat_lengths[state])

    def repeated_spans(self, words: Iterable[int], min_words: int) -> list[list[int]]:
        """Return the maximal ``[start, end)`` spans covered by repeated substrings of at least ``min_words`` words."""
        spans = []
        for end, length in enumerate(self.matching_statistics(words), 1):
            if length < min_words:
                continue
            if spans and spans[-1][1] >= end - length:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans


def find_internal_repeated_spans(
    passages: Sequence[Passage], min_words: int
) -> list[list[list[int]]]:
    """Return each passage's ``repeated_spans`` against the automaton built from all the passages.

    Construction already streams every passage through the automaton, so the visited states give the matching statistics.
    """
    *_, repeat_lengths, visited_states = _build_automaton(passages)
    sizes = np.array([len(words) for words, _ in passages], np.int64)
    passage_ids, ends = segment_ids(sizes), concat_ranges(np.ones_like(sizes), sizes)
    match_lengths = repeat_lengths[visited_states]
    passage_ids, starts, ends = (
        arr[match_lengths >= min_words]
        for arr in (passage_ids, ends - match_lengths, ends)
    )
    is_start = (np.diff(passage_ids, prepend=-1) > 0) | (starts > np.roll(ends, 1))
    spans = [[] for _ in passages]
    for i, *span in np.column_stack(
        [passage_ids[is_start], starts[is_start], ends[np.roll(is_start, -1)]]
    ).tolist():
        spans[i].append(span)
    return spans


def _to_int_array(values: Sequence[int] | np.ndarray) -> array:
    return array("i", np.asarray(values, np.int32).tobytes())


def _build_automaton(
    passages: Sequence[Passage],
) -> tuple[list[dict[int, int]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each state's edges, suffix link, length and longest repeat length, and the state reached by each word."""
    edges, *int_lists = _build_states(words for words, _ in passages)
    links, lengths, visited_states = (
        np.fromiter(values, np.int64, len(values)) for values in int_lists
    )
    links[0] = 0
    # A state's substrings repeat if it was visited twice (counting duplicate passages) or is a suffix link target.
    weights = np.repeat(
        [count for _, count in passages], [len(words) for words, _ in passages]
    )
    is_repeated = np.bincount(visited_states, weights, len(links)) > 1
    is_repeated[links] = True
    return (
        edges,
        links,
        lengths,
        np.where(is_repeated, lengths, lengths[links]),
        visited_states,
    )


def _build_states(
    texts: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online construction (Blumer et al., 1987). Return edges, links, lengths, and the state after each word.

    Each text starts from the root, so a prefix shared with an earlier text adds no states.
    """
    edges = [{}]
    links = [-1]
    lengths = [0]
    visited_states = []

    def clone_state(state: int, word: int, target: int) -> int:
        """Clone ``target`` and redirect its incoming ``word`` edges from ``state`` and its suffixes to the clone."""
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for words in texts:
        last = 0
        for length, word in enumerate(words, 1):
            if target := edges[last].get(word):
                last = (
                    target
                    if lengths[target] == length
                    else clone_state(last, word, target)
                )
            else:
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(length)
                while (
                    state >= 0
                    and (target := edges[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = (
                        target
                        if lengths[target] == lengths[state] + 1
                        else clone_state(state, word, target)
                    )
            visited_states.append(last)
    return edges, links, lengths, visited_states
