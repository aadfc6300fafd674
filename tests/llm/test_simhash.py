import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hexbeat.llm.bit_slices import find_close_pairs
from hexbeat.llm.simhash import (
    _initial_masks,
    drop_near_duplicates,
    link_similar_fingerprints,
    near_duplicate_groups,
)
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[a] | component_by_node[b], merged
            )
    return component_by_node


def close(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count, seed, max_flips):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    return [
        rng.choice(centres)
        ^ sum({1 << rng.randrange(0, 64, 3) for _ in range(max_flips)})
        for _ in range(count)
    ]


def make_near_duplicates():
    base_words = words(400, 1)
    edited_rows = [
        (doc_id, " ".join(base_words[: 400 - 3 * doc_id] + words(3 * doc_id, 2)))
        for doc_id in range(1, 30)
    ]
    return [
        *edited_rows,
        (50, " \n".join(base_words).replace("k", "K")),
        *((n, generate_text(80, n)) for n in range(60, 70)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 10])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    bucket_sizes = np.array([1, 2, 63, 64, 65, 1, 200])
    fingerprints = generate_clustered_fingerprints(bucket_sizes.sum(), radius, 4)
    bucket_ids = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    actual = [
        pair
        for batch in find_close_pairs(
            np.array(fingerprints, np.uint64), bucket_sizes, radius
        )
        for pair in zip(*batch)
    ]
    candidate_pairs = [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if bucket_ids[i] == bucket_ids[j]
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in candidate_pairs
        if close([fingerprints[i], fingerprints[j]], radius)
    ]


@pytest.mark.parametrize("n_fingerprints", [10, 10**9, 10**11])
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(n_fingerprints):
    masks = _initial_masks(n_fingerprints, 3)
    flip_patterns = (
        sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)
    )
    assert all(
        any(not mask & flipped_bits for mask in masks) for flipped_bits in flip_patterns
    )


def test_splitting_oversized_buckets_preserves_connected_components(sharded):
    fingerprints = (
        np.array(list(set(generate_clustered_fingerprints(600, 0, 5))), np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges_df = link_similar_fingerprints(
        make_df(sharded, "fingerprint bigint", [(value,) for value in fingerprints]),
        3,
        max_bucket=40,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, close(fingerprints, 3))


def test_groups_match_brute_force(sharded):
    rows = make_near_duplicates() + EDGE_CASE_TEXTS
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(fingerprints, close(set(fingerprints), 3))
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for (other_id, _), other_fp in zip(rows, fingerprints)
                    if other_id and other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(sharded, rows), "fingerprint")
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)
    assert any(
        len(close(component, 3)) < len(close(component, 64))
        for component in components.values()
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    duplicate_rows = [(doc_id, generate_text(90, 1)) for doc_id in (7, 3, 3, 5, None)]
    rows = [*duplicate_rows, (3, generate_text(90, 2)), (8, None), (9, " ")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "component", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        [(3, generate_text(90, 1)), (3, generate_text(90, 2)), (8, None)]
    )
    assert set(rows) <= set(docs_df.collect())
