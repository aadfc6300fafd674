import math

import numpy as np
import pytest

from hexbeat.llm import neighbours
from hexbeat.llm.binary_codes import MultiIndex
from tests.builders import make_df
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("n_codes", [0, 5, 9000])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(n_codes):
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((n_codes, 64)) < rng.random((n_codes, 1))).view(
        np.uint64
    )
    index = MultiIndex(codes)
    for code in [np.uint64(0), *codes[:5]]:
        for radius in (0, 1, 3, 4, 5, 9, 17, 30, 63, 64):
            assert np.array_equal(
                index.within(code, radius),
                np.flatnonzero(np.bitwise_count(codes ^ code) <= radius),
            )


@pytest.mark.parametrize("noise", [0.3, 100])
def test_recall_across_shards_and_blocks_with_unequal_norms(
    sharded, monkeypatch, noise
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 48))[
        rng.integers(40, size=3000)
    ] + noise * rng.normal(size=(3000, 48))
    vectors = (
        (vectors * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32).astype(float)
    )
    vectors_df = make_df(sharded, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = neighbours.build_index(vectors_df, max_sample=1000, shard_rows=700)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    radius, _ = neighbours.calibrate(index, queries_df, 20, 0.97, max_queries=50)
    results = neighbours.search(index, queries_df, 20, radius).collect()

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert sorted(row[:2] for row in results) == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 21)
    ]
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in results
    )
    assert neighbours.search(index, queries_df, 20, radius=0).count() == len(
        ground_truth
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0, 5.0]),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        ),
        "code",
        "shard",
    )
    results = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).collect()
    assert sorted(row[:4] for row in results) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 2.0),
        (0, 4, 1, -1.0),
    ]
