"""Approximate maximum inner product search using multi-index hashing.

The index is partitioned into shards and the queries into blocks, both of bounded size. Each block is searched against
every shard by retrieving all codes within a Hamming radius and reranking them on the original vectors. The radius is
calibrated against brute-force search, so it stays small for structured vectors and grows as needed for unstructured
ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.llm.batches import segment_ids
from hexbeat.llm.binary_codes import CODE_BITS, BinaryEncoder, MultiIndex
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

QUERIES_PER_BLOCK = 8192

# Takes a shard's codes, the query codes and the minimum candidate count per query, and yields each query's candidates.
CandidateRetriever = Callable[
    [np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray]
]


class VectorIndex(NamedTuple):
    """A sharded vector index. ``rows`` has columns ``vec_id``, ``embedding``, ``code`` and ``shard``."""

    rows: DataFrame
    coder: BinaryEncoder
    n_shards: int


class Calibration(NamedTuple):
    """A Hamming radius and the recall it achieves on the sampled queries."""

    radius: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.97
) -> DataFrame:
    """Index ``embeddings`` and run ``search`` with a radius calibrated to ``target_recall``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Adds ``radius`` and
    ``sample_recall`` to the result. Rows are dropped if the id is null, or if the vector is null, all zeros or contains
    a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector. Short
    vectors are zero-padded. The result is empty if either input is empty.
    """
    index = build_index(embeddings)
    radius, sample_recall = calibrate(index, queries, k, target_recall)
    return search(index, queries, k, radius).withColumns(
        {"radius": F.lit(radius), "sample_recall": F.lit(sample_recall)}
    )


def build_index(
    embeddings: DataFrame, max_sample: int = 10_000, shard_rows: int = 8000
) -> VectorIndex:
    """Encode and shard every valid vector. The rotation is fitted on a hash-based sample of up to ``max_sample``."""
    vectors = materialize(_clean_embeddings(embeddings))
    norm = F.expr(
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * x, total -> sqrt(total))"
    )
    n_rows, dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    sample = (
        _to_matrix(
            _sample_by_hash(vectors, n_rows, max_sample).toArrow().sort_by("vec_id"),
            dim,
        )
        if n_rows
        else np.eye(1)
    )
    encoder = BinaryEncoder.fit(sample, max_norm or 1.0)
    n_shards = max(math.ceil(n_rows / shard_rows), 1)

    @F.arrow_udf("long")
    def encode(batch: pa.Array) -> pa.Array:
        return pa.array(
            encoder.item_codes(_to_matrix(pa.table({"embedding": batch}), dim)).view(
                np.int64
            )
        )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards))
    return VectorIndex(
        vectors.withColumns({"code": encode("embedding"), "shard": shard}),
        encoder,
        n_shards,
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    max_queries: int = 256,
) -> Calibration:
    """Find the smallest radius that reaches ``target_recall`` on a sample of up to ``max_queries`` queries."""
    valid_queries = materialize(_clean_embeddings(queries))
    ground_truth = exact_search(
        index, _sample_by_hash(valid_queries, valid_queries.count(), max_queries), k
    )
    counts = np.zeros(CODE_BITS + 1)
    for distance, count in ground_truth.groupBy("distance").count().collect():
        counts[distance] = count
    if not counts.any():
        return Calibration(CODE_BITS, 1.0)
    recall_by_radius = np.cumsum(counts) / counts.sum()
    radius = int(np.searchsorted(recall_by_radius, min(target_recall, 1)))
    return Calibration(radius, float(recall_by_radius[radius]))


def search(index: VectorIndex, queries: DataFrame, k: int, radius: int) -> DataFrame:
    """Return the top ``k`` matches for each query among the codes within ``radius``.

    The result has columns ``query_id``, ``rank``, ``vec_id``, ``score`` and Hamming ``distance``. Ties are broken by
    the smaller id, and self-matches are excluded. In the shard that its id hashes to, each query expands its radius
    until it has ``k`` candidates, so only a small index returns fewer.
    """

    def retrieve_candidates(
        codes: np.ndarray, query_codes: np.ndarray, min_counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        multi_index = MultiIndex(codes)
        for code, min_count in zip(query_codes, np.minimum(min_counts, len(codes))):
            candidates_by_radius = (
                multi_index.within(code, r)
                for r in range(min(radius, CODE_BITS), CODE_BITS + 1)
            )
            yield next(
                candidates
                for candidates in candidates_by_radius
                if len(candidates) >= min_count
            )

    return _search_top_k(index, queries, k, retrieve_candidates)


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` matches by brute force, with the same schema as ``search``."""
    return _search_top_k(
        index,
        queries,
        k,
        lambda codes, query_codes, _: (np.arange(len(codes)) for _ in query_codes),
    )


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, retrieve: CandidateRetriever
) -> DataFrame:
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    encoder = index.coder
    dim = len(index.coder.centre) - 1

    def search_shard(query_block: pa.Table, items: pa.Table) -> pa.Table:
        vectors = _to_matrix(items, dim)
        ids = items["vec_id"].to_numpy()
        codes = items["code"].to_numpy().view("u8")
        query_vectors = _to_matrix(query_block, dim)
        query_ids = query_block["vec_id"].to_numpy()
        query_codes = encoder.query_codes(query_vectors)
        candidates_per_query = retrieve(
            codes, query_codes, query_block["at_home"].to_numpy() * (k + 1)
        )
        top_k = [
            _rerank(
                vectors, ids, candidates[ids[candidates] != query_id], query_vector, k
            )
            for query_id, query_vector, candidates in zip(
                query_ids, query_vectors, candidates_per_query
            )
        ]
        query_idx = segment_ids([len(matches) for matches in top_k])
        item_idx = np.concatenate([np.empty(0, int), *top_k])
        scores = _inner_products(vectors[item_idx], query_vectors[query_idx])
        diff_bits = codes[item_idx] ^ query_codes[query_idx]
        columns = [
            query_ids[query_idx],
            ids[item_idx],
            scores,
            np.bitwise_count(diff_bits).astype(np.int32),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "distance"])

    valid_queries = materialize(_clean_embeddings(queries))
    n_blocks = valid_queries.count() // QUERIES_PER_BLOCK + 1
    replicated_queries = valid_queries.selectExpr(
        "*",
        f"pmod(hash(vec_id), {n_blocks}) AS block",
        f"explode(sequence(0L, {index.n_shards - 1})) AS shard",
    ).withColumn(
        "at_home", F.pmod(F.xxhash64("vec_id"), F.lit(index.n_shards)) == F.col("shard")
    )
    replicated_index = index.rows.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    shard_matches = (
        replicated_queries.groupBy("shard", "block")
        .cogroup(replicated_index.groupBy("shard", "block"))
        .applyInArrow(
            search_shard, "query_id long, vec_id long, score double, distance int"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "distance"
    ).filter(F.col("rank") <= k)


def _rerank(
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    query_vector: np.ndarray,
    k: int,
) -> np.ndarray:
    if len(candidates) > k:
        approx_scores = vectors[candidates] @ query_vector
        candidates = candidates[
            approx_scores
            >= np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        ]
    return candidates[
        np.lexsort(
            (ids[candidates], -_inner_products(vectors[candidates], query_vector))
        )[:k]
    ]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products by summing in order. A matmul may round equal rows differently and break ties."""
    return np.cumsum(left * right, axis=1)[:, -1]


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    by_id = embeddings.filter(f"vec_id IS NOT NULL AND {is_valid}").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(vectors: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest hashes, pre-filtering to shrink the per-partition top-k merge."""
    hash_bucket = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(max(n_rows, 1)))
    return (
        vectors.filter(hash_bucket < 2 * size)
        .orderBy(hash_bucket, "vec_id")
        .limit(size)
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]
