"""Near-duplicate document detection with SimHash.

Only distinct fingerprints are compared, so exact duplicates add no comparison cost. Fingerprints are bucketed on
subsets of their bits, chosen so that every pair within the maximum Hamming distance shares a bucket, and are then
compared within each bucket using bit slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.batches import WordBatch, segment_ids, concat_ranges
from hexbeat.llm.bit_slices import BITS, find_close_pairs
from hexbeat.llm.corpus import document_key, unique_column_name
from hexbeat.plans.graphs import find_connected_components, union_components
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value

register_pickle_by_value(__name__)

# Bucket keys use enough bits to keep the mean number of unrelated fingerprints per bucket within this limit.
MEAN_BUCKET_SIZE = 128
MAX_BUCKET_SIZE = 1024

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``documents``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.

    A text shorter than a shingle is treated as a single shingle. Null or blank text has fingerprint zero and is linked
    like any other. Duplicate rows and ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per ``near_duplicate_groups`` group: the one with the minimum id, deduplicated if repeated."""
    min_id_rows = _assign_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("key.doc_id <=> component_id")
    key_col = unique_column_name(documents, "key")
    keys_to_keep = (
        min_id_rows.groupBy("component")
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints, with the same connectivity as all close pairs.

    Each batch of buckets emits a spanning forest, so a dense group produces fewer edges than it has entries.
    """

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_close_pairs(
                members.view(np.uint64), sizes, max_distance
            ):
                roots = union_components(roots, node_indices[left], node_indices[right])
            yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
                nodes != nodes[roots]
            )

    entries = _assign_buckets(
        materialize(fingerprints.select("fingerprint").distinct()),
        max_distance,
        max_bucket,
    )
    buckets = entries.groupBy("mask", "bits").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(build_spanning_forests, "a long, b long")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must be from 0 to {BITS - 1} bits"
        )
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle_words))

    fingerprints = materialize(
        documents.select(
            document_key().alias("key"), fingerprint("text").alias("fingerprint")
        )
    )
    components = find_connected_components(
        materialize(link_similar_fingerprints(fingerprints, max_distance))
    )
    linked = materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    component_ids = linked.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    singletons = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("key.doc_id").alias("component_id"))
        .join(linked, "fingerprint", "left_anti")
        .withColumn("component", F.col("fingerprint"))
    )
    assignments = lookup_join(
        linked.drop("doc_id"), component_ids, ["component"]
    ).unionByName(singletons)
    return lookup_join(fingerprints, assignments, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = WordBatch.of(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = segment_ids(n_shingles)
    starts = concat_ranges(words.firsts[:-1], n_shingles)
    strings = words.strings()
    text_ends = words.firsts[1:][text_indices]
    columns = [
        strings.take(pa.array(starts + offset, mask=starts + offset >= text_ends))
        for offset in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *columns, pa.scalar(b" ", strings.type), null_handling="skip"
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(42)),
        "<u8",
        len(shingles),
    )
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
    ).view("<i8")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Assign each fingerprint to several (``mask``, ``bits``) buckets so that every close pair shares at least one.

    By the pigeonhole principle, fingerprints that differ in d bits match on at least one of d + 1 disjoint blocks.
    An oversized bucket can therefore be split without losing pairs: each sub-bucket is also keyed on one such block
    of the bits that vary among the bucket's members.
    """
    masks = F.lit(_initial_masks(fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    entries = fingerprints.withColumn("mask", F.explode(masks))
    finalized_entries = []
    while True:
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        oversized_buckets = materialize(
            entries.groupBy("mask", "bits")
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(
                (F.col("size") > max_bucket) & (F.bit_count("varying") > max_distance)
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized_entries, entries)
        finalized_entries.append(
            lookup_join(entries, oversized_buckets, ["mask", "bits"], "left_anti")
        )
        entries_to_split = lookup_join(entries, oversized_buckets, ["mask", "bits"])
        refined_mask = F.explode(_refined_masks(max_distance + 1)).alias("mask")
        entries = materialize(
            entries_to_split.select("fingerprint", refined_mask).distinct()
        )


def _initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return every mask that omits ``max_distance`` bit blocks. More blocks give more masks but smaller buckets."""
    for n_blocks in range(max_distance + 1, max_distance + 4):
        if n_fingerprints <= MEAN_BUCKET_SIZE * 2 ** (
            BITS * (n_blocks - max_distance) // n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refined_masks(n_parts: int) -> Column:
    """Build ``n_parts`` masks, each with all constant bits plus one round-robin block of the ``varying`` bits."""
    return F.expr(f"""
        transform(sequence(0, {n_parts - 1}), part -> aggregate(sequence(0, {BITS - 1}), ~varying, (fixed, bit) ->
            if(bit_count(shiftrightunsigned(varying, bit)) % {n_parts} = part, fixed | shiftleft(1L, bit), fixed)))
    """)
