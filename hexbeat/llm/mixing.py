"""Mix sources by target weight into shuffled, equally sized shards.

Each source's documents are sampled in a seeded order, epoch by epoch, until its target is reached, and that sequence is
split into blocks. A binary tree over the shards splits the sources' exact block quotas using multivariate
hypergeometric draws, so each shard gets the same mixture as it would from a global shuffle of the blocks. Each shard
then takes its own range of every source's permuted blocks and shuffles their documents. Document text is only shuffled
in the final step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.llm.corpus import WORD_PATTERN, document_key, unique_column_name
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_running_aggregate, with_row_number
from hexbeat.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# NumPy's hypergeometric sampler needs fewer than a billion items, so the block size grows to stay within this limit.
MAX_BLOCKS = 5 * 10**8
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
BLOCK_STRIDE = 2_654_435_761
SOURCES_PER_TREE = 50_000
LEVELS_PER_PASS = 8


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``volume`` is a multiple of the corpus word count, and ``max_epochs`` caps draws per document."""

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or min(self.volume, self.seed) < 0
        ):
            raise ValueError(
                "Epochs, blocks and shards must be positive, and the volume and seed not negative"
            )


class MixPlan(NamedTuple):
    """``rows`` has one row per document, with ``size``, ``source_size`` and ``target``. ``draws`` has one per draw."""

    rows: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and total words ``taken`` for each document."""
        sampled_words = self.draws.groupBy("row_no").agg(F.sum("size").alias("taken"))
        return self.rows.join(sampled_words, "row_no", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    numbered_sources = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        ((F.col("number") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered_sources.select("source", weight.alias("weight"))


def plan_mix(documents: DataFrame, weights: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which documents go to each shard, and how often. The plan is deterministic and independent of partitioning.

    The volume is allocated to sources in proportion to ``weight``. Each target is capped at ``max_epochs`` times the
    source's word count, and the excess is redistributed. Documents are never split, so a source misses its target by at
    most half a document.

    Null is treated as its own source. Sources without a positive weight are not sampled, and multiple weights for a
    source are summed. Null and blank texts have size 0 and are never sampled. Duplicate rows count as separate
    documents, and ids may be null or non-unique. Other columns are ignored, and empty input produces an empty plan.
    """
    document_sizes = materialize(
        documents.select(
            document_key("source").alias("key"),
            _source_key(),
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    source_targets, word_budget = _compute_source_targets(
        document_sizes, weights, config
    )
    rows = lookup_join(document_sizes, source_targets, ["source"])
    block_words = max(config.block_words, math.ceil(word_budget / MAX_BLOCKS))
    quotas = source_targets.select(
        "source", F.ceil(F.col("target") / block_words).alias("quota")
    ).filter("quota > 0")
    # Force a sort-merge join: blocks grow with the corpus, but Spark would estimate one per source and broadcast them.
    block_shards = assign_blocks_to_shards(quotas, config).hint("merge")
    draws = _assign_draws_to_blocks(rows, block_words, config.seed).join(
        block_shards, ["source", "block"]
    )
    position = F.xxhash64(F.lit(config.seed), "shard", "source", "offset").alias(
        "position"
    )
    return MixPlan(
        rows,
        draws.select(
            "row_no", "key", "source", "size", "epoch", "block", "shard", position
        ),
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one document row per draw in ``plan``, partitioned by shard and shuffled within each shard.

    ``documents`` must be the data that the plan was built from. Adds ``shard`` and ``epoch``, overwriting existing
    columns with those names. Rows with the same id, text and source all take their other columns from one of them.
    """
    key_col = unique_column_name(documents, "key")
    draw_col = unique_column_name(documents, "draw")
    draws = plan.draws.select(
        F.col("key").alias(key_col),
        F.struct("shard", "epoch", "position").alias(draw_col),
    )
    sampled = (
        documents.withColumn(key_col, document_key("source"))
        .dropDuplicates([key_col])
        .join(draws, key_col)
    )
    sharded = sampled.withColumns(
        {name: F.col(draw_col)[name] for name in ("shard", "epoch")}
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", F.col(draw_col)["position"])
        .drop(key_col, draw_col)
    )


def assign_blocks_to_shards(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source``, ``block`` and ``shard`` for each of the ``quota`` blocks of every source."""
    n_sources, n_blocks = quotas.agg(F.count("*"), F.zeroifnull(F.sum("quota"))).first()
    n_shards = math.ceil(n_blocks / config.shard_blocks)
    n_trees = n_sources // SOURCES_PER_TREE + 1
    block_range = F.struct(
        "source",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("count"),
    )
    nodes = (
        quotas.groupBy(F.pmod(F.xxhash64("source"), F.lit(n_trees)).alias("tree"))
        .agg(F.sort_array(F.collect_list(block_range)).alias("stretches"))
        .selectExpr("tree", "0L AS shard", f"{n_shards}L AS n_shards", "stretches")
    )
    schema = nodes.schema.simpleString()
    seed = config.seed

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_split_node(node, LEVELS_PER_PASS, seed)), batch.schema
                )

    for _ in range(0, (n_shards - 1).bit_length(), LEVELS_PER_PASS):
        nodes = nodes.mapInArrow(split_nodes, schema).repartition("tree", "shard")
    slots = nodes.selectExpr("shard", "inline(stretches)").selectExpr(
        "*", "explode(sequence(first, first + count - 1)) AS slot"
    )
    return slots.selectExpr(
        "source",
        f"pmod(slot * {BLOCK_STRIDE} + hash({seed}, source), quota) AS block",
        "shard",
    )


def _split_node(node: dict, levels: int, seed: int) -> Iterator[dict]:
    """Recursively halve a node's shards, splitting its blocks with a hypergeometric draw seeded by tree position."""
    shard = node["shard"]
    n_shards = node["n_shards"]
    ranges = node["stretches"]
    if not levels or n_shards == 1:
        yield node
        return
    counts = [span["count"] for span in ranges]
    n_left = n_shards // 2
    rng = np.random.default_rng([seed, node["tree"], shard, n_shards])
    left_counts = rng.multivariate_hypergeometric(
        counts, sum(counts) * n_left // n_shards
    ).tolist()
    left = [span | {"count": n} for span, n in zip(ranges, left_counts)]
    right = [
        span | {"first": span["first"] + n, "count": span["count"] - n}
        for span, n in zip(ranges, left_counts)
    ]
    for first_shard, n_child_shards, child_ranges in (
        (shard, n_left, left),
        (shard + n_left, n_shards - n_left, right),
    ):
        if non_empty_ranges := [span for span in child_ranges if span["count"]]:
            child = node | {
                "shard": first_shard,
                "n_shards": n_child_shards,
                "stretches": non_empty_ranges,
            }
            yield from _split_node(child, levels - 1, seed)


def _source_key() -> Column:
    """Build a null-safe join key by prefixing the source and mapping null to the empty string."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source")


def _compute_source_targets(
    document_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return a DataFrame of ``source``, ``source_size`` and ``target``, along with the total word budget."""
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        document_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weight", F.zeroifnull("weight").cast("double"))
    )
    word_budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * config.max_epochs
    allocation = F.lit(0.0)
    prev_n_capped = -1
    while True:
        is_capped = allocation > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return (
                sources.select(
                    "source", "source_size", F.least(allocation, cap).alias("target")
                ),
                word_budget,
            )
        prev_n_capped = n_capped
        allocation = (
            F.col("weight") * float(word_budget - capped_words) / uncapped_weight
        )


def _assign_draws_to_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the draws whose midpoint falls before their source's target, with the ``block`` containing it."""
    draws = rows.filter("size > 0 AND target > 0").selectExpr(
        "*", "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS epoch"
    )
    draws = draws.withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
    cumulative = materialize(
        with_running_aggregate(
            draws, ["source", "epoch", "lot", "key", "row_no"], "sum", "size", "before"
        )
    )
    source_starts = cumulative.groupBy("source").agg(
        F.min("before").alias("source_start")
    )
    with_offsets = lookup_join(cumulative, source_starts, ["source"]).withColumn(
        "offset", F.expr("before - source_start")
    )
    midpoint = F.col("offset") + F.col("size") / 2
    return with_offsets.filter(midpoint < F.col("target")).withColumn(
        "block", F.floor(midpoint / block_words)
    )
