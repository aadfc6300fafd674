"""Join a large, possibly skewed table to a lookup table of any size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from hexbeat.plans.lineage import materialize

BROADCAST_LIMIT_SETTING = "spark.hexbeat.broadcastLimitBytes"
# Spark compares its broadcast threshold with compressed file sizes. In-memory sizes may be this many times larger.
IN_MEMORY_RATIO = 6.4

# Fraction of rows sampled to plan a shuffle join. It only affects the plan; every row is still joined.
SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so a hot key gets more salts than its size alone requires, to even out collisions.
SALTS_PER_PARTITION = 8
# A lookup this many times larger than the left side's join keys is prefiltered to those keys before the shuffle.
PREFILTER_RATIO = 20


def can_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether a table of this in-memory size can be broadcast.

    Unless set explicitly, the limit scales with Spark's broadcast threshold and is 64 MB at Spark's default. Always
    returns False if the session has disabled broadcast joins.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    limit = spark.conf.get(BROADCAST_LIMIT_SETTING, None) or threshold * IN_MEMORY_RATIO
    return threshold >= 0 and size_bytes <= int(limit)


def estimate_fixed_row_bytes(df: DataFrame) -> int:
    """Estimate the bytes per row in a hash table, excluding the contents of variable-length fields."""
    return 8 * (len(df.columns) + 2)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema by scanning its rows."""
    row_bytes = F.lit(estimate_fixed_row_bytes(df)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys`` and an optional additional ``condition``.

    A lookup within the broadcast limit is broadcast, so ``df`` is not shuffled. A larger one uses a sort-merge
    join, with each hot key of ``df`` salted across several tasks. The lookup is materialized and measured first,
    unless ``lookup_bytes`` gives an upper bound on its size. ``how`` is inner, left, left_semi or left_anti.

    The salt is a hash of the ``seq`` column if present, and otherwise of all columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported lookup join type: {how}")
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = measure_size_bytes(lookup_df)

    strategy, join_keys = "broadcast", list(join_keys)
    if not can_broadcast(df.sparkSession, lookup_bytes):
        df, lookup_df = _salt_skewed_keys(df, lookup_df, join_keys, lookup_bytes)
        strategy, join_keys = "merge", [*join_keys, "_salt"]

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(strategy),
        reduce(and_, join_conditions),
        how,
    )
    return joined_df.drop("_salt", *key_aliases.values())


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], lookup_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: each row of a hot key gets one salt, and its lookup rows are replicated per salt."""
    # Cast the keys to the types in ``df`` so that equal keys hash identically on both sides.
    dtypes = dict(df.dtypes)
    key_hash_sql = (
        f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in join_keys)})"
    )
    key_counts_df = materialize(
        df.sample(SAMPLE_FRACTION, seed=0).groupBy(F.expr(key_hash_sql)).count()
    )
    n_sampled = key_counts_df.agg(F.sum("count")).first()[0] or 0

    key_bytes = (
        n_sampled / SAMPLE_FRACTION * estimate_fixed_row_bytes(df.select(join_keys))
    )
    if key_bytes * PREFILTER_RATIO < lookup_bytes and can_broadcast(
        df.sparkSession, key_bytes
    ):
        lookup_df = _prefilter_lookup(lookup_df, df.select(join_keys))

    n_salts_sql = _salt_count_sql(key_counts_df, n_sampled, key_hash_sql)
    # Unlike a random salt, a row hash is deterministic across task retries and does not block predicate pushdown.
    hash_input = "seq" if "seq" in df.columns else "*"
    return (
        df.selectExpr("*", f"pmod(hash({hash_input}), {n_salts_sql}) AS _salt"),
        lookup_df.selectExpr("*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt"),
    )


def _prefilter_lookup(lookup_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop lookup rows with no matching key, so that a small batch does not shuffle an entire large table."""
    distinct_keys_df = materialize(keys_df.distinct())
    if not can_broadcast(keys_df.sparkSession, measure_size_bytes(distinct_keys_df)):
        return lookup_df
    return lookup_df.join(F.broadcast(distinct_keys_df), keys_df.columns, "left_semi")


def _salt_count_sql(key_counts_df: DataFrame, n_sampled: int, key_hash_sql: str) -> str:
    """Return SQL for a key's salt count: a power of two if it would fill over half a shuffle partition, else 1."""
    n_half_partitions = 2 * int(
        key_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_threshold = max(n_sampled / n_half_partitions, 1)
    hot_keys_by_salt_count = defaultdict(list)
    # The collect is bounded: fewer than n_half_partitions keys can exceed hot_key_threshold.
    for key_hash, n_rows in key_counts_df.filter(
        F.col("count") > hot_key_threshold
    ).collect():
        hot_keys_by_salt_count[
            2 ** math.ceil(math.log2(SALTS_PER_PARTITION * n_rows / hot_key_threshold))
        ].append(str(key_hash))
    cases = [
        f"WHEN {key_hash_sql} IN ({', '.join(hashes)}) THEN {n_salts}"
        for n_salts, hashes in hot_keys_by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"
