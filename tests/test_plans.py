import random
import tracemalloc
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hexbeat.plans.graphs import _find_partition_roots, find_connected_components
from hexbeat.plans.joins import BROADCAST_LIMIT_SETTING, lookup_join
from hexbeat.plans.lineage import materialize, get_checkpoint_dir
from hexbeat.plans.ordering import with_running_aggregate, with_row_number
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import get_physical_plan


def make_skewed_df(spark):
    """Build a skewed DataFrame in which half of the rows have join key 0."""
    return spark.range(40_000, numPartitions=16).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 500, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sharded, how):
    skewed_df = make_skewed_df(sharded)
    lookup_df = sharded.range(400).selectExpr(
        "int(id % 300) AS key", "string(id) AS tag"
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how), *salted_df.columns
    )


def test_hot_key_is_spread_across_partitions(sharded):
    joined_df = lookup_join(
        make_skewed_df(sharded),
        sharded.range(500).selectExpr("id AS key", "id AS tag"),
        ["key"],
    )
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row_count for _, row_count in partition_sizes_df.collect()) < 40_000 / 3


@pytest.fixture
def frugal(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "5000")
    return session


def test_broadcast_depends_on_measured_lookup_size(frugal):
    df = frugal.range(10_000)
    small_lookup_df, large_lookup_df = (
        frugal.range(10).withColumn("text", F.lit("x" * size)) for size in (10, 1_000)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, small_lookup_df, ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, large_lookup_df, ["id"])
    )


def test_small_batch_prefilters_large_lookup_with_semi_join(frugal):
    joined_df = lookup_join(
        frugal.range(-2, 3),
        frugal.range(100_000).selectExpr("id", "-id AS tag"),
        ["id"],
        "left",
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (-2, None),
        (-1, None),
        (0, 0),
        (1, -1),
        (2, -2),
    ]


def test_row_numbers_are_consecutive_across_partitions(sharded):
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = with_row_number(
        make_df(sharded, "value bigint", zip(values)), [F.desc("value")], "place"
    )
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate(sorted(values, reverse=True), 1)
    )


@pytest.mark.parametrize(
    ("kind", "combine", "first"),
    [("sum", None, 0), ("min", min, None), ("max", max, None)],
)
def test_running_aggregates_cover_preceding_rows_across_partitions(
    sharded, kind, combine, first
):
    values = random.Random(2).choices(range(-(10**10), 10**10), k=300)
    result_df = with_running_aggregate(
        make_df(sharded, "place bigint, value bigint", enumerate(values)),
        ["place"],
        kind,
        "value",
        "so_far",
    )
    assert "SinglePartition" not in get_physical_plan(result_df)
    assert [
        running_value for _, _, running_value in collect_sorted_rows(result_df)
    ] == [first, *accumulate(values[:-1], combine)]


def test_connected_components_of_long_chain_star_and_isolated_node(sharded):
    chain = random.Random(3).sample(range(-500, 500), 1_000)
    edges = [
        *pairwise(chain),
        *[(2_500, leaf) for leaf in range(2_000, 2_400)],
        (9_000, 9_000),
    ]
    expected = (
        dict.fromkeys(chain, -500)
        | dict.fromkeys([*range(2_000, 2_400), 2_500], 2_000)
        | {9_000: 9_000}
    )
    assert collect_sorted_rows(
        find_connected_components(make_df(sharded, "a bigint, b bigint", edges))
    ) == sorted(expected.items())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpointed_df = materialize(spark.range(5))
    assert materialize(checkpointed_df) is checkpointed_df
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_partition_contracts_millions_of_edges_in_bounded_memory():
    source_nodes = np.random.default_rng(3).integers(0, 50_000, (200, 10_000))
    batches = [
        pa.record_batch({"a": src, "b": src - src % 100 + src[::-1] % 100})
        for src in source_nodes
    ]
    tracemalloc.start()
    roots = pa.Table.from_batches(_find_partition_roots(iter(batches)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert roots["root"].to_pylist() == [node - node % 100 for node in range(50_000)]
    assert peak_bytes < 30 * 2**20
