from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from hexbeat.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    assign_blocks_to_shards,
    apply_mix,
    plan_mix,
)
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

RECIPE = MixConfig(volume=1.5, max_epochs=2, block_words=40, shard_blocks=8)


def test_assigns_each_block_once_with_hypergeometric_variance(spark):
    quotas = {"a": 12_000, "b": 5000, "c": 2999, "d": 1}
    assignments = assign_blocks_to_shards(
        make_df(spark, "source string, quota bigint", quotas.items()),
        MixConfig(shard_blocks=40),
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, n in quotas.items() for block in range(n)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(500), 40)
    blocks_per_shard = np.bincount(
        [row.shard for row in assignments if row.source == "a"]
    )
    assert blocks_per_shard.var() == pytest.approx(40 * 0.6 * 0.4, rel=0.2)


def test_source_targets_are_capped_redistributed_and_met(sharded):
    # With sources sorted by code point, nulls last, the weights are 5, 2, 1 and 5. Source B hits its cap
    # immediately; the null source hits its cap once the excess is redistributed.
    sizes = {"B": 100, "a": 2000, "é": 3000, None: 2900}
    sources = [source for source, size in sizes.items() for _ in range(size // 20)]
    docs_df = make_documents_df(
        sharded,
        [
            (doc_id, generate_text(20, doc_id), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    usage = (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), RECIPE)
        .usage()
        .collect()
    )
    targets = {"B": 200, None: 5800, "a": 4000, "é": 2000}
    words_by_source = Counter()
    for doc_id, size, source_size, target, sampled_words in usage:
        assert (size, source_size, target) == (
            20,
            sizes[sources[doc_id]],
            targets[sources[doc_id]],
        )
        assert sampled_words in (0, 20, 40)
        words_by_source[sources[doc_id]] += sampled_words
    assert words_by_source == targets

    repartitioned_df = docs_df.repartition(5, "text")
    assert sorted(
        plan_mix(
            repartitioned_df, assign_cyclic_weights(repartitioned_df, (5, 2, 1)), RECIPE
        )
        .usage()
        .collect()
    ) == sorted(usage)


def test_shards_contain_planned_documents_in_shuffled_order(spark):
    rows = [
        (doc_id, generate_text(5 + doc_id % 30, doc_id), "abc"[doc_id % 3])
        for doc_id in range(300)
    ]
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in EDGE_CASE_TEXTS if doc_id != 905
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows), "draw", "size"
    )
    mix = plan_mix(
        docs_df,
        make_df(
            spark,
            "source string, weight int",
            [("a", 2), ("b", 1), (None, 9), ("x", 1)],
        ),
        RECIPE,
    )
    usage = mix.usage().collect()
    mixed_rows = apply_mix(docs_df, mix).collect()
    assert len(usage) == len(rows + edge_case_rows)
    assert {row[:-2] for row in mixed_rows} <= set(docs_df.collect())

    planned_words, output_words = Counter(), Counter()
    for row in usage:
        planned_words[row.doc_id] += row.taken
    for row in mixed_rows:
        output_words[row.doc_id] += len(row.text.encode().split())
    assert output_words == planned_words
    assert output_words[907] == 2 * 3 * 50
    assert {row.source for row in mixed_rows} == {"a", "b", None}

    shards = [
        [row.source for row in shard]
        for _, shard in groupby(mixed_rows, lambda row: row.shard)
    ]
    assert len(shards) == len({row.shard for row in mixed_rows}) > 10
    assert np.mean([len(list(groupby(shard))) for shard in shards]) > 5


def test_source_total_is_within_half_a_document_of_target(spark):
    rows = [
        (doc_id, generate_text(1 + doc_id**2 % 200, doc_id), str(doc_id % 4))
        for doc_id in range(80)
    ] + EDGE_CASE_TEXTS
    docs_df = make_documents_df(spark, rows)
    usage_by_source = defaultdict(list)
    for row in (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), MixConfig(volume=0.1))
        .usage()
        .collect()
    ):
        usage_by_source[row.doc_id % 4 if row.doc_id in range(80) else "web"].append(
            row
        )
    for source_rows in usage_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
