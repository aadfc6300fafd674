import os
import random

import pyarrow.parquet as pq
import pytest

from hexbeat.storage.blobs import write_files
from hexbeat.storage.store import MAX_CHANGE_FOLDERS, Store, Table
from hexbeat.storage.totals import upsert_totals
from hexbeat.storage.versions import get_published_path
from tests.builders import make_df, collect_sorted_rows
from tests.stops import stopped_at_commit

SCORES = Table("scores", "name string, score bigint", key=("name",))
LOG = Table("log", "name string, score bigint")


def make_scores_df(spark, **values):
    return make_df(spark, SCORES.schema, values.items())


def test_upsert_replaces_all_rows_per_key_across_merges_and_compaction(spark, tmp_path):
    rng, store, expected = random.Random(10), Store(spark, str(tmp_path)), {}
    for batch_id in range(MAX_CHANGE_FOLDERS + 3):
        deletes = {name: [] for name in rng.sample("abcdefgh", 2)}
        upserts = {
            name: [batch_id] * rng.randint(1, 2) for name in rng.sample("abcdefgh", 3)
        }
        upserts_df = make_df(
            spark,
            SCORES.schema,
            [(name, score) for name, scores in upserts.items() for score in scores],
        )
        with store.commit() as commit:
            commit.upsert(
                SCORES, upserts_df, cleared=make_df(spark, "name string", zip(deletes))
            )
        expected |= deletes | upserts
        assert collect_sorted_rows(store.read(SCORES)) == sorted(
            (name, score) for name in expected for score in expected[name]
        )

    rows_before_compaction = collect_sorted_rows(store.read(SCORES))
    assert len(store.live_folders()) < MAX_CHANGE_FOLDERS
    assert store.tables() == {"scores": SCORES}
    store.compact()
    assert len(store.live_folders()) == 1
    assert (
        collect_sorted_rows(Store(spark, str(tmp_path)).read(SCORES))
        == rows_before_compaction
    )


@pytest.mark.parametrize("large_groups", [False, True])
def test_is_empty_is_consistent_with_read(spark, tmp_path, large_groups):
    table = Table("scores", SCORES.schema, SCORES.key, large_groups)
    store = Store(spark, str(tmp_path))
    assert store.is_empty(table)
    steps = [
        ("a", "", False),
        ("b", "", False),
        ("", "a", False),
        ([None], "b", True),
        ("b", "b", False),
    ]
    for upserted_keys, deleted_keys, expected_empty in steps:
        with store.commit() as commit:
            upserts_df = make_df(
                spark, table.schema, [(name, 1) for name in upserted_keys]
            )
            commit.upsert(
                table,
                upserts_df,
                cleared=make_df(spark, "name string", zip(deleted_keys)),
            )
        assert store.is_empty(table) == store.read(table).isEmpty() == expected_empty


def test_interrupted_commit_leaves_no_visible_changes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        commit.upsert(SCORES, make_scores_df(spark, a=1))
    with stopped_at_commit(), store.commit() as commit:
        commit.upsert(SCORES, make_scores_df(spark, a=2))
        commit.append(LOG, make_scores_df(spark, a=2))
        commit.note("batch", 2)
    for reader in (store, Store(spark, str(tmp_path))):
        assert (
            collect_sorted_rows(reader.read(SCORES)),
            collect_sorted_rows(reader.read(LOG)),
            reader.note("batch"),
        ) == ([("a", 1)], [], None)


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.commit():
        pass
    with pytest.raises(RuntimeError, match="Another writer"), second_writer.commit():
        pass


def test_upsert_totals_deletes_rows_with_zero_total(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for increments in ({"a": 2, "b": 1, "c": 5}, {"a": -2, "b": 1, "d": 0}):
        with store.commit() as commit:
            upsert_totals(store, commit, SCORES, make_scores_df(spark, **increments))
    assert collect_sorted_rows(store.read(SCORES)) == [("b", 2), ("c", 5)]


def test_small_batch_prunes_unaffected_range_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hexbeat.storage.store.ROWS_PER_RANGE", 101)
    table = Table("totals", "id bigint, n bigint", key=("id",), ranged_by="id")
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        upsert_totals(
            store, commit, table, spark.range(1_000).selectExpr("id", "1L AS n")
        )
    assert len(list(tmp_path.rglob("_range=*"))) == 10

    # Deliberately corrupt the unaffected range partitions so that reading any of them would fail.
    unaffected_files = {
        path: path.read_bytes() for path in tmp_path.rglob("_range=[!27]/*.parquet")
    }
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    updated_keys = [*range(200, 205), *range(795, 800)]
    for _ in range(2):
        with store.commit() as commit:
            upsert_totals(
                store,
                commit,
                table,
                make_df(spark, table.schema, [(key, 5) for key in updated_keys]),
            )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(store.read(table)) == [
        (key, 11 if key in updated_keys else 1) for key in range(1_000)
    ]


def test_small_batch_prunes_unaffected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hexbeat.storage.buckets.ROWS_PER_BUCKET", 101)
    table = Table(
        "totals", "id bigint, n bigint", key=("id",), ranged_by="id", bucketed=True
    )
    store = Store(spark, os.path.relpath(tmp_path / "l'été à 100%20"))
    with store.commit() as commit:
        upsert_totals(
            store, commit, table, spark.range(1_000).selectExpr("id", "1L AS n")
        )
    ids_by_file = {
        path: pq.read_table(path)["id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    }
    assert len(ids_by_file) == 10 and all(
        ids == sorted(ids) for ids in ids_by_file.values()
    )

    # Deliberately corrupt the unaffected buckets so that reading any of them would fail.
    updated_keys = {3, 998}
    unaffected_files = {
        path: path.read_bytes()
        for path, ids in ids_by_file.items()
        if updated_keys.isdisjoint(ids)
    }
    for path in unaffected_files:
        path.write_bytes(b"unreadable")
    assert {(3, 1), (998, 1)} <= set(
        collect_sorted_rows(
            store.read(table, make_df(spark, "id int", zip(updated_keys)))
        )
    )
    for _ in range(2):
        with store.commit() as commit:
            upsert_totals(
                store,
                commit,
                table,
                make_df(spark, table.schema, [(key, 5) for key in updated_keys]),
            )
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert collect_sorted_rows(store.read(table)) == [
        (key, 11 if key in updated_keys else 1) for key in range(1_000)
    ]
    assert not spark.catalog.listTables(pattern="hexbeat_*")


def test_get_published_path_raises_without_published_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, str(tmp_path))


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    ids_df = spark.newSession().range(200, numPartitions=1)
    files_df = ids_df.selectExpr(
        "string(id) AS name", "binary(repeat('x', 100000)) AS content"
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2**21:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    write_files(files_df, str(tmp_path))
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [100_000] * 200
