"""Parquet tables that a job updates together in one atomic commit per batch.

A table is a list of Parquet folders in the manifest of a versioned folder. An upsert writes only the changed
rows, regardless of table size; reads merge the changes with the base rows (merge-on-read). A large table is
range-partitioned on a column or bucketed by its key, and sorted, so that a batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import run_concurrently
from hexbeat.storage.buckets import (
    choose_bucket_count,
    bucket_id,
    read_buckets,
    write_buckets,
)
from hexbeat.storage.files import Folder
from hexbeat.storage.versions import Version, VersionedFolder

# Once a table has this many change folders, they are merged into one to keep read plans small.
MAX_CHANGE_FOLDERS = 8
ROWS_PER_RANGE = 2_000_000
# Maximum number of value intervals pushed down to skip row groups and pages within the ranges that a batch affects.
MAX_INTERVALS = 32


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. An upsert replaces all rows that share its non-null ``key``.

    ``large_groups`` marks the key as potentially skewed, so that joins on it need skew handling.
    ``ranged_by`` names an integer column, part of the key if there is one, by which the table is partitioned and sorted
    on every full write. If that column is the entire key and few rows share a value, the table can be ``bucketed``:
    hash-partitioned instead, so that changes are merged without shuffling the base rows.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    large_groups: bool = False
    ranged_by: str | None = None
    bucketed: bool = False

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table's schema."""
        schema = StructType.fromDDL(self.schema)
        input_types = {field.name: field.dataType for field in df.schema}
        # ``to`` rebuilds arrays element by element, even those that already have the right type.
        if all(input_types.get(field.name) == field.dataType for field in schema):
            return df.select(
                [F.col("`" + name.replace("`", "``") + "`") for name in schema.names]
            )
        return df.to(schema)


class Store:
    """A snapshot of the tables under one root folder, as of when the store was opened or last committed to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._versions = VersionedFolder(spark, root)
        self.root = self._versions.root
        self._version = self._versions.current()

    def tables(self) -> dict[str, Table]:
        """Return every table that has been written, keyed by name."""
        return {
            name: Table(
                name,
                entry["schema"],
                tuple(entry["key"]),
                entry["large_groups"],
                entry.get("ranged_by"),
                entry.get("bucketed", False),
            )
            for name, entry in self._entries().items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._entries()

    def note(self, name: str, default: object = None) -> object:
        """Return a metadata value that an earlier commit stored with ``Commit.note``."""
        return self._version.state.get("notes", {}).get(name, default)

    def read(self, table: Table, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        With ``touched_by``, the scan is pruned to the partitions and intervals containing its ``ranged_by`` values.
        """
        entry = self._entries().get(table.name, {"base": [], "changes": []})
        range_width = entry.get("range_width")
        n_buckets = entry.get("n_buckets")
        partition_ids, predicate = None, F.lit(True)
        if range_width and touched_by is not None:
            partition_ids, predicate = _get_affected_partitions(
                table, range_width, n_buckets, touched_by
            )
        partitioned, unpartitioned = (
            (entry["base"][:1], entry["base"][1:])
            if range_width
            else ([], entry["base"])
        )
        dfs = [
            self._scan_sorted(table, folder, n_buckets, partition_ids).filter(predicate)
            for folder in partitioned
        ]
        dfs += (
            [self._scan(unpartitioned, table.schema).filter(predicate)]
            if unpartitioned
            else []
        )
        if entry["changes"]:
            changes, latest_versions = self.newest_changes(table, predicate)
            changed_keys = latest_versions.drop("_version")
            # Co-partition the keys with the buckets, unless the changes are larger and may need more tasks.
            if n_buckets and self._size(entry["changes"]) <= self._size(partitioned):
                changed_keys = changed_keys.repartition(n_buckets, table.ranged_by)
            dfs = [self._join(table, base, changed_keys, "left_anti") for base in dfs]
            dfs.append(changes.filter(~F.col("_removed")))
        if not dfs:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return reduce(DataFrame.unionByName, map(table.conform, dfs))

    def is_empty(self, table: Table) -> bool:
        """Return whether ``read`` yields no rows.

        Rows in the latest change folder cannot have been superseded, so finding a live one avoids a full read.
        """
        if (
            latest_folders := self._entries()
            .get(table.name, {})
            .get("changes", [])[-1:]
        ):
            upserted = self._scan(
                latest_folders, f"{table.schema}, _removed boolean"
            ).filter("NOT _removed")
            if not upserted.dropna(subset=table.key).isEmpty():
                return False
        return self.read(table).isEmpty()

    def newest_changes(
        self, table: Table, predicate: Column | str = "true"
    ) -> tuple[DataFrame, DataFrame]:
        """For an upserted table, return the rows of each key's latest change and each changed key's latest version."""
        folders = self._entries()[table.name]["changes"]
        changes = self._scan(
            folders, f"{table.schema}, _version bigint, _removed boolean"
        ).filter(predicate)
        latest = changes.groupBy(*table.key).agg(F.max("_version").alias("_version"))
        if table.large_groups:
            # Each lookup join would otherwise rescan all changed rows to recompute a small set of keys.
            latest = materialize(latest)
        return (
            changes
            if len(folders) == 1
            else self._join(table, changes, latest, "left_semi")
        ), latest

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage writes to any of the tables and commit them atomically if the block exits without an error."""
        with self._versions.next_version() as version:
            if version.number != self._version.number + 1:
                raise RuntimeError(f"Another writer has changed {self.root}")
            commit = Commit(self, version)
            yield commit
            run_concurrently(self.spark, *commit.writes)
        self._version = version

    def compact(self) -> None:
        """Rewrite every table as a single folder, dropping superseded and deleted rows."""
        with self.commit() as commit:
            for table in self.tables().values():
                commit.replace(table, self.read(table))

    def live_folders(self) -> set[str]:
        """Return the root's subfolders that the tables still reference. A retention policy may delete the others."""
        entries = self._entries().values()
        return {
            folder.split("/")[0]
            for entry in entries
            for folder in entry["base"] + entry["changes"]
        }

    def _entries(self) -> dict[str, dict]:
        return self._version.state.get("tables", {})

    def _size(self, folders: list[str]) -> int:
        return sum(
            Folder(self.spark, f"{self.root}/{folder}").size() for folder in folders
        )

    def _scan(self, folders: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )

    def _scan_sorted(
        self, table: Table, folder: str, n_buckets: int | None, ids: list[int] | None
    ) -> DataFrame:
        """Read a bucketed or range-partitioned folder, pruned to the given bucket or range ``ids`` unless None."""
        if n_buckets:
            return read_buckets(
                self.spark,
                f"{self.root}/{folder}",
                table.schema,
                table.ranged_by,
                n_buckets,
                ids,
            )
        df = self._scan([folder], f"{table.schema}, _range bigint")
        return df if ids is None else df.filter(F.col("_range").isin(ids))

    @staticmethod
    def _join(table: Table, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return (
            lookup_join(df, keys, keys.columns, how)
            if table.large_groups
            else df.join(keys, keys.columns, how)
        )


def _get_affected_partitions(
    table: Table, width: int, n_buckets: int | None, keys: DataFrame
) -> tuple[list[int], Column]:
    """Return the bucket IDs (or range IDs, if unbucketed) of ``keys`` and a predicate covering their span per range."""
    value = F.col(table.ranged_by)
    id_cols = {"_range": F.expr(f"{table.ranged_by} DIV {width}")}
    if n_buckets:
        id_cols["_bucket"] = bucket_id(
            value.cast(StructType.fromDDL(table.schema)[table.ranged_by].dataType),
            n_buckets,
        )
    groups = (
        keys.filter(value.isNotNull())
        .withColumns(id_cols)
        .groupingSets([[name] for name in id_cols], *id_cols)
    )
    stats = groups.agg(F.min(value).alias("low"), F.max(value).alias("high")).collect()
    bounds = sorted((row.low, row.high) for row in stats if row["_range"] is not None)
    step = len(bounds) // MAX_INTERVALS + 1
    intervals = [
        value.between(bounds[i][0], bounds[: i + step][-1][1])
        for i in range(0, len(bounds), step)
    ]
    id_col = "_bucket" if n_buckets else "_range"
    return [row[id_col] for row in stats if row[id_col] is not None], reduce(
        or_, intervals, F.lit(False)
    )


class Commit:
    """The staged writes of one version. They run at commit time; until then, reads see the previous snapshot."""

    def __init__(self, store: Store, version: Version) -> None:
        self._store = store
        self._version = version
        self.writes: list[Callable[[], None]] = []

    def note(self, name: str, value: object) -> None:
        """Store a small JSON metadata value, such as the ID of the batch that this commit applies."""
        self._version.state.setdefault("notes", {})[name] = value

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. With ``ranged_by``, ``df`` is first scanned for statistics, so it should be cheap."""
        df = table.conform(df)
        range_width = None
        n_buckets = None
        if column := table.ranged_by:
            n_rows, low, high = df.agg(
                F.count("*"), F.min(column), F.max(column)
            ).first()
            range_width = (
                (high - low) // (n_rows // ROWS_PER_RANGE + 1) + 1 if n_rows else 1
            )
            if table.bucketed:
                n_buckets = choose_bucket_count(self._store.spark, n_rows)
            else:
                with_range = df.selectExpr("*", f"{column} DIV {range_width} AS _range")
                df = with_range.hint("rebalance", "_range").sortWithinPartitions(
                    "_range", column
                )
        folder = (
            self._write_buckets(table, df, n_buckets)
            if n_buckets
            else self._write(table.name, df)
        )
        self._entry(table).update(
            base=[folder], changes=[], range_width=range_width, n_buckets=n_buckets
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that is never upserted."""
        self._entry(table)["base"].append(self._write(table.name, table.conform(df)))

    def upsert(
        self, table: Table, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all stored rows whose keys appear in ``df`` or ``cleared`` with the rows of ``df``."""
        if not self._store.has(table):
            self.replace(table, df)
            return
        changes = table.conform(df).withColumn("_removed", F.lit(False))
        if cleared is not None:
            changes = changes.unionByName(
                _build_tombstones(table, cleared), allowMissingColumns=True
            )
        self._add_changes(table, self._write(table.name, self._stamped(changes)))

    def clear(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows with these keys that were written by earlier versions."""
        if self._store.has(table):
            self._add_changes(
                table,
                self._write(
                    f"{table.name}-cleared",
                    self._stamped(_build_tombstones(table, keys)),
                ),
            )

    def divide(
        self, df: DataFrame, table_name: Column, tables: Sequence[Table]
    ) -> None:
        """Compute ``df`` once and route each row by ``table_name``, upserting into keyed tables, else appending."""
        root = self._store.root
        folder = f"{self._version.folder}/divided"
        tagged = self._stamped(
            df.withColumns({"_table": table_name, "_removed": F.lit(False)})
        )

        def write() -> None:
            tagged.write.partitionBy("_table").parquet(f"{root}/{folder}")
            for table in tables:
                Folder(self._store.spark, f"{root}/{folder}/_table={table.name}").make()

        self.writes.append(write)
        for table in tables:
            if table.key and self._store.has(table):
                self._add_changes(table, f"{folder}/_table={table.name}")
            else:
                self._entry(table)["base"].append(f"{folder}/_table={table.name}")

    def _stamped(self, changes: DataFrame) -> DataFrame:
        return changes.selectExpr("*", f"{self._version.number}L AS _version")

    def _add_changes(self, table: Table, folder: str) -> None:
        folders = self._entry(table)["changes"]
        if len(folders) >= MAX_CHANGE_FOLDERS:
            merged, _ = self._store.newest_changes(table)
            folders[:] = [self._write(f"{table.name}-merged", merged)]
        folders.append(folder)

    def _entry(self, table: Table) -> dict:
        """Get or create the table's manifest entry: its definition and its ``base`` and ``changes`` folders."""
        entries = self._version.state.setdefault("tables", {})
        return entries.setdefault(
            table.name, {**asdict(table), "base": [], "changes": []}
        )

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{self._version.folder}/{name}"
        writer = df.write.partitionBy("_range") if "_range" in df.columns else df.write
        self.writes.append(lambda: writer.parquet(f"{self._store.root}/{folder}"))
        return folder

    def _write_buckets(self, table: Table, df: DataFrame, n_buckets: int) -> str:
        folder = f"{self._version.folder}/{table.name}"
        self.writes.append(
            lambda: write_buckets(
                df, f"{self._store.root}/{folder}", table.ranged_by, n_buckets
            )
        )
        return folder


def _build_tombstones(table: Table, keys: DataFrame) -> DataFrame:
    return keys.select(*table.key, F.lit(True).alias("_removed"))
