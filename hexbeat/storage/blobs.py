"""Executor-side file I/O: random-access reads, line reads and writing one file per row."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexbeat.plans.tasks import limit_arrow_batch_size, register_pickle_by_value
from hexbeat.storage.files import Folder

register_pickle_by_value(__name__)

# A task flushes its buffered lines once they reach this many bytes.
READ_BUFFER_BYTES = 2**21


def open_file(uri: str) -> pa.NativeFile:
    """Open a file listed by Spark for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Explode each row into one row per line (``text``) of the UTF-8 file ``folder/name``, without listing folders."""
    uri = Folder(files.sparkSession, folder).uri

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            row_indices, lines, buffered_bytes = [], [], 0
            for row_idx, name in enumerate(batch["name"].to_pylist()):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    content = file.read()
                lines += content.splitlines()
                row_indices += [row_idx] * (len(lines) - len(row_indices))
                buffered_bytes += len(content)
                if buffered_bytes >= READ_BUFFER_BYTES or row_idx == len(batch) - 1:
                    columns = batch.take(pa.array(row_indices, pa.int64())).columns
                    yield pa.record_batch(
                        [*columns, pa.array(lines, pa.string())],
                        [*batch.schema.names, "text"],
                    )
                    row_indices, lines, buffered_bytes = [], [], 0

    return files.mapInArrow(
        read_batches, StructType([*files.schema]).add("text", "string")
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to ``folder/name``. Null content produces an empty file.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial file and task
    retries are idempotent. A worker holds one small batch of contents in memory at a time, or one larger file.
    """
    limit_arrow_batch_size(files.sparkSession)
    target = Folder(files.sparkSession, folder)
    target.make()
    uri = target.uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                path = f"{root}/{name.as_py()}"
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py() or b"")
                filesystem.create_dir(posixpath.dirname(path))
                filesystem.move(temp_path, path)
            yield batch.select(["name"])

    files.select("name", "content").mapInArrow(
        write_batches, "name string"
    ).write.format("noop").mode("append").save()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
