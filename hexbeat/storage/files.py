"""Read and write small text files on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Hadoop's ``FileSystem`` API, which supports every URI that Spark can read."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._root = self._path(uri)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._root).toUri().toString()

    def make(self) -> None:
        self._system.mkdirs(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._system.getContentSummary(self._root).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path(self._root, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. If it already exists, leave it unchanged and raise ``FileExistsError``."""
        target = self._path(self._root, name)
        if self._system.exists(target) or not self._system.rename(
            self._draft(name, text), target
        ):
            raise FileExistsError(target.toString())

    def replace_text(self, name: str, text: str) -> None:
        """Atomically write a text file, overwriting any existing one."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._draft(name, text), self._path(self._root, name), options)

    def _draft(self, name: str, text: str) -> JavaObject:
        temp_path = self._path(self._root, f".{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path
