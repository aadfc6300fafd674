"""Versioned output folders.

Every run writes to a new subfolder and then commits it in a small, numbered manifest::

    root/_versions/00000002.json     the highest number is the current version
    root/00000002-5f1c9a2e/...       that run's output
    root/current.json                for published output: its current folder and files

Readers follow the manifest, so a run's output becomes visible atomically. A run that fails partway leaves
only an unreferenced subfolder. Web clients, which cannot list a folder, start from ``current.json``.
That pointer is the only file that is ever overwritten, and no file is deleted. A single writer is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from hexbeat.storage.files import Folder

POINTER_FILE = "current.json"


@dataclass
class Version:
    """A version manifest. ``state`` holds small JSON values that carry over from one version to the next."""

    number: int = 0
    folder: str = ""
    state: dict = field(default_factory=dict)


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_versions")

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        name = self._manifests.last_name("*.json")
        return (
            Version(**json.loads(self._manifests.read_text(name)))
            if name
            else Version()
        )

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Start a new version, which is committed only if the block exits without an error."""
        previous = self.current()
        number = previous.number + 1
        version = Version(
            number, f"{number:08d}-{uuid.uuid4().hex[:8]}", previous.state
        )
        yield version
        self._manifests.create_text(
            f"{number:08d}.json", json.dumps(asdict(version), indent=1)
        )


@contextmanager
def publishing(
    spark: SparkSession, root: str, list_files: bool = True
) -> Iterator[str]:
    """Yield a new output folder. On success, it replaces the version published under ``root``.

    The pointer file records the folder and, with ``list_files``, its files, as URLs relative to the pointer.
    The listing is unnecessary when file names follow a convention.
    """
    versions = VersionedFolder(spark, root)
    with versions.next_version() as version:
        yield f"{versions.root}/{version.folder}"
    pointer = {"version": version.number, "folder": version.folder}
    if list_files:
        files_df = spark.read.load(
            f"{versions.root}/{version.folder}", "binaryFile", recursiveFileLookup=True
        )
        pointer["files"] = sorted(
            uri[uri.index(version.folder) :] for uri in files_df.inputFiles()
        )
    Folder(spark, root).replace_text(POINTER_FILE, json.dumps(pointer, indent=1))


def get_published_path(spark: SparkSession, root: str) -> str:
    """Return the path of the version currently published under ``root``."""
    folder = Folder(spark, root)
    if not folder.last_name(POINTER_FILE):
        raise FileNotFoundError(f"Nothing is published under {root}")
    return f"{root.rstrip('/')}/{json.loads(folder.read_text(POINTER_FILE))['folder']}"
