"""Fault injection for testing job failures at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hexbeat.storage.files import Folder


@contextmanager
def stopped_at_commit(under: str = "", after: bool = False) -> Iterator[None]:
    """Inject a failure at the first commit to a folder whose URI contains ``under``, and assert that the block raises.

    The failure occurs just before the commit is written, or just after it if ``after`` is true.
    """
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if after or under not in folder.uri:
            original_create_text(folder, name, text)
        if under in folder.uri:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
