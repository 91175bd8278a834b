"""Atomic publishing of files through a commit log.

Jobs write to unique paths and then append a small, versioned commit record that lists the active files. Readers
follow the latest commit, so they never see partial output, and a failed run needs no cleanup.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from goalmouth.sources.files import Folder


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed first. Retry from the latest version."""


class Commit(NamedTuple):
    version: int
    content: dict[str, Any]


class CommitLog:
    """The versioned commit log of a folder. Requires a file system with atomic directory renames."""

    def __init__(self, spark: SparkSession, folder: str):
        self._records = Folder(spark, f"{folder}/_commits")

    def latest(self) -> Commit:
        """Return the latest commit, or an empty commit at version 0 if there is none."""
        version = int(self._records.last_name("[0-9]*") or 0)
        return Commit(version, self._read(version)["content"] if version else {})

    def publish(self, content: dict[str, Any], after: int) -> Commit:
        """Commit version `after + 1`, or raise `ConcurrentCommitError` if another writer already has."""
        version, writer_id = after + 1, uuid.uuid4().hex
        self._records.create(
            f"_{writer_id}/commit.json",
            json.dumps({"writer": writer_id, "content": content}),
        )
        # In a race, the second rename nests its folder inside the first, so read the commit back to detect a conflict.
        self._records.rename(f"_{writer_id}", f"{version:010d}")
        if self._read(version)["writer"] != writer_id:
            raise ConcurrentCommitError(
                f"version {version} in {self._records.path} was published by another writer"
            )
        return Commit(version, content)

    def _read(self, version: int) -> dict[str, Any]:
        return json.loads(self._records.read(f"{version:010d}/commit.json"))


@contextmanager
def atomic_overwrite(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new subfolder to write to. If the block succeeds, it atomically replaces all previous output."""
    commit_log = CommitLog(spark, folder)
    version = commit_log.latest().version
    run_name = f"run-{version + 1:04d}-{uuid.uuid4().hex[:8]}"
    yield posixpath.join(folder, run_name)
    commit_log.publish({"current": run_name}, after=version)


def has_output(spark: SparkSession, folder: str) -> bool:
    """Return whether any run has committed to `folder`."""
    return CommitLog(spark, folder).latest().version > 0


def get_current_run(spark: SparkSession, folder: str) -> str | None:
    """Return the unique name of the latest run committed by `atomic_overwrite`, if any."""
    return CommitLog(spark, folder).latest().content.get("current")


def get_current_output(spark: SparkSession, folder: str) -> str:
    """Return the latest subfolder committed by `atomic_overwrite`, or `folder` itself if there is none."""
    run_name = get_current_run(spark, folder)
    return posixpath.join(folder, run_name) if run_name else str(folder)
