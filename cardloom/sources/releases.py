"""Atomic publishing of multiple outputs: readers see either all old or all new versions.

A release is written to a new folder under ``<folder>/releases``. It is committed by creating an
empty marker file named after the next sequence number and the release ID. Readers follow the
commit with the highest sequence number. Nothing is renamed, overwritten or deleted, so commits are
also atomic on object stores, and in-flight reads of the previous release can finish. Cleanup of
superseded and uncommitted releases is left to the storage retention policy.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cardloom.errors import UnmanagedOutputError
from cardloom.sources import storage

RELEASES_DIR = "releases"
COMMIT_FILE_PATTERN = re.compile(r"(\d+)-([0-9a-f]+)\.commit")


@contextmanager
def new_release(spark: SparkSession, folder: str, *names: str) -> Iterator[str]:
    """Yield a new release folder and commit it if the block exits without an error.

    ``names`` are the outputs to be looked up with :func:`resolve_release_folder`. Raises
    ``UnmanagedOutputError`` if one exists directly in ``folder``, as it would shadow the release.
    """
    for name in names:
        if storage.exists(spark, f"{folder}/{name}"):
            raise UnmanagedOutputError(
                f"{folder}/{name} is in the way; choose another folder."
            )
    release_id = uuid.uuid4().hex
    yield f"{folder}/{RELEASES_DIR}/{release_id}"
    next_seq = max((seq for seq, _ in _list_commits(spark, folder)), default=-1) + 1
    storage.write_text(
        spark, f"{folder}/{RELEASES_DIR}/{next_seq:010d}-{release_id}.commit", ""
    )


def get_latest_release(spark: SparkSession, folder: str, *names: str) -> str | None:
    """Return the path of the latest committed release containing any of ``names``, or None.

    Releases are filtered by name because multiple jobs may share a folder.
    """
    paths = (
        f"{folder}/{RELEASES_DIR}/{release_id}"
        for _, release_id in _list_commits(spark, folder)
    )
    matching_paths = (
        path
        for path in paths
        for name in names
        if storage.exists(spark, f"{path}/{name}")
    )
    return next(matching_paths, None)


def resolve_release_folder(spark: SparkSession, folder: str, name: str) -> str:
    """Return the folder to read ``name`` and any outputs published with it from.

    This is the latest release containing ``name``, unless there is none or ``name`` exists
    directly in ``folder``, in which case it is ``folder`` itself.
    """
    if storage.exists(spark, f"{folder}/{name}"):
        return folder
    return get_latest_release(spark, folder, name) or folder


def _list_commits(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return the (sequence number, release ID) of each commit, newest first."""
    matches = map(
        COMMIT_FILE_PATTERN.fullmatch,
        storage.list_child_names(spark, f"{folder}/{RELEASES_DIR}"),
    )
    return sorted(
        ((int(match[1]), match[2]) for match in matches if match), reverse=True
    )
