"""Paginated, parallel listing of a single object store folder.

Object stores list names in sorted order from any start key, so a folder is a range of names. Each
task reads a bounded number of pages of its range, one page in memory at a time, and splits the rest
into subranges for other tasks. Split points are estimated from the names seen so far; a bad
estimate costs one request.
"""

import logging
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from importlib import import_module, util
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

log = logging.getLogger(__name__)

PAGES_PER_RANGE = 20
MAX_SPLIT_POINTS = 64
# Number of prefix lengths to split at: the common prefix of the names seen, then shorter ones.
N_SPLIT_DEPTHS = 3


class ListingEntry(NamedTuple):
    """A file, or a folder if the name ends in a slash. Size and modification time are optional."""

    name: str
    size_bytes: int | None = None
    modified_at: datetime | None = None


class NameRange(NamedTuple):
    """A range of names from ``after`` (exclusive) to ``until`` (inclusive, or unbounded if None)."""

    after: str = ""
    until: str | None = None


# Takes a folder (``bucket/path/``) and a start name, and yields sorted pages of the entries after it.
Pager = Callable[[str, str], Iterator[list[ListingEntry]]]


class S3Pager:
    """Pager for S3-compatible stores. ``client_factory`` creates a boto3 client, once per task."""

    def __init__(self, client_factory: Callable[[], object]):
        self._connect, self._client = client_factory, None

    def __call__(self, folder: str, after: str) -> Iterator[list[ListingEntry]]:
        self._client = self._client or self._connect()
        bucket, _, prefix = folder.partition("/")
        list_objects = partial(
            self._client.list_objects_v2, Bucket=bucket, Prefix=prefix, Delimiter="/"
        )
        response = list_objects(StartAfter=prefix + after)
        while True:
            entries = [
                (obj["Key"], obj["Size"], obj["LastModified"])
                for obj in response.get("Contents", ())
            ]
            entries += [
                (subfolder["Prefix"],)
                for subfolder in response.get("CommonPrefixes", ())
            ]
            yield sorted(
                ListingEntry(key.removeprefix(prefix), *metadata)
                for key, *metadata in entries
            )
            if not response.get("IsTruncated"):
                return
            response = list_objects(ContinuationToken=response["NextContinuationToken"])


def get_pager(root: str) -> Pager | None:
    """Return the pager for a qualified path's store, or None if none is available."""
    if not root.startswith(("s3://", "s3a://")):
        return None
    if util.find_spec("boto3") is None:
        log.warning(
            "Without boto3, each folder of %s is paged through by one task.", root
        )
        return None
    return S3Pager(lambda: import_module("boto3").client("s3"))


def list_range(
    pager: Pager, folder: str, names: NameRange
) -> Iterator[ListingEntry | NameRange]:
    """Yield the first entries of a range, then subranges that exactly cover the remainder."""
    first = None
    for n_pages, page in enumerate(pager(folder, names.after), start=1):
        # A store may return the subfolder that was passed as the start key again.
        page = [entry for entry in page if entry.name > names.after]
        for entry in page:
            if names.until is not None and entry.name > names.until:
                return
            first = first or entry.name
            yield entry
        if page and n_pages >= PAGES_PER_RANGE:
            yield from _split_range(first, [entry.name for entry in page], names.until)
            return


def _split_range(
    first: str, last_page: list[str], until: str | None
) -> Iterator[NameRange]:
    last = last_page[-1]
    common_prefix_len = len(commonprefix([first, last]))
    alphabet = {
        char for name in (first, *last_page) for char in name[common_prefix_len:]
    }
    prefixes = {
        last[: max(common_prefix_len - depth, 0)] for depth in range(N_SPLIT_DEPTHS)
    }
    candidates = {prefix + char for prefix in prefixes for char in alphabet}
    split_points = sorted(
        point
        for point in candidates
        if last < point and (until is None or point < until)
    )
    bounds = [last, *split_points[:: len(split_points) // MAX_SPLIT_POINTS + 1], until]
    return (NameRange(*endpoints) for endpoints in pairwise(bounds))
