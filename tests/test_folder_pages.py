"""Tests for paginated object store listing, using an in-process fake S3 client."""

import tracemalloc
from bisect import bisect_right
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.sources import file_store, folder_pages
from cardloom.sources.folder_pages import NameRange, S3Pager, list_range, get_pager


def make_fake_pager(n_keys, key_at, page_size):
    """Return a pager over sorted keys, computed lazily so that the fake store uses no memory.

    Like some real stores, it returns a common prefix again when StartAfter equals that prefix.
    """

    class FakeS3Client:
        def list_objects_v2(
            self, Bucket, Prefix, Delimiter, StartAfter="", ContinuationToken=None
        ):
            idx = int(
                ContinuationToken or bisect_right(range(n_keys), StartAfter, key=key_at)
            )
            files = []
            folders = []
            now = datetime.now(timezone.utc)
            while (has_more := idx < n_keys and key_at(idx).startswith(Prefix)) and (
                len(files) + len(folders) < page_size
            ):
                name, slash, _ = key_at(idx).removeprefix(Prefix).partition(Delimiter)
                if slash:
                    folders.append({"Prefix": f"{Prefix}{name}/"})
                    idx = bisect_right(
                        range(n_keys), f"{Prefix}{name}/\U0010ffff", key=key_at
                    )
                else:
                    files.append({"Key": key_at(idx), "Size": idx, "LastModified": now})
                    idx += 1
            pagination = {"IsTruncated": has_more, "NextContinuationToken": str(idx)}
            return {"Contents": files, "CommonPrefixes": folders, **pagination}

    return S3Pager(FakeS3Client)


def list_names_by_level(pager):
    """Yield the names listed by each range, one level of range splitting at a time."""
    ranges = [NameRange()]
    while ranges:
        listings = [
            list(list_range(pager, "bucket/", name_range)) for name_range in ranges
        ]
        ranges = [
            item for items in listings for item in items if isinstance(item, NameRange)
        ]
        yield [
            [item.name for item in items if not isinstance(item, NameRange)]
            for items in listings
        ]


@settings(deadline=None)
@given(
    st.sets(st.text("ab/.é🃏", min_size=1, max_size=5), max_size=150), st.integers(1, 3)
)
def test_ranges_list_every_name_exactly_once(keys, page_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folder_pages, "PAGES_PER_RANGE", 2)
        levels = list(
            list_names_by_level(
                make_fake_pager(len(keys), sorted(keys).__getitem__, page_size)
            )
        )
    names = [name for level in levels for listing in level for name in listing]
    assert sorted(names) == sorted({"".join(key.partition("/")[:2]) for key in keys})


def test_large_folder_splits_into_bounded_ranges_within_few_levels():
    pager = make_fake_pager(100_000, "a long common beginning_{:07d}.jpg".format, 10)
    levels = list(list_names_by_level(pager))
    sizes = [len(listing) for level in levels for listing in level]
    assert sum(sizes) == 100_000 and max(sizes) == 10 * folder_pages.PAGES_PER_RANGE
    assert len(levels) <= 6


def test_task_memory_does_not_grow_with_folder_size(monkeypatch):
    def measure_peak_bytes(n_files):
        pager = make_fake_pager(n_files, "bucket/{:09d}.jpg".format, 100)
        full_range = pa.record_batch({"path": [""], "after": [""], "until": [None]})
        tracemalloc.start()
        try:
            batches = file_store._list_batches("file:/bucket", pager, [full_range])
            assert sum(map(len, batches)) == n_files
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(file_store, "ENTRIES_PER_BATCH", 500)
    monkeypatch.setattr(folder_pages, "PAGES_PER_RANGE", 10**9)
    baseline_bytes = measure_peak_bytes(2_000)
    assert measure_peak_bytes(40_000) < 1.5 * baseline_bytes


def test_list_files_paginates_nested_folders(spark, tmp_path):
    paths = [f"cards/Big/{n:04d}.png" for n in range(2_000)] + [
        "cards/Big/12/x",
        "cards/É",
        "top",
    ]
    ignored_paths = [
        "cards/",
        "cards/Big/",
        "cards/Big/.part",
        "_temporary/x",
        "cards/_SUCCESS",
    ]
    prefix = f"{tmp_path}/".lstrip("/")
    keys = sorted(prefix + path for path in paths + ignored_paths)
    pager = make_fake_pager(len(keys), keys.__getitem__, 7)
    files = file_store.list_files(spark, str(tmp_path), pager).collect()
    assert sorted(row.path for row in files) == sorted(paths)
    assert all(
        keys[row.size_bytes] == prefix + row.path and row.modified_at for row in files
    )


def test_get_pager_requires_s3_root_and_boto3(monkeypatch, caplog):
    monkeypatch.setattr(folder_pages.util, "find_spec", lambda name: None)
    assert get_pager("s3a://bucket/x") is None and "Without boto3" in caplog.text
    monkeypatch.setattr(folder_pages.util, "find_spec", lambda name: name)
    assert (
        isinstance(get_pager("s3a://bucket/x"), S3Pager)
        and get_pager("file:/x") is None
    )
