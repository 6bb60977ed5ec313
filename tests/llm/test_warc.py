import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from cardloom.llm import jobs
from cardloom.llm.seekable import FrameReader, FrameWriter
from cardloom.llm.warc import build_archive_inventory, read_records, write_archive
from cardloom.sources.tables import create_literal_df, read_table
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

# Synthetic pages: one body mimics a WARC record boundary and one URL mimics a header line.
PAGES = [
    (3, "http://a.example/3", "same é"),
    (1, "http://a.example/1", "same é"),
    (1, "http://a.example/1", "same é"),
    (None, "http://a.example/none", "same é"),
    (4, None, None),
    (5, "http://a.example/ä b\r\nWARC-Type: revisit", ""),
    (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://a.example/7", generate_text(0, 200_000)),
]


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id BIGINT, url STRING, html STRING")


def reference_inventory(rows, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_id_by_payload and len(payload) >= min_bytes
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


def test_frame_reader_uses_seek_table_and_detects_corruption():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    assert [writer.append(content) for content in (b"one", b"", b"three" * 99)] == [
        0,
        1,
        2,
    ]
    writer.finish()
    file_bytes = stream.getvalue()
    assert file_bytes.endswith(b"\x03\x00\x00\x00\x80\xb1\xea\x92\x8f")
    assert [FrameReader(stream).frame(n) for n in (2, 1, 0)] == [
        b"three" * 99,
        b"",
        b"one",
    ]
    # Deliberately corrupted inputs: truncated, empty, and with modified content.
    for corrupted in (file_bytes[:-1], b"", file_bytes.replace(b"one", b"two")):
        with pytest.raises(ValueError):
            FrameReader(io.BytesIO(corrupted)).frame(0)


@pytest.mark.parametrize("min_bytes", [0, 7])
def test_edge_case_pages_round_trip(spark, out_dir, min_bytes):
    pages_df = with_conflicting_columns(
        pages(spark, PAGES), "record_id", "content", "_place"
    )
    write_archive(pages_df, out_dir, min_bytes)
    records_df = read_records(spark, out_dir)
    assert_rows_equal(
        build_archive_inventory(records_df), reference_inventory(PAGES, min_bytes)
    )
    by_id = {row.page_id: row for row in records_df.collect()}
    assert [by_id[n].payload for n in (3, 4, 6)] == [None, b"", PAGES[6][2].encode()]
    assert by_id[4].url is None
    assert by_id[5].url == "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit"


def test_bundles_are_valid_zstandard_and_support_random_access(
    spark, out_dir, as_if_large
):
    rows = [
        (n, f"http://a.example/{n}", generate_text(n if n % 3 else 0, 40))
        for n in range(300)
    ]
    index_df = write_archive(
        pages(spark, rows), out_dir, frame_bytes=3000, frames_per_bundle=4
    )
    index_rows = index_df.collect()
    assert (
        max(row.frame for row in index_rows) == 3
        and max(row.offset for row in index_rows) > 0
    )
    decompressor = zstandard.ZstdDecompressor()
    contents = [
        decompressor.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in Path(out_dir, "bundles").iterdir()
    ]
    assert sum(content.count(b"WARC/1.1\r\n") for content in contents) == 300
    assert_rows_equal(
        build_archive_inventory(read_records(spark, out_dir)), reference_inventory(rows)
    )

    record_id = next(row.record_id for row in index_rows if row.page_id == 200)
    selected_df = read_records(
        spark, out_dir, index_df.filter(index_df.record_id == record_id)
    )
    assert_rows_equal(
        selected_df.select("record_id", "payload"), [(record_id, rows[200][2].encode())]
    )


def test_write_archive_is_idempotent(spark, out_dir):
    paths_per_run = []
    for _ in range(2):
        write_archive(pages(spark, PAGES[:6]), out_dir)
        paths_per_run.append(sorted(Path(out_dir, "bundles").iterdir()))
    assert (
        paths_per_run[0] == paths_per_run[1]
        and read_records(spark, out_dir).count() == 6
    )


def test_job_matches_reference_inventory(spark, small_dir):
    rows = map(tuple, read_table(spark, small_dir, "pages").collect())
    assert_rows_equal(jobs.page_archive(spark, small_dir), reference_inventory(rows))


def test_handles_empty_input(spark, out_dir):
    assert write_archive(pages(spark, []), out_dir).count() == 0
    assert build_archive_inventory(read_records(spark, out_dir)).count() == 0
