"""Write and read WARC 1.1 archives as seekable Zstandard bundles on the executors.

An archive is a folder with ``bundles/*.warc.zst`` and an ``index`` table that maps each record id
to its bundle, frame and offset within the frame. Fetching a record reads only the bundle's seek
table and one frame. A bundle is renamed to a hash of its index rows only when it is complete, and
is visible only once the index references it, so failed or retried tasks cannot corrupt the archive.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.llm.copies import number_duplicates
from cardloom.llm.seekable import FrameReader, FrameWriter
from cardloom.llm.text_arrays import text_as_bytes, slice_text_batches
from cardloom.operators.joins import join_lookup
from cardloom.sources import storage
from cardloom.sources.file_store import open_store
from cardloom.sources.tables import read_table, write_table
from cardloom.workspace import checkpoint, ensure_min_partitions, stage

INDEX_SCHEMA = "record_id STRING, page_id BIGINT, bundle STRING, frame INT, offset BIGINT, length BIGINT"
RECORD_SCHEMA = (
    "record_id STRING, page_id BIGINT, url STRING, record_type STRING, refers_to_id STRING, "
    "payload_digest STRING, payload BINARY"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"
FRAME_BYTES = 256 << 10
FRAMES_PER_BUNDLE = 1024
FRAMES_PER_READ = 16
TASK_BYTES = 128 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    frames_per_bundle: int = FRAMES_PER_BUNDLE,
) -> DataFrame:
    """Write a WARC record per (``page_id``, ``url``, ``html``) row and return the stored index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. Records are timestamped with the
    write time. Pages are written without a shuffle unless the revisits are too large to broadcast,
    in which case they are shuffled by record id.

    Null HTML becomes an empty payload, and a payload larger than a frame gets an oversized frame.
    Whitespace, control characters and non-ASCII in a URL are percent-encoded; a null or empty URL
    is read back as null. Null page ids sort last when choosing the response. Each duplicate row
    gets its own record, and so is a revisit of the first. Other columns are ignored, and empty
    input produces an empty index.
    """
    spark = pages.sparkSession
    captures = pages.select(col("page_id").cast("bigint"), "url", text_as_bytes("html"))
    # Deduplicate on SHA-256 because SHA-1, the conventional WARC digest, has known collisions.
    captures = captures.withColumn("content", sha2("html", 256))
    captures, metadata = _assign_record_ids(captures.withColumn("copy", lit(0)))
    if not metadata.groupBy("record_id").count().where("count > 1").isEmpty():
        captures, metadata = _assign_record_ids(
            number_duplicates(captures, col("record_id"))
        )
    revisits = stage(
        _find_revisits(metadata.where(col("payload_bytes") >= min_revisit_bytes))
    )
    records = ensure_min_partitions(captures.drop("content")).join(
        revisits.for_join(), "record_id", "left"
    )

    bundles_path = storage.claim_output_path(spark, folder, "bundles")
    storage.make_folder(spark, bundles_path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pack = partial(_pack_frames, date, frame_bytes)
    write = partial(
        _write_bundles,
        storage.qualify_path(spark, bundles_path),
        frames_per_bundle,
        _ddl_to_arrow_schema(INDEX_SCHEMA),
    )
    return write_table(
        records.mapInArrow(lambda batches: write(pack(batches)), INDEX_SCHEMA),
        folder,
        "index",
    )


def read_records(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` rows, limited to the ``index`` rows if given.

    Every field is read from the bundles. A revisit has a null ``payload`` and references its
    response in ``refers_to_id``. A frame or payload checksum mismatch raises an error.
    """
    index = read_table(spark, folder, "index") if index is None else index
    read = partial(
        _read_frame_range,
        storage.qualify_path(spark, f"{folder}/bundles"),
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    locations = index.select("bundle", "frame", "offset", "length")
    frame_ranges = locations.withColumn("run", floor(col("frame") / FRAMES_PER_READ))
    # The index is much smaller than the data it references, so size partitions by record bytes.
    n_bytes = locations.select(F.sum("length")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, n_bytes // TASK_BYTES)
    groups = frame_ranges.repartition(n_partitions, "bundle", "run").groupBy(
        "bundle", "run"
    )
    return groups.applyInArrow(lambda table: read(table), RECORD_SCHEMA)


def build_archive_inventory(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, and the page each revisit refers to."""
    payload_size = F.length("payload").cast("bigint")
    metadata = checkpoint(
        records.withColumn("own_bytes", payload_size).drop("payload", "url")
    )
    responses = metadata.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "own_bytes"
    )
    revisits = metadata.where("record_type = 'revisit'").drop("own_bytes")
    resolved_revisits = revisits.join(targets, "refers_to_id", "left")
    return responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "own_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def _assign_record_ids(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the captures with a ``record_id``, and a checkpoint of them without payloads."""
    with_ids = captures.withColumn("record_id", _record_id()).drop("copy")
    return with_ids, checkpoint(
        with_ids.withColumn("payload_bytes", F.length("html")).drop("html")
    )


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that retries give the same id."""
    digest = sha2(to_json(struct("page_id", "url", "content", "copy")), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each ``record_id`` with a duplicate payload to the first such capture's id and URL."""
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id", "url")
    payload_groups = captures.groupBy("content").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    return (
        join_lookup(captures, payload_groups.where("n > 1"), ["content"], "inner")
        .where("record_id != first.record_id")
        .selectExpr(
            "record_id", "first.record_id AS refers_to_id", "first.url AS refers_to_url"
        )
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _format_record(capture: dict, date: str) -> bytes:
    payload = capture["html"]
    is_revisit = capture["refers_to_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{capture['refers_to_id']}>",
            "WARC-Refers-To-Target-URI": _escape_header_url(capture["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if _payload_digest(payload) != digest:
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its digest."
            )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _escape_header_url(url: str | None) -> str:
    return quote(url or PLACEHOLDER_URL, safe=string.punctuation)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _pack_frames(
    date: str, frame_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Pack whole records into frames, each a list of (record id, page id, record) tuples."""
    frame, size = [], 0
    for batch in slice_text_batches(batches, "html"):
        for capture in batch.to_pylist():
            record = _format_record(capture, date)
            if frame and size + len(record) > frame_bytes:
                yield frame
                frame, size = [], 0
            frame.append((capture["record_id"], capture["page_id"], record))
            size += len(record)
    if frame:
        yield frame


def _write_bundles(
    root: str, frames_per_bundle: int, schema: pa.Schema, frames: Iterator[list[tuple]]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_store(root)
    for first_frame in frames:
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
        name_hash = hashlib.sha256()
        index_rows = []
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            writer = FrameWriter(stream)
            for frame in chain([first_frame], islice(frames, frames_per_bundle - 1)):
                frame_no, offset = (
                    writer.append(b"".join(record for _, _, record in frame)),
                    0,
                )
                for record_id, page_id, record in frame:
                    index_rows.append(
                        (record_id, page_id, frame_no, offset, len(record))
                    )
                    name_hash.update(repr(index_rows[-1]).encode())
                    offset += len(record)
            writer.finish()
        bundle_name = f"{name_hash.hexdigest()[:32]}.warc.zst"
        file_system.move(temp_path, f"{base_path}/{bundle_name}")
        record_ids, page_ids, *location_columns = zip(*index_rows)
        yield pa.record_batch(
            [record_ids, page_ids, [bundle_name] * len(index_rows), *location_columns],
            schema=schema,
        )


def _read_frame_range(root: str, schema: pa.Schema, places: pa.Table) -> pa.Table:
    file_system, base_path = open_store(root)
    places = places.sort_by("frame").to_pylist()
    records = []
    with file_system.open_input_file(f"{base_path}/{places[0]['bundle']}") as stream:
        reader = FrameReader(stream)
        for frame_no, index_rows in groupby(places, itemgetter("frame")):
            content = reader.frame(frame_no)
            for start, length in map(itemgetter("offset", "length"), index_rows):
                records.append(_parse_record(content[start : start + length]))
    return pa.Table.from_pylist(records, schema)
