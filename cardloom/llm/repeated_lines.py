"""Deduplicate lines across documents using two Bloom filters.

Each task adds its lines to a seen-once filter, or to a seen-twice filter if already present. The
filters scale with the corpus and are never materialized in one place: tasks emit only the 64-bit
words they modified, and each segment is merged separately. Lines that match the merged seen-twice
filter are candidates. Only candidates are shuffled by text for an exact count, so false positives
cost a little time but do not affect the result. Documents read from Parquet are never shuffled: the
positions of candidate lines, and later of dropped lines, are attached to the scan as annotations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.columns import let, unpack_row, pack_row
from cardloom.llm.row_notes import get_row_address, attach_annotations
from cardloom.llm.text_arrays import (
    build_binary_array,
    text_as_bytes,
    slice_text_batches,
)
from cardloom.workspace import checkpoint, stage

WHITESPACE = " \t\n\x0b\x0c\r"
# Documents are keyed by id and text hash, so duplicate and null ids need no special handling.
DOC_KEY_TYPE = "STRUCT<nameless: BOOLEAN, id: BIGINT, version: BIGINT>"
# Each line sets one bit per 16-bit lane of a single 64-bit word, selected by its hash's low bits.
LANES = 4
LANE_BITS = 16
BIT_SELECTOR_BITS = 4 * LANES
LINES_PER_WORD = 3
SEGMENT_WORDS = 1 << 15


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove lines from ``text`` whose normalized key occurs in at least ``min_docs`` documents.

    Texts are split on line feeds. The key is the line with ASCII whitespace trimmed and A-Z
    lowercased; blank lines are always kept. With ``keep_first``, the first occurrence in the
    document with the smallest id is kept. Adds or replaces ``n_lines`` (the count before removal)
    and ``n_dropped``; all other columns pass through.

    Null or empty text counts as one empty line and is unchanged. Texts are never truncated. Rows
    with the same id and text count as one document and get the same result. Rows with a null id are
    included and sort last when choosing the first occurrence. Empty input returns an empty
    DataFrame.
    """
    doc_key = struct(isnull("doc_id"), zeroifnull("doc_id"), xxhash64("text")).cast(
        DOC_KEY_TYPE
    )
    address = get_row_address(docs)
    address = (doc_key if address is None else address).alias("address")
    candidate_positions = _find_candidate_positions(
        docs.select(address, "text"), min_docs
    )
    candidates = (
        attach_annotations(
            docs.select(address, "doc_id", "text"), candidate_positions, "places"
        )
        .filter(isnotnull("places"))
        .select(
            "address",
            doc_key.alias("doc"),
            "places",
            _lines_at(col("places")).alias("lines"),
        )
        .select("address", "doc", inline_outer(arrays_zip("places", "lines")))
        .select(
            "address",
            "doc",
            col("places").alias("place"),
            _normalize_line("lines").alias("key"),
        )
    )
    duplicate_positions = _confirm_duplicate_positions(
        checkpoint(candidates), min_docs, keep_first
    )

    annotated = attach_annotations(
        docs.select(address, pack_row()), duplicate_positions, "places"
    )
    annotated = annotated.withColumn("text", col("row.text"))
    n_lines = size(split(coalesce("text", lit("")), "\n"))
    remaining_lines = _lines_at(array_except(sequence(lit(0), n_lines - 1), "places"))
    text = when(col("places").isNull(), col("text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    n_dropped = zeroifnull(array_size("places")).cast("bigint")
    return unpack_row(
        annotated,
        {"text": text, "n_lines": n_lines.cast("bigint"), "n_dropped": n_dropped},
    )


def build_duplicate_bloom_filter(hashed_docs: DataFrame, n_words: int) -> DataFrame:
    """Build the seen-twice filter from line ``hashes``, as non-zero (``word``, ``bits``) rows."""
    partial_filters = hashed_docs.select(
        array_distinct(array_compact("hashes")).alias("hashes")
    )
    partial_filters = partial_filters.mapInArrow(
        partial(_build_partial_filters, n_words),
        "segment BIGINT, words BINARY, once BINARY, twice BINARY",
    )
    return partial_filters.groupBy("segment").applyInArrow(
        _merge_filter_segment, "word BIGINT, bits BIGINT"
    )


def _find_candidate_positions(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return the positions (``places``) of possible duplicate lines for each document with any."""
    observation = Observation()
    schema = f"address {texts.schema['address'].dataType.simpleString()}, hashes ARRAY<BIGINT>"
    hashed_docs = texts.select("address", text_as_bytes()).mapInArrow(
        _hash_line_batches, schema
    )
    hashed_docs = checkpoint(
        hashed_docs.observe(observation, F.sum(size("hashes")).alias("lines"))
    )
    n_words = (observation.get["lines"] or 0) // LINES_PER_WORD + 1

    lines = hashed_docs.select(
        "address", posexplode("hashes").alias("place", "hash")
    ).dropna()
    if min_docs > 1:
        mask = lit(0).cast("bigint")
        for lane in range(LANES):
            bit = f"shiftleft(1L, {lane * LANE_BITS} + int(shiftright(hash, {4 * lane}) & 15))"
            mask = mask.bitwiseOR(expr(bit))
        lines = lines.withColumn(
            "word", shiftrightunsigned("hash", BIT_SELECTOR_BITS) % n_words
        )
        lines = lines.join(
            stage(build_duplicate_bloom_filter(hashed_docs, n_words)).for_join(), "word"
        )
        lines = lines.filter(col("bits").bitwiseAND(mask) == mask)
    return lines.groupBy("address").agg(collect_set("place").alias("places"))


def _confirm_duplicate_positions(
    candidates: DataFrame, min_docs: int, keep_first: bool
) -> DataFrame:
    """Return the positions (``places``) of the lines to drop from each affected document."""
    occurrence = struct("doc", "place")
    key_stats = candidates.groupBy("key").agg(
        count_distinct("doc").alias("n_docs"), F.min(occurrence).alias("first")
    )
    repeated_keys = key_stats.filter(col("n_docs") >= min_docs).selectExpr(
        "key AS repeated", "first"
    )
    # A null-safe join reshuffles both sides, which lets AQE split partitions skewed by a hot key.
    lines = candidates.join(repeated_keys, col("key").eqNullSafe(col("repeated")))
    if keep_first:
        lines = lines.filter(occurrence != col("first"))
    return lines.groupBy("address").agg(collect_set("place").alias("places"))


def _normalize_line(col_name: str) -> Column:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return translate(btrim(col_name, lit(WHITESPACE)), uppercase, uppercase.lower())


def _lines_at(positions: Column) -> Column:
    return let(
        split("text", "\n"), lambda lines: transform(positions, lambda i: lines[i])
    )


def _hash_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        hashes = [
            [
                xxhash.xxh3_64_intdigest(key) - 2**63 if key else None
                for key in map(bytes.strip, text.lower().split(b"\n"))
            ]
            for text in batch["text"].to_pylist()
        ]
        hashes = pa.array(hashes, pa.list_(pa.int64()))
        yield pa.record_batch({"address": batch["address"], "hashes": hashes})


def _build_partial_filters(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each batch, emitting only the modified words of each segment."""
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        hashes, n_docs = np.unique(hashes, return_counts=True)
        masks = np.zeros_like(hashes)
        for lane in range(LANES):
            bit_indices = hashes >> np.uint64(4 * lane) & np.uint64(15)
            masks |= np.uint64(1 << lane * LANE_BITS) << bit_indices
        word_indices = (hashes >> np.uint64(BIT_SELECTOR_BITS)).view(np.int64) % n_words
        unique_words, inverse = np.unique(word_indices, return_inverse=True)
        seen_once, seen_twice = np.zeros((2, len(unique_words)), np.uint64)
        np.bitwise_or.at(seen_once, inverse, masks)
        np.bitwise_or.at(seen_twice, inverse[n_docs > 1], masks[n_docs > 1])
        segments, segment_starts = np.unique(
            unique_words // SEGMENT_WORDS, return_index=True
        )
        offsets = np.append(segment_starts, len(unique_words))
        yield pa.record_batch(
            {
                "segment": segments,
                "words": build_binary_array(
                    (unique_words % SEGMENT_WORDS).astype(np.uint16), offsets
                ),
                "once": build_binary_array(seen_once, offsets),
                "twice": build_binary_array(seen_twice, offsets),
            }
        )


def _merge_filter_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the partial filters of one segment.

    A line present in two partial filters sets a common bit in every lane, so such bits are marked
    as seen twice.
    """
    seen_once, seen_twice = np.zeros((2, SEGMENT_WORDS), np.uint64)
    for batch in batches:
        for partial_filter in batch.to_pylist():
            word_indices = np.frombuffer(partial_filter["words"], np.uint16)
            partial_once = np.frombuffer(partial_filter["once"], np.uint64)
            common_bits = seen_once[word_indices] & partial_once
            in_every_lane = common_bits.view(np.uint16).reshape(-1, LANES).all(axis=1)
            seen_twice[word_indices] |= (
                np.frombuffer(partial_filter["twice"], np.uint64)
                | common_bits * in_every_lane
            )
            seen_once[word_indices] |= partial_once
    nonzero_words = np.flatnonzero(seen_twice)
    segment_offset = key[0].as_py() * SEGMENT_WORDS
    yield pa.record_batch(
        {
            "word": segment_offset + nonzero_words,
            "bits": seen_twice[nonzero_words].view(np.int64),
        }
    )
