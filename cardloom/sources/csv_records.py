"""Split CSV files into numbered records in parallel, with support for multiline cells.

Files are split on line feeds as plain text. A line starts either inside or outside a quoted cell,
and a regex determines its end state in both cases. Each input split can therefore report, for both
start states, its end state and how many records begin in it (see ``text_splits``). Records are
assembled in the task that reads them; only headers and records that span splits or batches are
shuffled.

A quote is special only at the start of a cell, so a stray one, as in ``5" disk``, is a literal.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from cardloom.errors import MalformedInputError
from cardloom.sources.text_splits import Split, by_file, by_split, read_fragments
from cardloom.workspace import checkpoint

HEADER_RECORD_NO = 0
# These patterns are matched against a single line whose separators are replaced with line feeds.
OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*'
UNCLOSED_CELL_PATTERN = (
    rf'\A(?:(?:{OPEN_QUOTE_PATTERN}")?(?:[^"\n][^\n]*)?\n)*{OPEN_QUOTE_PATTERN}\z'
)
SPLIT_SUMMARY_SCHEMA = (
    "file STRING, split BIGINT, ends_in_cell ARRAY<BOOLEAN>, n_records ARRAY<BIGINT>"
)
FRAGMENT_SCHEMA = (
    "file_no BIGINT, record_no BIGINT, batch_no BIGINT, is_whole BOOLEAN, text BINARY"
)
BATCH_BITS = 24
# Large enough to buffer all records of one split at Spark's default size of 128 MB.
MAX_BUFFER_BYTES = 192 << 20

# Parser state at the start of a split: (inside a quoted cell, file number, preceding records in
# this file, records in preceding files, first batch number).
SplitStartState = tuple[bool, int, int, int, int]


def read_records(
    spark: SparkSession, path: str, separator: str
) -> tuple[DataFrame, DataFrame]:
    """Return each file's header ``text``, and the ``record_no`` and ``text`` of all data records.

    Records are numbered from 1 across the files in name order, regardless of partitioning. Blank
    lines between records are skipped. An unclosed quote fails eagerly.
    """
    lines_df = read_fragments(spark, path, "\n")
    summaries = lines_df.mapInArrow(
        partial(_summarize_splits, separator), SPLIT_SUMMARY_SCHEMA
    ).collect()
    build_fragments = partial(
        _buffer_fragment_batches,
        separator,
        spark.sparkContext.broadcast(_resolve_split_starts(summaries)),
    )
    fragments_df = checkpoint(
        lines_df.mapInArrow(build_fragments, FRAGMENT_SCHEMA).withColumn(
            "text", expr("string(text)")
        )
    )

    ordered_texts = sort_array(collect_list(struct("batch_no", "text")))["text"]
    grouped_partials = fragments_df.filter("NOT is_whole").groupBy(
        "file_no", "record_no"
    )
    reassembled_df = checkpoint(
        grouped_partials.agg(array_join(ordered_texts, "\n").alias("text")).drop(
            "file_no"
        )
    )
    is_header = col("record_no") == HEADER_RECORD_NO
    complete_df = fragments_df.filter("is_whole")
    return reassembled_df.filter(is_header), complete_df.select(
        reassembled_df.columns
    ).union(reassembled_df.filter(~is_header))


def parse_cells(record: Column, separator: str) -> Column:
    """Parse a record into an array of unquoted cells, dropping any trailing carriage return.

    ``from_csv`` cannot be used because it treats the character U+FFFF as the end of the record.
    """

    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(
            cell
        )

    trimmed = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    unquoted_pattern = rf"[^\Q{separator}\E]*+" if len(separator) == 1 else "(?s:.*?)"
    cell_pattern = lit(rf'((?:"(?:[^"]++|"")*+")?{unquoted_pattern})\Q{separator}\E')
    return transform(
        regexp_extract_all(concat(trimmed, lit(separator)), cell_pattern), unquote
    )


def _resolve_split_starts(summaries: list[Row]) -> dict[Split, SplitStartState]:
    starts, record_offset = {}, 0
    for file_no, (file, splits) in enumerate(by_file(summaries)):
        in_quotes, n_file_records = False, 0
        for summary in splits:
            first_batch_no = len(starts) << BATCH_BITS
            starts[file, summary.split] = (
                in_quotes,
                file_no,
                n_file_records,
                record_offset,
                first_batch_no,
            )
            in_quotes, n_file_records = (
                summary.ends_in_cell[in_quotes],
                n_file_records + summary.n_records[in_quotes],
            )
        if in_quotes:
            raise MalformedInputError(
                f"{file} has an unclosed quote in record {n_file_records - 1}."
            )
        record_offset += max(n_file_records - 1, 0)
    return starts


def _compute_quote_states(lines: pa.Array, separator: str) -> np.ndarray:
    """Return whether a quote is open before each line and after the last, one row per start state."""
    normalized_lines = pc.replace_substring(lines, separator, "\n")
    end_state_if_closed, end_state_if_open = (
        np.asarray(pc.match_substring_regex(text, UNCLOSED_CELL_PATTERN))
        for text in (
            normalized_lines,
            pc.binary_replace_slice(normalized_lines, 0, 0, '"'),
        )
    )
    # Each line either resets the state to a fixed value, preserves it, or toggles it.
    is_reset = np.append(True, end_state_if_closed == end_state_if_open)
    last_reset_indices = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    toggles = np.array(
        [np.append(start_state, end_state_if_closed) for start_state in (False, True)]
    )
    prefix_xor = np.logical_xor.accumulate(toggles, axis=1)
    return prefix_xor ^ (prefix_xor ^ toggles)[:, last_reset_indices]


def _is_non_empty(lines: pa.Array) -> np.ndarray:
    return np.asarray(pc.and_(pc.not_equal(lines, b""), pc.not_equal(lines, b"\r")))


def _summarize_splits(
    separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (file, split), chunks in by_split(batches):
        in_quotes = np.array([False, True])
        n_records = np.zeros(2, np.int64)
        for lines in chunks:
            states = _compute_quote_states(lines, separator)[in_quotes.astype(int)]
            n_records += (~states[:, :-1] & _is_non_empty(lines)).sum(axis=1)
            in_quotes = states[:, -1]
        summary = {
            "ends_in_cell": [in_quotes.tolist()],
            "n_records": [n_records.tolist()],
        }
        yield pa.record_batch({"file": [file], "split": [split], **summary})


def _buffer_fragment_batches(
    separator: str, starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer the task's output until its input is exhausted or ``MAX_BUFFER_BYTES`` is reached.

    Heavy traffic in both directions at once can deadlock the socket between Spark and Python.
    """
    buffer, n_bytes = [], 0
    for fragment_batch in _split_into_fragments(separator, starts, batches):
        buffer.append(fragment_batch)
        n_bytes += fragment_batch.nbytes
        if n_bytes >= MAX_BUFFER_BYTES:
            yield from buffer
            buffer, n_bytes = [], 0
    yield from buffer


def _split_into_fragments(
    separator: str, starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's records. The first and last may be partial; headers are marked partial."""
    for split, chunks in by_split(batches):
        in_quotes, file_no, n_file_records, record_offset, first_batch_no = (
            starts.value[split]
        )
        for batch_no, lines in enumerate(chunks, first_batch_no):
            states = _compute_quote_states(lines, separator)[int(in_quotes)]
            line_indices = np.flatnonzero(states[:-1] | _is_non_empty(lines))
            record_starts = np.flatnonzero(~states[line_indices])
            bounds = np.unique(
                np.concatenate([[0], record_starts, [len(line_indices)]])
            )
            record_indices = n_file_records - in_quotes + np.arange(len(bounds) - 1)
            is_partial = (
                states[line_indices[bounds[:-1]]]
                | states[line_indices[bounds[1:] - 1] + 1]
            )
            lines_by_record = pa.ListArray.from_arrays(bounds, lines.take(line_indices))
            yield pa.record_batch(
                {
                    "file_no": np.full(len(record_indices), file_no),
                    "record_no": np.where(
                        record_indices > 0,
                        record_offset + record_indices,
                        HEADER_RECORD_NO,
                    ),
                    "batch_no": np.full(len(record_indices), batch_no),
                    "is_whole": ~is_partial & (record_indices > 0),
                    "text": pc.binary_join(lines_by_record, b"\n"),
                }
            )
            in_quotes = bool(states[-1])
            n_file_records = n_file_records + len(record_starts)
