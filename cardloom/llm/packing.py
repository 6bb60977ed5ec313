"""Pack documents into training sequences of several context sizes.

Documents are hash-partitioned into shards of a fixed expected size, which mixes the sources and
makes the result independent of the cluster configuration. Each shard is packed independently:

1. Split full windows off long documents and assign each remainder to the shortest tier it fits.
2. Starting with the longest tier, pack each tier's spans using best-fit decreasing.
3. Fill gaps from the shorter tiers, first with whole spans and then by splitting spans.
4. Group each tier's windows into steps of equal token count and roughly equal attention cost.
"""

import heapq
from bisect import bisect_left, bisect_right, insort
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.copies import number_duplicates
from cardloom.llm.text_arrays import text_as_bytes
from cardloom.llm.tokenizing import tokenize

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, context_size BIGINT, step_id BIGINT, ids BINARY"
)
SHARD_BYTES = 4 << 20
ROW_BYTES = 128
IDS_PER_SHARD = 1 << 32


@dataclass(frozen=True)
class ContextTiers:
    """Packing configuration: context sizes, tokens per training step and padding tolerance.

    Windows of the longest size may leave up to ``slack`` tokens unfilled to avoid splitting a span.
    Shorter windows are filled completely, so they need no padding.
    """

    sizes: tuple[int, ...] = (128, 512, 2048)
    step_tokens: int = 16_384
    slack: int = 4

    def __post_init__(self) -> None:
        if (
            not self.sizes
            or self.sizes[0] < 1
            or list(self.sizes) != sorted(set(self.sizes))
        ):
            raise ValueError("Context sizes must be positive and ascending.")
        if self.step_tokens < self.sizes[-1]:
            raise ValueError(
                "A step must hold at least one window of the longest size."
            )


class Span(NamedTuple):
    """A range of ``length`` tokens in a document, beginning at ``start``."""

    length: int
    doc: int
    start: int


@dataclass
class ContextWindow:
    """A sequence being packed, with remaining capacity for ``gap`` tokens."""

    gap: int
    spans: list[Span]

    def add(self, span: Span) -> None:
        self.spans.append(span)
        self.gap -= span.length

    def attention_cost(self) -> int:
        return sum(span.length**2 for span in self.spans)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: ContextTiers = ContextTiers(),
    shard_bytes: int = SHARD_BYTES,
    match_special: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and return the packed ``PIECE_SCHEMA`` rows.

    Every token belongs to exactly one piece; ``ids`` stores them as little-endian 32-bit integers.
    Apart from the allowed slack, at most one sequence per shard is not full. Sequence and step ids
    are unique but not consecutive. Special token strings in a text are encoded as plain text unless
    ``match_special`` is set.

    A null or empty text produces only ``end_id``. Long texts are never truncated and span as many
    sequences as needed. Every row is packed, including rows with a null id; duplicate rows are
    distributed across shards. Ties in length are ordered by id. Other columns are ignored, and
    empty input returns no pieces.
    """
    row_bytes = zeroifnull(octet_length("text")).cast("bigint") + ROW_BYTES
    n_shards = (docs.select(F.sum(row_bytes)).first()[0] or 0) // shard_bytes + 1
    duplicate_key = struct(col("doc_id").cast("bigint"), sha2(text_as_bytes(), 256))
    numbered_df = number_duplicates(docs.select("doc_id", "text"), duplicate_key)
    tokenized_df, id_dtype = tokenize(
        numbered_df, tokenizer_path, match_special, keep=["copy"]
    )
    shard_id = pmod(xxhash64("doc_id", "ids", "copy"), lit(n_shards)).alias("shard")
    shards = tokenized_df.select("doc_id", "ids", shard_id).groupBy("shard")
    return shards.applyInArrow(
        lambda group: _pack_shard(group, id_dtype, end_id, tiers), PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and per-piece ``lengths``, ``doc_ids``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = pieces.groupBy("step_id", "sequence_id", "context_size").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        concatenated_ids, (4 * col("context_size")).cast("int"), lit(_packed([pad_id]))
    )
    return sequences.withColumns(
        {
            "lengths": col("parts.length"),
            "doc_ids": col("parts.doc_id"),
            "ids": padded_ids,
        }
    ).drop("parts")


def plan_windows(
    lengths: list[int], tiers: ContextTiers
) -> dict[int, list[ContextWindow]]:
    """Pack documents of the given lengths into windows, keyed by context size."""
    max_size = tiers.sizes[-1]
    pending_spans = sorted(
        Span(min(max_size, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_size)
    )
    plan = {}
    for size, lower_bound in reversed(list(zip(tiers.sizes, (0, *tiers.sizes)))):
        split_index = bisect_right(pending_spans, (lower_bound, inf))
        plan[size], pending_spans = (
            _pack_best_fit(pending_spans[split_index:], size),
            pending_spans[:split_index],
        )
        _fill_with_whole_spans(plan[size], pending_spans)
        _fill_by_splitting_spans(
            plan[size], pending_spans, tiers.slack if size == max_size else 0
        )
    return plan


def balance_steps(
    windows: list[ContextWindow], windows_per_step: int
) -> list[list[ContextWindow]]:
    """Assign windows, in descending attention cost, to the least-loaded step that has capacity.

    Any remaining windows, which are the cheapest, form a final partial step.
    """
    sorted_windows = sorted(windows, key=ContextWindow.attention_cost, reverse=True)
    steps = [[] for _ in range(len(sorted_windows) // windows_per_step)]
    open_steps = [(0, step_index) for step_index in range(len(steps))]
    for window in sorted_windows[: len(steps) * windows_per_step]:
        cost, step_index = heapq.heappop(open_steps)
        steps[step_index].append(window)
        if len(steps[step_index]) < windows_per_step:
            heapq.heappush(open_steps, (cost + window.attention_cost(), step_index))
    remainder = sorted_windows[len(steps) * windows_per_step :]
    return [*steps, remainder] if remainder else steps


def _pack_best_fit(spans: list[Span], size: int) -> list[ContextWindow]:
    windows, gaps = [], []
    for span in reversed(spans):
        best_fit_index = bisect_left(gaps, (span.length,))
        window_index = (
            gaps.pop(best_fit_index)[1] if best_fit_index < len(gaps) else len(windows)
        )
        if window_index == len(windows):
            windows.append(ContextWindow(size, []))
        windows[window_index].add(span)
        if windows[window_index].gap:
            insort(gaps, (windows[window_index].gap, window_index))
    return windows


def _fill_with_whole_spans(
    windows: list[ContextWindow], pending_spans: list[Span]
) -> None:
    for window in sorted(windows, key=lambda window: -window.gap):
        while n_fitting := bisect_right(pending_spans, (window.gap, inf)):
            window.add(pending_spans.pop(n_fitting - 1))


def _fill_by_splitting_spans(
    windows: list[ContextWindow], pending_spans: list[Span], slack: int
) -> None:
    """Fill gaps by splitting the shortest pending spans, then the spans of the emptiest window."""
    windows.sort(key=lambda window: window.gap)
    for window in windows:
        while window.gap > slack and pending_spans:
            _fill_from_first_span(pending_spans, window)
        while window.gap > slack and window is not windows[-1]:
            windows[-1].gap += _fill_from_first_span(windows[-1].spans, window)
            if not windows[-1].spans:
                windows.pop()


def _fill_from_first_span(spans: list[Span], window: ContextWindow) -> int:
    """Move as much of the first span as fits into the window and return the token count moved."""
    length, doc_index, start = spans[0]
    n_moved = min(length, window.gap)
    window.add(Span(n_moved, doc_index, start))
    spans[:1] = (
        [Span(length - n_moved, doc_index, start + n_moved)] if n_moved < length else []
    )
    return n_moved


def _pack_shard(
    shard: pa.Table, id_dtype: np.dtype, end_id: int, tiers: ContextTiers
) -> pa.Table:
    column_names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    schema = pa.schema(
        {name: pa.binary() if name == "ids" else pa.int64() for name in column_names}
    )
    sequence_id = step_id = shard["shard"][0].as_py() * IDS_PER_SHARD
    docs = list(zip(shard["doc_id"].to_pylist(), shard["ids"].to_pylist()))
    docs.sort(key=lambda doc: (doc[0] is None, doc))
    token_bytes = [
        _packed(np.frombuffer(ids, id_dtype)) + _packed([end_id]) for _, ids in docs
    ]
    rows = []
    for size, windows in plan_windows(
        [len(ids) // 4 for ids in token_bytes], tiers
    ).items():
        for step in balance_steps(windows, tiers.step_tokens // size):
            for window in step:
                offset = 0
                for length, doc_index, start in window.spans:
                    ids = token_bytes[doc_index][4 * start : 4 * (start + length)]
                    piece = (
                        docs[doc_index][0],
                        start,
                        length,
                        len(token_bytes[doc_index]) // 4,
                    )
                    rows.append((*piece, sequence_id, offset, size, step_id, ids))
                    offset += length
                sequence_id += 1
            step_id += 1
    return pa.table(list(zip(*rows)), schema=schema)


def _packed(ids: np.ndarray | list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
