"""Detect and collapse periodic repetition in text.

A *run* is a maximal span of words that repeats with some minimal period and meets the thresholds of
a ``RepetitionRule``. Words are split on ASCII whitespace and compared exactly.

1. Each document is exploded into overlapping tiles for each octave of periods (``run_tiles``).
2. Tiles are repartitioned and searched independently, so a long text is spread across tasks.
3. The resulting fragments are shuffled by document and period, then merged into runs.

Tiles that cannot contain a run are pruned before the shuffle. Most documents have no candidate
tiles and are neither checkpointed nor shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from cardloom.llm.run_tiles import (
    RepetitionRule,
    find_candidate_tiles,
    find_tile_repeats,
)
from cardloom.llm.text_arrays import (
    build_binary_array,
    lengths_to_offsets,
    slice_text_batches,
)
from cardloom.llm.tokenizing import prepare_utf8_texts
from cardloom.workspace import checkpoint

RUNS_TYPE = "ARRAY<STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>>"
# A document with candidate tiles has one row for its text and one row per tile.
TILE_SCHEMA = "doc_no BIGINT, doc_id BIGINT, text STRING, shortest BIGINT, first BIGINT, words BINARY"
TILE_WORDS_PER_BATCH = 1 << 20


def collapse_runs(
    docs: DataFrame, rule: RepetitionRule = RepetitionRule()
) -> DataFrame:
    """Return ``doc_id``, ``runs`` sorted by start and period, and ``text`` with repeats removed.

    A run's ``start`` is a zero-based word index. A word is dropped if it falls after the first
    period of any run, and the remaining words are joined by single spaces. Runs may overlap or nest.

    Null or empty text has no runs and becomes an empty string. There is no limit on text or period
    length. Each input row produces one output row, including duplicates and rows with a null id.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = prepare_utf8_texts(docs)
    exploded = checkpoint(
        texts.mapInArrow(partial(_explode_tile_batches, rule), TILE_SCHEMA)
    )
    tiles = exploded.filter(isnotnull("words")).drop("doc_id", "text")
    fragments = tiles.repartition("doc_no", "shortest", "first").mapInArrow(
        partial(_fragment_batches, rule),
        "doc_no BIGINT, period BIGINT, first BIGINT, end BIGINT",
    )
    sorted_runs = sort_array(collect_list(struct("start", "period", "length"))).alias(
        "runs"
    )
    runs = merge_run_fragments(fragments, rule).groupBy("doc_no").agg(sorted_runs)

    empty_runs = array().cast(RUNS_TYPE)
    tiled_docs = exploded.filter(isnull("words")).join(runs, "doc_no", "left")
    tiled_docs = tiled_docs.select(
        "doc_id", coalesce("runs", empty_runs).alias("runs"), "text"
    )
    collapsed = tiled_docs.mapInArrow(
        _collapse_run_batches, f"doc_id BIGINT, runs {RUNS_TYPE}, text STRING"
    )
    untiled_docs = texts.mapInArrow(
        partial(_untiled_batches, rule), "doc_id BIGINT, text STRING"
    )
    return untiled_docs.select("doc_id", empty_runs.alias("runs"), "text").union(
        collapsed
    )


def merge_run_fragments(fragments: DataFrame, rule: RepetitionRule) -> DataFrame:
    """Merge overlapping or adjacent match intervals and keep those long enough to be runs."""
    window = Window.partitionBy("doc_no", "period").orderBy("first", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    interval_start = when(
        prev_max_end.isNull() | (col("first") > prev_max_end), col("first")
    )
    length = F.max("end") + col("period") - col("start")
    min_length = greatest(lit(rule.min_words), rule.min_repeats * col("period"))
    return (
        fragments.withColumn("opening", interval_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy("doc_no", "period", "start")
        .agg(length.alias("length"))
        .filter(col("length") >= min_length)
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, or null if there are no runs.

    Repeat counts are compared exactly, and ties go to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


class _Tiled(NamedTuple):
    """A text batch's words, dictionary-encoded word ids, offsets, and candidate tiles per octave."""

    words: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    octaves: list[tuple[int, np.ndarray, np.ndarray]]
    has_tiles: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: RepetitionRule) -> "_Tiled":
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        octaves = list(find_candidate_tiles(word_ids, offsets, rule))
        has_tiles = np.zeros(len(texts), bool)
        for _, doc_indices, _ in octaves:
            has_tiles[doc_indices] = True
        return cls(words, word_ids, offsets, octaves, has_tiles)

    def spaced(self, mask: np.ndarray) -> pa.Array:
        return pc.binary_join(self.words.filter(mask), " ")


def _explode_tile_batches(
    rule: RepetitionRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "shortest": "int64",
        "first": "int64",
    }

    def build_batch(
        doc_no: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> pa.RecordBatch:
        null_columns = {
            name: pa.nulls(len(doc_no), dtype) for name, dtype in column_types.items()
        }
        null_words = {"words": pa.nulls(len(doc_no), pa.binary())}
        return pa.record_batch({"doc_no": doc_no} | null_columns | null_words | columns)

    base_doc_no = TaskContext.get().partitionId() << 40
    for batch in slice_text_batches(batches):
        tiled = _Tiled.of(batch["text"], rule)
        doc_ids = batch["doc_id"].filter(tiled.has_tiles)
        texts = tiled.spaced(tiled.has_tiles)
        yield build_batch(
            base_doc_no + np.flatnonzero(tiled.has_tiles), doc_id=doc_ids, text=texts
        )
        for min_period, all_doc_indices, all_tile_starts in tiled.octaves:
            tile_size = rule.tile_words(min_period)
            batch_size = TILE_WORDS_PER_BATCH // tile_size + 1
            for i in range(0, len(all_doc_indices), batch_size):
                doc_indices = all_doc_indices[i : i + batch_size]
                tile_starts = all_tile_starts[i : i + batch_size]
                positions = (tiled.offsets[doc_indices] + tile_starts)[
                    :, None
                ] + np.arange(tile_size)
                in_bounds = positions < tiled.offsets[doc_indices + 1, None]
                words = build_binary_array(
                    tiled.numbers[positions[in_bounds]],
                    lengths_to_offsets(in_bounds.sum(axis=1)),
                )
                min_periods = np.full(len(doc_indices), min_period)
                yield build_batch(
                    base_doc_no + doc_indices,
                    shortest=min_periods,
                    first=tile_starts,
                    words=words,
                )
        base_doc_no += len(batch)


def _untiled_batches(
    rule: RepetitionRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        tiled = _Tiled.of(batch["text"], rule)
        doc_ids = batch["doc_id"].filter(~tiled.has_tiles)
        yield pa.record_batch(
            {"doc_id": doc_ids, "text": tiled.spaced(~tiled.has_tiles)}
        )


def _fragment_batches(
    rule: RepetitionRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fragments = [
            (doc_no, period, tile_start + start, tile_start + end)
            for doc_no, min_period, tile_start, words in zip(
                *batch.to_pydict().values()
            )
            for period, start, end in find_tile_repeats(
                memoryview(words).cast("i").tolist(), min_period, rule.step(min_period)
            )
        ]
        columns = np.array(fragments, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(columns), ["doc_no", "period", "first", "end"])


def _collapse_run_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, runs = pc.split_pattern(batch["text"], " "), batch["runs"].flatten()
        offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        start, period, length = (field.to_numpy() for field in runs.flatten())
        start = start + offsets[:-1].repeat(batch["runs"].value_lengths().to_numpy())
        start_counts = np.bincount(start + period, minlength=offsets[-1] + 1)
        end_counts = np.bincount(start + length, minlength=offsets[-1] + 1)
        keep_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
        remaining_words = pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, offsets), words.flatten().take(keep_indices)
        )
        yield batch.set_column(2, "text", pc.binary_join(remaining_words, " "))
