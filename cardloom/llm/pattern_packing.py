"""Pack whole documents into as few sequences as possible.

Spark builds a histogram of piece lengths, and ``length_patterns`` turns it into a packing plan.
Spark then ranks the pieces of each length and maps each rank to a slot in the plan. The plan covers
the whole corpus, so any two pieces can share a sequence.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from cardloom.llm.columns import unpack_row, pack_row
from cardloom.llm.length_patterns import PackingPlan, plan_sequences
from cardloom.llm.text_arrays import (
    build_binary_array,
    lengths_to_offsets,
    slice_text_batches,
)
from cardloom.llm.tokenizing import TextEncoder, prepare_utf8_texts
from cardloom.sources import storage
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import checkpoint

SEQUENCE_CAPACITY = 4096
PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
SLOT_RANGE_SCHEMA = (
    "length BIGINT, first_rank BIGINT, n_seats BIGINT, per_sequence BIGINT, "
    "first_sequence BIGINT, first_offset BIGINT"
)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    match_special: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return ``PIECE_SCHEMA`` rows without shuffling.

    Only documents longer than ``capacity`` tokens are split, into full pieces plus a remainder;
    there is no length limit. ``ids`` holds little-endian 32-bit integers. Special-token strings in
    the text are encoded as ordinary text unless ``match_special`` is set.

    Null or empty text yields only ``end_id``. Every row is processed, including duplicates and rows
    with a null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(storage.read_text(spark, tokenizer_path))
    split_batches = partial(_piece_batches, definition, match_special, end_id, capacity)
    return prepare_utf8_texts(docs).mapInArrow(split_batches, PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens. Rows of equal length,
    including duplicates, get distinct slots, ordered by a hash of their input position. If the
    length is null or not between 1 and ``capacity``, both output columns are null. Existing columns
    with those two names are replaced and all others are preserved. Empty input returns an empty
    DataFrame.
    """
    spark = pieces.sparkSession
    length = col("length").cast("bigint")
    rows = checkpoint(
        pieces.select(
            pack_row(),
            when(length.between(1, capacity), length).alias("length"),
            xxhash64(monotonically_increasing_id()).alias("lot"),
        )
    )
    valid_rows = rows.filter(length.isNotNull())
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in valid_rows.groupBy("length").count().collect():
        histogram[size] = count

    # Safe to broadcast: like the histogram, the plan is bounded by capacity (a few patterns per length).
    slot_ranges = broadcast(
        create_literal_df(
            spark, _iter_slot_ranges(plan_sequences(histogram)), SLOT_RANGE_SCHEMA
        )
    )
    assigned_rows = (
        _ranked(valid_rows, histogram)
        .join(slot_ranges, "length")
        .withColumn("seat", col("rank") - col("first_rank"))
        .filter("0 <= seat AND seat < n_seats")
        .selectExpr(
            "row",
            "first_sequence + seat div per_sequence AS sequence_id",
            "first_offset + seat % per_sequence * length AS offset",
        )
    )
    invalid_rows = rows.filter(length.isNull()).select("row")
    position_cols = {name: col(name) for name in ("sequence_id", "offset")}
    return unpack_row(
        assigned_rows.unionByName(invalid_rows, allowMissingColumns=True), position_cols
    )


def _ranked(rows: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the rows of each length from 0, salting its n rows into about sqrt(n) buckets."""
    bucket_counts = [
        (size, math.isqrt(count))
        for size, count in enumerate(histogram.tolist())
        if count
    ]
    bucket_counts = create_literal_df(
        rows.sparkSession, bucket_counts, "length BIGINT, n_lanes BIGINT"
    )
    salted = rows.join(broadcast(bucket_counts), "length").withColumn(
        "lane", pmod("lot", "n_lanes")
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("before", n_preceding)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("lot")
    )
    rank = (col("before") + rank_in_bucket - 1).alias("rank")
    return salted.join(bucket_offsets, ["length", "lane"]).select("row", "length", rank)


def _iter_slot_ranges(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield one ``SLOT_RANGE_SCHEMA`` row per pattern and length, mapping ranks to slots."""
    next_rank, next_sequence = {}, 0
    for pattern, n_sequences in (plan.fitted + plan.residual).items():
        offset = 0
        for length, per_sequence in pattern:
            rank = next_rank.get(length, 0)
            yield length, rank, per_sequence * n_sequences, per_sequence, next_sequence, offset
            next_rank[length] = rank + per_sequence * n_sequences
            offset += per_sequence * length
        next_sequence += n_sequences


def _piece_batches(
    definition: Broadcast,
    match_special: bool,
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition.value, match_special)
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
        )
        lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": build_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )
