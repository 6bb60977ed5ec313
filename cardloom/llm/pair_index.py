"""Cross-tokenizer alignment of a corpus, using an inverted index from token id pairs to documents.

A *link* is a pair of tokens, one from tokenizer A and one from B, that end at the same byte offset.
Documents are addressed by block and by slot within the block. A *posting* records which slots of a
block contain an id pair, and how often, as a bit-sliced index: plane k is a compressed bitmap of
the slots whose count has bit k set. As a result:

- the OR of a pair's planes is its document bitmap, whose popcount is the document count;
- the sum of the planes' popcounts, each weighted by 2**k, is the pair's link count;
- pair scores are propagated to documents by scanning the postings, without rereading the text.

Bitmaps are built per megabyte of text and OR-merged into their block within the task. A pair that
occurs in every document has one small row per block, so there are no hot keys, and only counts are
shuffled. Linked tokens share a suffix, so the vocabularies bound the number of distinct pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, isnull, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.llm.bitmaps import MEMBER_BITS, Bitmaps
from cardloom.llm.text_arrays import lengths_to_offsets, slice_text_batches
from cardloom.llm.token_groups import TokenAligner, TokenAlignment
from cardloom.llm.tokenizing import prepare_utf8_texts
from cardloom.sources import storage
from cardloom.workspace import checkpoint, stage

BLOCK_BYTES = 8 << 20
BLOCK_SLOTS = 1 << MEMBER_BITS
PLANE_BITS = 5
# A single pass emits both row types: document rows set `slot` and posting rows set `planes`.
INDEX_ENTRY_SCHEMA = (
    "block BIGINT, slot INT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, "
    "groups STRING, a_id INT, b_id INT, planes ARRAY<BINARY>"
)
PAIR_KEY_COLUMNS = ["a_id", "b_id"]


@dataclass(frozen=True)
class PairIndex:
    """Aligned ``documents`` keyed by block and slot, and ``postings`` by block and id pair."""

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        byte_level_path: str,
        piece_model_path: str,
        keep_groups: Callable[[Column], Column] = lambda groups: groups,
    ) -> "PairIndex":
        """Encode each ``text``, prefixed with a space, with both tokenizers and index the links.

        Shared token boundaries split a text into ``groups``, serialized as ``a1,a2|b1;a3|b2,b3``.
        This is three times the size of the text, so ``keep_groups`` can reduce the column before it
        is stored. Special token strings are encoded as plain text.

        A text that is null, empty or not losslessly encodable by both tokenizers has no tokens.
        Long texts are never truncated. Every row is a separate document, including duplicates and
        rows with a null id. Other columns are ignored, and empty input produces an empty index.
        """
        spark = docs.sparkSession
        schema = StructType.fromDDL(INDEX_ENTRY_SCHEMA)
        files = spark.sparkContext.broadcast(
            (
                storage.read_text(spark, byte_level_path),
                storage.read_bytes(spark, piece_model_path),
            )
        )
        index_partition = partial(_index_entry_batches, files, to_arrow_schema(schema))
        entries = prepare_utf8_texts(docs).mapInArrow(index_partition, schema)
        entries = checkpoint(entries.withColumn("groups", keep_groups(col("groups"))))
        return cls(
            entries.where(isnotnull("slot")).drop(*PAIR_KEY_COLUMNS, "planes"),
            entries.where(isnull("slot")).select("block", *PAIR_KEY_COLUMNS, "planes"),
        )

    def pair_counts(self) -> DataFrame:
        """Return ``n_docs``, ``n_links`` and ``is_best`` for each linked id pair.

        ``is_best`` flags the pair with the most links for each ``b_id``, including all ties.
        """
        schema = "a_id INT, b_id INT, n_docs BIGINT, n_links BIGINT"
        agg_exprs = [F.sum(name).alias(name) for name in ("n_docs", "n_links")]
        counts_df = (
            self.postings.mapInArrow(_count_batches, schema)
            .groupBy(PAIR_KEY_COLUMNS)
            .agg(*agg_exprs)
        )
        max_links = F.max("n_links").over(Window.partitionBy("b_id"))
        return counts_df.withColumn("is_best", col("n_links") == max_links)

    def sum_over_links(self, scores: DataFrame) -> DataFrame:
        """Return the documents with each integer column of ``scores`` summed over their links.

        ``scores`` has one row per (``a_id``, ``b_id``) pair; missing pairs and nulls count as 0.
        """
        score_columns = [
            name for name in scores.columns if name not in PAIR_KEY_COLUMNS
        ]
        score_array = array(
            *(zeroifnull(name).cast("bigint") for name in score_columns)
        )
        scored_df = self.postings.join(
            stage(scores.select(*PAIR_KEY_COLUMNS, score_array.alias("v"))).for_join(),
            PAIR_KEY_COLUMNS,
        )
        partial_sums_df = scored_df.drop(*PAIR_KEY_COLUMNS).mapInArrow(
            _score_batches, "block BIGINT, slot INT, sums ARRAY<BIGINT>"
        )
        totals_df = partial_sums_df.groupBy("block", "slot").agg(
            array(*(F.sum(col("sums")[i]) for i in range(len(score_columns)))).alias(
                "sums"
            )
        )
        return (
            self.documents.join(totals_df, ["block", "slot"], "left")
            .withColumns(
                {
                    name: zeroifnull(col("sums")[i])
                    for i, name in enumerate(score_columns)
                }
            )
            .drop("block", "slot", "sums")
        )

    def agreement(self) -> DataFrame:
        """Return the documents with tokenizer agreement metrics.

        ``n_links`` counts a document's links, ``n_best`` counts those whose pair ``is_best``, and
        ``count_sum`` sums the corpus-wide link count of each link's pair.
        """
        score_exprs = (
            "1 AS n_links",
            "int(is_best) AS n_best",
            "counts.n_links AS count_sum",
        )
        return self.sum_over_links(
            self.pair_counts()
            .alias("counts")
            .selectExpr(*PAIR_KEY_COLUMNS, *score_exprs)
        )


def _index_entry_batches(
    files: Broadcast, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    aligner = TokenAligner(*files.value)
    block_id, n_slots, n_bytes, block_bitmaps = (
        TaskContext.get().partitionId() << 32,
        0,
        0,
        [],
    )

    def build_entries(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(
            null_columns | columns | {"block": np.full(n_rows, block_id)}, schema
        )

    for text_batch in slice_text_batches(batches):
        for start in range(0, len(text_batch), BLOCK_SLOTS):
            batch = text_batch.slice(start, BLOCK_SLOTS)
            if n_bytes >= BLOCK_BYTES or n_slots + len(batch) > BLOCK_SLOTS:
                yield build_entries(
                    **_build_postings(Bitmaps.union(block_bitmaps), aligner.n_ids)
                )
                block_id, n_slots, n_bytes, block_bitmaps = block_id + 1, 0, 0, []
            alignment = aligner.align(batch["text"])
            slots = n_slots + np.arange(len(batch))
            yield build_entries(
                slot=slots,
                doc_id=batch["doc_id"],
                n_a=np.diff(alignment.a.text_offsets),
                n_b=np.diff(alignment.b.text_offsets),
                n_groups=np.diff(alignment.groups_of_text),
                groups=aligner.written_out(alignment),
            )
            block_bitmaps += _build_bit_planes(alignment, slots, aligner.n_ids)
            n_slots = n_slots + len(batch)
            n_bytes = n_bytes + batch["text"].nbytes
    if block_bitmaps:
        yield build_entries(
            **_build_postings(Bitmaps.union(block_bitmaps), aligner.n_ids)
        )


def _build_bit_planes(
    alignment: TokenAlignment, slots: np.ndarray, n_ids: int
) -> Iterator[Bitmaps]:
    """Yield a batch's bitmaps one bit plane at a time, keyed by id pair and plane."""
    pair_keys = alignment.a.linked_ids() * n_ids + alignment.b.linked_ids()
    link_keys = pair_keys << MEMBER_BITS | slots.repeat(
        np.diff(alignment.groups_of_text)
    )
    unique_keys, counts = np.unique(link_keys, return_counts=True)
    for plane in range(int(counts.max(initial=1)).bit_length()):
        plane_keys = unique_keys.compress(counts >> plane & 1)
        yield Bitmaps.of(
            plane_keys >> MEMBER_BITS << PLANE_BITS | plane,
            plane_keys & (1 << MEMBER_BITS) - 1,
        )


def _build_postings(bitmaps: Bitmaps, n_ids: int) -> dict[str, pa.Array | np.ndarray]:
    """Build one posting row per id pair, holding its bit planes from 0 to the highest used."""
    pair_keys, planes = np.divmod(bitmaps.owners(), 1 << PLANE_BITS)
    last_indices = np.flatnonzero(np.diff(pair_keys, append=-1))
    offsets = lengths_to_offsets(planes[last_indices] + 1)
    bitmap_indices = offsets[:-1].repeat(np.diff(last_indices, prepend=-1)) + planes
    serialized = bitmaps.renumbered(bitmap_indices).packed(offsets[-1])
    a_ids, b_ids = np.divmod(pair_keys[last_indices], n_ids)
    return {
        "a_id": a_ids,
        "b_id": b_ids,
        "planes": pa.ListArray.from_arrays(offsets, serialized),
    }


def _decode_bit_planes(planes: pa.Array) -> tuple[Bitmaps, np.ndarray, np.ndarray]:
    """Return a column's bitmaps, with the row index and weight (links per set bit) of each."""
    plane_counts = planes.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(planes)), plane_counts)
    weights = 1 << (
        np.arange(len(row_indices)) - lengths_to_offsets(plane_counts)[row_indices]
    )
    return Bitmaps.unpacked(planes.flatten()), row_indices, weights


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps, row_indices, weights = _decode_bit_planes(batch["planes"])
        n_docs = bitmaps.renumbered(row_indices[bitmaps.owners()]).popcounts(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        np.add.at(n_links, row_indices, bitmaps.popcounts(len(row_indices)) * weights)
        columns = [*batch.select(PAIR_KEY_COLUMNS).columns, n_docs, n_links]
        yield pa.record_batch(columns, [*PAIR_KEY_COLUMNS, "n_docs", "n_links"])


def _score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial score sums per slot for each contiguous run of postings from the same block."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        ):
            bitmaps, row_indices, weights = _decode_bit_planes(
                batch["planes"][start:end]
            )
            scores = batch["v"][start:end].flatten().to_numpy().reshape(end - start, -1)
            bitmap_indices, slots = bitmaps.members()
            sums = np.zeros((scores.shape[1], slots.max() + 1), np.int64)
            for total, score in zip(sums, scores.T):
                np.add.at(total, slots, (score[row_indices] * weights)[bitmap_indices])
            nonzero_slots = np.flatnonzero(sums.any(axis=0))
            offsets = np.arange(len(nonzero_slots) + 1) * len(sums)
            yield pa.record_batch(
                {
                    "block": np.full(len(nonzero_slots), block_ids[start]),
                    "slot": nonzero_slots.astype(np.int32),
                    "sums": pa.ListArray.from_arrays(
                        offsets, sums[:, nonzero_slots].T.ravel()
                    ),
                }
            )
