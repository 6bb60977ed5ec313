"""SentencePiece encoding with a streaming Viterbi search, and the corresponding decoding.

The search reads one character at a time and keeps only the partial matches that are a prefix of
some piece, so its window never exceeds the longest piece. Each match holds a backpointer to the
best path ending at its start. Everything up to the common ancestor of those paths is final and is
committed. Paths always converge between two bytes that no piece spans, so texts are split into
segments there. Each distinct segment is searched once, in vectorized batches (``lockstep``).

The result matches SentencePiece's segmentation for both model types. With a unigram model, each
step is scored by its piece's log probability. A BPE model uses its merge order instead: a step has
zero cost if that order allows its piece to follow the previous one, and is disallowed otherwise.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from cardloom.llm.lockstep import LockstepSearch, Trie
from cardloom.llm.merge_order import make_adjacency_check
from cardloom.llm.text_arrays import (
    CachingSegmentEncoder,
    build_binary_array,
    flatten_binary_array,
    slice_text_batches,
)
from cardloom.llm.tokenizing import prepare_utf8_texts
from cardloom.sources import storage

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10
# Integer scores sum exactly, so ties break the same way regardless of their position in a text.
SCORE_SCALE = 1 << 24
ROWS_PER_SLICE = 500
SEGMENTS_PER_BATCH = 16_384

# A Viterbi path node: [end position, score, last step's ids, parent path, last step's text].
Path = list


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed for Viterbi search. Input text is not normalized."""

    prefixes: dict[str, tuple[int, tuple[int]] | tuple[()]]
    merge_scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    unknown_score: int
    window: int
    adds_space: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model from a ``.model`` file."""
        return cls.parse(storage.read_bytes(spark, path))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the contents of a ``.model`` file."""
        processor = SentencePieceProcessor(model_proto=content)
        piece_texts, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                piece_texts[piece_id] = piece.replace(SPACE_MARKER, " ")
                surfaces.append(piece_texts[piece_id].encode())

        scores = {
            text: processor.get_score(piece_id)
            for piece_id, text in piece_texts.items()
        }
        # BPE scores are merge ranks, so they do not contribute to the path score.
        is_bpe = all(score.is_integer() for score in scores.values())
        scale = 0 if is_bpe else SCORE_SCALE
        prefixes = {
            text[:end]: ()
            for text in piece_texts.values()
            for end in range(1, len(text))
        }
        for piece_id, text in piece_texts.items():
            prefixes[text] = (round(scores[text] * scale), (piece_id,))
        return cls(
            prefixes,
            merge_scores=scores if is_bpe else {},
            surfaces=surfaces,
            byte_ids=[piece_id for _, piece_id in sorted(byte_ids.items())],
            unknown_id=processor.unk_id(),
            unknown_score=round((min(scores.values()) - UNKNOWN_PENALTY) * scale),
            window=max(map(len, piece_texts.values())),
            adds_space=processor.normalize("a").startswith(SPACE_MARKER),
        )

    def stream(
        self,
        characters: Iterable[str],
        can_follow: Callable[[str, str], bool] | None = None,
    ) -> Iterator[list[int]]:
        """Yield the token ids of the best segmentation in chunks, as they become final.

        Ties go to the path with the longer last piece. An out-of-vocabulary character falls back
        to its bytes, or to the unknown id if the model has no byte pieces. Pass the same
        :func:`make_adjacency_check` result as ``can_follow`` to share its cache across texts.
        """
        lookup = self.prefixes.get
        can_follow = can_follow or make_adjacency_check(self.merge_scores)
        best: Path = [0, 0, (), None, ""]
        matches: list[tuple[Path, str]] = []
        committed_end, next_check = 0, self.window
        for end, character in enumerate(characters, 1):
            prev_best, best, next_matches = best, None, []
            matches.append((prev_best, ""))
            for path, text in matches:
                text += character
                piece = lookup(text)
                if piece is not None:
                    next_matches.append((path, text))
                    is_better = piece and (best is None or path[1] + piece[0] > best[1])
                    if is_better and can_follow(path[4], text):
                        best = [end, path[1] + piece[0], piece[1], path, text]
            if not piece and (
                best is None or prev_best[1] + self.unknown_score > best[1]
            ):
                ids = self.fall_back(character)
                best = [
                    end,
                    prev_best[1] + self.unknown_score,
                    ids,
                    prev_best,
                    character,
                ]
            matches = next_matches

            if end == next_check:
                ancestor = _find_common_ancestor([best, *(path for path, _ in matches)])
                if ancestor[0] > committed_end:
                    yield _commit_path(ancestor)
                    committed_end = ancestor[0]
                # Paths can be slow to converge on periodic text; back off to keep runtime linear.
                next_check = end + max(self.window, end - committed_end)
        yield _commit_path(best)

    def fall_back(self, character: str) -> tuple[int, ...]:
        """Return the fallback ids for an out-of-vocabulary character."""
        if not self.byte_ids:
            return (self.unknown_id,)
        return tuple(self.byte_ids[byte] for byte in character.encode())

    def certain_boundaries(self) -> np.ndarray:
        """Return a mask of the byte pairs that no piece spans, where it is safe to split."""
        can_cut = np.ones((256, 256), bool)
        can_cut[:, 0x80:0xC0] = False
        for pair in {pair for surface in self.surfaces for pair in pairwise(surface)}:
            can_cut[pair] = False
        return can_cut


def encode(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row to ``doc_id``, ``ids`` and ``round_trip`` (whether ids decode to ``text``).

    Null or empty text produces no ids. Texts are never truncated, and invalid UTF-8 is treated as
    U+FFFD. Rows are encoded independently, so duplicates and rows with a null id are preserved.
    Other columns are ignored, and empty input gives empty output. A literal "▁" is encoded
    as bytes so that it survives decoding, whereas SentencePiece would convert it to a space.
    """
    trie = Trie.of(model.prefixes, model.merge_scores, model.unknown_score)
    fields = docs_df.sparkSession.sparkContext.broadcast((vars(model), vars(trie)))
    encode_fn = partial(_encode_batches, fields, model.certain_boundaries())
    return prepare_utf8_texts(docs_df).mapInArrow(
        encode_fn, "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    )


def decode(tokens_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string. Control ids are dropped, null and out-of-range ids
    decode as the unknown piece, and invalid UTF-8 becomes U+FFFD. Lists are never truncated. Rows
    are decoded independently, so duplicates and rows with a null id are preserved. Other columns
    are ignored, and empty input gives empty output.
    """
    decode_fn = partial(
        _decode_batches, tokens_df.sparkSession.sparkContext.broadcast(vars(model))
    )
    ids = coalesce(col("ids"), array()).cast("array<bigint>").alias("ids")
    df = tokens_df.select(col("doc_id").cast("bigint"), ids)
    df = df.mapInArrow(decode_fn, "doc_id BIGINT, text BINARY")
    return df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _find_common_ancestor(paths: list[Path]) -> Path:
    """Return the last node shared by all paths."""
    frontier = {path[0]: path for path in paths}
    while len(frontier) > 1:
        parent = frontier.pop(max(frontier))[3]
        frontier[parent[0]] = parent
    return frontier.popitem()[1]


def _commit_path(path: Path) -> list[int]:
    """Return the ids along a path since the last commit, and clear its backpointer."""
    steps, node = [], path
    while node[3] is not None:
        steps.append(node[2])
        node = node[3]
    path[3] = None
    return [piece_id for ids in reversed(steps) for piece_id in ids]


def _encode_batches(
    fields: Broadcast, can_cut: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(**fields.value[0])
    trie = Trie(**fields.value[1])
    surfaces = pa.array(model.surfaces, pa.large_binary())
    stream = partial(model.stream, can_follow=make_adjacency_check(model.merge_scores))
    lockstep = LockstepSearch(trie, model.window, model.fall_back, stream)

    def encode_segments(segments: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(segments), SEGMENTS_PER_BATCH):
            chunk = segments[start : start + SEGMENTS_PER_BATCH]
            yield from lockstep.encode(list(map(bytes.decode, chunk)))

    encoder = CachingSegmentEncoder(lambda segments: list(encode_segments(segments)))
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.binary())
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " if model.adds_space else "")
        prefixed = pc.if_else(pc.equal(texts, b""), texts, prefixed)
        packed, offsets = flatten_binary_array(
            encoder.encode(*flatten_binary_array(prefixed), can_cut)
        )
        ids = pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), packed.view(np.int32)
        )
        round_trip = pc.equal(_decode_ids(model, surfaces, ids), texts)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _decode_batches(
    fields: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel(**fields.value)
    surfaces = pa.array(model.surfaces, pa.large_binary())
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            rows = batch.slice(start, ROWS_PER_SLICE)
            texts = _decode_ids(model, surfaces, rows["ids"])
            yield pa.record_batch({"doc_id": rows["doc_id"], "text": texts})


def _decode_ids(
    model: PieceModel, surfaces: pa.Array, id_lists: pa.ListArray
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, model.unknown_id)
    data, offsets = flatten_binary_array(surfaces.take(ids))
    list_offsets = id_lists.offsets.to_numpy()
    texts = build_binary_array(data, offsets[list_offsets - list_offsets[0]])
    if not model.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
