"""Align two tokenizations of a batch of texts at their shared token boundaries."""

import struct
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cardloom.llm.text_arrays import (
    CachingSegmentEncoder,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from cardloom.llm.tokenizing import TextEncoder, select_id_dtype

# A model that round-trips this text neither normalizes characters nor collapses spaces.
NORMALIZATION_PROBE = "  a  ﬁＡ\t "
# Serialized protobuf "normalizer_spec { add_dummy_prefix: false }"; merges in when appended.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class SentencePieceEncoder:
    """Produces a SentencePiece model's exact ids for texts that already have the leading space."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model + NO_LEADING_SPACE)
        self._id_type = select_id_dtype(self._model.get_piece_size())
        self._memo = CachingSegmentEncoder(
            partial(_encode_segments, self._model, self._id_type)
        )
        # Splitting between characters is safe if their adjacent bytes occur in no vocabulary entry.
        self._can_cut = np.full(
            (256, 256),
            self._model.decode(self._model.encode(NORMALIZATION_PROBE))
            == NORMALIZATION_PROBE,
        )
        self._can_cut[:, 0x80:0xC0] = False
        # 0xFF is a safe separator because it never occurs in UTF-8.
        vocab_bytes = np.frombuffer(b"\xff".join(self.token_bytes()), np.uint8)
        self._can_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        packed, offsets = flatten_binary_array(
            self._memo.encode(*flatten_binary_array(texts), self._can_cut)
        )
        return packed.view(self._id_type), offsets // self._id_type.itemsize

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece.startswith("<0x") and self._model.is_byte(piece_id)
                else piece.replace("▁", " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]


class TokenizedBatch(NamedTuple):
    """One tokenization of a batch: flat token ids with per-text and per-group offsets."""

    ids: np.ndarray
    text_offsets: np.ndarray
    group_offsets: np.ndarray

    def linked_ids(self) -> np.ndarray:
        """Return each group's last token id, which ends at a boundary shared by both tokenizers."""
        return self.ids[self.group_offsets[1:] - 1].astype(np.int64)


class TokenAlignment(NamedTuple):
    """Both tokenizations of a batch, and the offsets delimiting each text's groups."""

    a: TokenizedBatch
    b: TokenizedBatch
    groups_of_text: np.ndarray


class TokenAligner:
    """Groups the aligned tokens of a byte-level tokenizer (A) and a SentencePiece model (B)."""

    # Delimiter after each serialized id: within a side, after side A, after side B, at end of text.
    MARKS = (",", "|", ";", "")

    def __init__(self, byte_level_definition: str, piece_model: bytes):
        self._encoders = TextEncoder(
            byte_level_definition, False
        ), SentencePieceEncoder(piece_model)
        self._spellings = [
            pa.array(e.token_bytes(), pa.large_binary()) for e in self._encoders
        ]
        self.n_ids = max(map(len, self._spellings))
        delimited_ids = [
            f"{token_id}{delimiter}"
            for delimiter in self.MARKS
            for token_id in range(self.n_ids)
        ]
        self._marked_ids = pa.array(delimited_ids, pa.large_string())

    def align(self, texts: pa.Array) -> TokenAlignment:
        """Encode and align space-prefixed texts. Empty or non-round-tripping ones get no tokens."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        is_valid = pc.binary_length(texts).to_numpy() > 0
        encoded = []
        for encoder, token_bytes in zip(self._encoders, self._spellings):
            ids, offsets = encoder.encode(prefixed)
            data, byte_offsets = flatten_binary_array(token_bytes.take(ids))
            is_valid &= np.asarray(
                pc.equal(build_binary_array(data, byte_offsets[offsets]), prefixed)
            )
            encoded.append((ids, np.diff(offsets), np.diff(byte_offsets)))

        tokenizations = []
        for ids, token_counts, token_lengths in encoded:
            valid_mask = np.repeat(is_valid, token_counts)
            tokenizations.append(
                (
                    ids[valid_mask],
                    lengths_to_offsets(token_counts * is_valid),
                    lengths_to_offsets(token_lengths[valid_mask]),
                )
            )
        boundary_counts = np.zeros(tokenizations[0][2][-1] + 1, np.uint8)
        for _, _, ends in tokenizations:
            boundary_counts[ends] += 1
        a, b = (
            TokenizedBatch(
                ids, text_offsets, np.flatnonzero(boundary_counts[ends] == 2)
            )
            for ids, text_offsets, ends in tokenizations
        )
        return TokenAlignment(a, b, np.searchsorted(a.group_offsets, a.text_offsets))

    def written_out(self, alignment: TokenAlignment) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``, with decimal ids."""
        a, b, _ = alignment
        a_indices = a.ids.astype(np.int32)
        b_indices = b.ids.astype(np.int32)
        a_indices[a.group_offsets[1:] - 1] += self.n_ids
        b_indices[b.group_offsets[1:] - 1] += 2 * self.n_ids
        b_indices[np.unique(b.text_offsets)[1:] - 1] += self.n_ids

        group_sizes = np.column_stack(
            [np.diff(a.group_offsets), np.diff(b.group_offsets)]
        )
        is_b = np.tile([False, True], len(group_sizes)).repeat(group_sizes.ravel())
        interleaved = np.empty(len(is_b), np.int32)
        interleaved[np.flatnonzero(~is_b)], interleaved[np.flatnonzero(is_b)] = (
            a_indices,
            b_indices,
        )
        data, byte_offsets = flatten_binary_array(self._marked_ids.take(interleaved))
        return build_binary_array(
            data, byte_offsets[a.text_offsets + b.text_offsets]
        ).view(pa.string())


def _encode_segments(
    model: SentencePieceProcessor, id_type: np.dtype, segments: list[bytes]
) -> list[bytes]:
    encoded = model.encode(segments, num_threads=1)
    return [struct.pack(f"<{len(ids)}{id_type.char}", *ids) for ids in encoded]
