"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from cardloom.errors import ConfigurationError
from cardloom.llm.text_arrays import (
    CachingSegmentEncoder,
    flatten_binary_array,
    slice_text_batches,
)
from cardloom.sources import storage
from cardloom.workspace import ensure_min_partitions

# An optional space followed by Latin letters, which neither recognized pre-tokenizer splits. The
# dotted capital I is excluded because its lowercase form ends in a combining mark.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ȿ]+")
# Byte-level vocabularies map these bytes to U+0100 onward, and all others to their own code point.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + UNPRINTABLE_BYTES.index(code) if code in UNPRINTABLE_BYTES else code)
    for code in range(256)
)

# Normalizer and pre-tokenizer config of a tokenizer that lowercases text and drops whitespace.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of ``file_name`` in ``folder``, defaulting to the local ``TOKENIZER_DIR``."""
    if folder:
        return f"{folder}/{file_name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(
            "Name the folder of the tokenizers, or set TOKENIZER_DIR."
        )
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def prepare_utf8_texts(docs_df: DataFrame, *keep: str) -> DataFrame:
    """Select ``doc_id``, ``keep`` and ``text``, with enough partitions to use all cores.

    ``text`` is converted to valid UTF-8 bytes, and null text becomes empty.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    doc_id = col("doc_id").cast("bigint")
    return ensure_min_partitions(
        docs_df.select(doc_id, *keep, text.cast("binary").alias("text"))
    )


def tokenize(
    docs_df: DataFrame,
    tokenizer_path: str,
    match_special: bool = False,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, np.dtype]:
    """Return a DataFrame of ``doc_id``, ``keep`` and packed ``ids``, and the narrowest id dtype.

    No special tokens are added. Special token strings in a text are encoded as ordinary text unless
    ``match_special`` is set. The tokenizer is broadcast, so executors need no access to its file.
    """
    definition = storage.read_text(docs_df.sparkSession, tokenizer_path)
    definition_bc = docs_df.sparkSession.sparkContext.broadcast(definition)
    encode_fn = partial(_encode_batches, definition_bc, match_special)
    texts_df = prepare_utf8_texts(docs_df, *keep)
    tokens_df = texts_df.mapInArrow(
        encode_fn, texts_df.withColumnRenamed("text", "ids").schema
    )
    return tokens_df, select_id_dtype(Tokenizer.from_str(definition).get_vocab_size())


def select_id_dtype(vocab_size: int) -> np.dtype:
    """Return uint16 if it can hold every token id in the vocabulary, otherwise uint32."""
    return np.dtype("<u2" if vocab_size <= 2**16 else "<u4")


class TextEncoder:
    """Produces a tokenizer's exact ids inside a Spark task.

    If the pre-tokenizer is recognized, texts are encoded word by word and the results are cached.
    """

    def __init__(self, definition: str, match_special: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = not match_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = select_id_dtype(tokenizer.get_vocab_size())
        normalize = _get_plain_word_normalizer(tokenizer)
        self._can_cut = _build_safe_split_table() & (normalize is not None)
        if normalize is _normalize_lowercase:
            self._can_cut[ord("\n"), :0x80] = True
        for token in tokenizer.get_added_tokens_decoder().values():
            byte_values = list(token.content.encode())
            self._can_cut[byte_values[:-1], byte_values[1:]] = False
        self._memo = CachingSegmentEncoder(
            partial(_encode_segments, tokenizer, self.id_type, normalize)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        packed, offsets = flatten_binary_array(self.encode_packed(texts))
        return packed.view(self.id_type), offsets // self.id_type.itemsize

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into a single binary value."""
        data, offsets = flatten_binary_array(texts)
        # Apply the same word boundary rule after two-byte Latin letters as after ASCII letters.
        char_starts = np.flatnonzero(data[:-2] - np.uint8(0xC3) < 6)
        letter_ends = (
            char_starts[~np.isin(data[char_starts + 1], list("×÷İ".encode()))] + 2
        )
        word_ends = letter_ends[self._can_cut[ord("a"), data[letter_ends]]]
        return self._memo.encode(data, offsets, self._can_cut, word_ends)

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token in a byte-level vocabulary, indexed by token id."""
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(BYTE_LEVEL_ALPHABET)
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (token or "").translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]


def _encode_batches(
    definition: Broadcast, match_special: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition.value, match_special)
    for batch in slice_text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "ids", encoder.encode_packed(batch["text"])
        )


def _get_plain_word_normalizer(tokenizer: Tokenizer) -> Callable[[str], str] | None:
    """Return the normalizer for plain words, or None if the tokenizer config is not recognized."""
    normalizer, pre_tokenizer = (
        json.loads(step.__getstate__()) if step else {}
        for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)
    )
    for token in tokenizer.get_added_tokens_decoder().values():
        needs_context = token.lstrip or token.rstrip or token.single_word
        is_ascii_non_word = (
            token.content.isascii() and not PLAIN_WORD_PATTERN.fullmatch(token.content)
        )
        if (
            needs_context
            or (normalizer and token.normalized)
            or not (token.special and is_ascii_non_word)
        ):
            return None
    if (
        not normalizer
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer.get("add_prefix_space")
    ):
        return str
    steps = normalizer.get("normalizers"), pre_tokenizer.get("pretokenizers")
    return (
        _normalize_lowercase
        if steps == (LOWERCASE_NORMALIZERS, WORD_PRE_TOKENIZERS)
        else None
    )


def _normalize_lowercase(words: str) -> str:
    return words.lower().replace(" ", "")


def _build_safe_split_table() -> np.ndarray:
    """Build a mask of the byte pairs that both recognized pre-tokenizers split in any context."""
    byte_values = np.arange(256)
    is_letter = np.array([bytes([byte]).isalpha() for byte in byte_values])
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    # Final bytes of non-ASCII whitespace characters, such as U+0085, U+00A0 and U+2028.
    may_end_space = np.isin(
        byte_values, [*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
    )
    is_non_space = is_visible | ((byte_values >= 0x80) & ~may_end_space)
    is_space = np.isin(byte_values, list(b" \t\n\r"))
    return np.outer(is_letter, (byte_values < 0x80) & ~is_letter) | np.outer(
        is_non_space, is_space
    )


def _encode_segments(
    tokenizer: Tokenizer,
    id_type: np.dtype,
    normalize: Callable[[str], str] | None,
    segments: list[bytes],
) -> list[bytes]:
    """Encode segments to packed token ids.

    As a fast path, plain words are normalized and mapped to the byte-level alphabet in bulk, then
    passed directly to the model.
    """
    texts = list(map(bytes.decode, segments))
    is_plain = [
        bool(normalize and PLAIN_WORD_PATTERN.fullmatch(text)) for text in texts
    ]
    joined = (normalize or str)("|".join(compress(texts, is_plain)))
    byte_level_text, _ = codecs.charmap_decode(
        joined.encode(), "strict", BYTE_LEVEL_ALPHABET
    )
    word_tokens = map(tokenizer.model.tokenize, byte_level_text.split("|"))
    packed = []
    for text, plain in zip(texts, is_plain):
        if plain:
            ids = [token.id for token in next(word_tokens)]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed.append(array(id_type.char, ids).tobytes())
    return packed
