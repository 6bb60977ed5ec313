"""Score document quality with a hashed n-gram likelihood ratio and count-based heuristics.

Two multinomials over hashed n-grams are estimated, one from trusted documents and one from the
whole raw corpus (Xie et al., 2023). A document's score is the mean log ratio of its n-grams: about
zero or higher for text resembling the trusted set, well below zero for text found only in the raw
corpus. The features are word unigrams, word bigrams, and word-shape bigrams. Shapes generalize to
unseen words, even when the trusted set is small.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from cardloom.llm.sampling import hash_sample
from cardloom.llm.text_arrays import (
    GOLDEN_GAMMA,
    Words,
    count_flags_per_segment,
    mix64,
    text_as_bytes,
    slice_text_batches,
)
from cardloom.workspace import ensure_min_partitions

log = logging.getLogger(__name__)

N_BUCKETS = 1 << 16
# Each word yields three n-grams, so intermediate arrays are larger than in other steps.
MAX_SLICE_BYTES = 1 << 18
PRIOR_NGRAMS_PER_BUCKET = 2
MAX_TRUSTED_DOCS = 200_000
MIN_SCORE = -0.25
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, score DOUBLE"
)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRUSTED_DOCS
) -> DataFrame:
    """Sample at most ``max_docs`` documents labelled with ``quality`` 1, by hash of their id."""
    sampled_ids = hash_sample(
        labels.filter("quality = 1").select("doc_id"), "doc_id", max_docs
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "semi")


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of trusted to raw probability for each hash bucket.

    Every n-gram of every ``text`` is counted. The trusted estimate is smoothed towards the raw one,
    so a bucket without evidence is neutral. With no trusted text, all buckets are neutral.
    """
    count_dfs = [
        ensure_min_partitions(corpus.select(text_as_bytes()))
        .mapInArrow(partial(_count_ngram_batches, n_buckets), "bucket BIGINT, n BIGINT")
        .withColumn("bucket", col("bucket") + corpus_index * n_buckets)
        for corpus_index, corpus in enumerate((raw, trusted))
    ]
    totals = (
        count_dfs[0]
        .union(count_dfs[1])
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 * n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    raw_counts, trusted_counts = counts.reshape(2, n_buckets)

    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    prior = PRIOR_NGRAMS_PER_BUCKET * n_buckets
    trusted_probs = (trusted_counts + prior * raw_probs) / (
        trusted_counts.sum() + prior
    )
    return np.log(trusted_probs / raw_probs)


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, count metrics, ``base_failed``, ``kept`` and ``score`` for each row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in trigrams that occur more than once in the text). A text fails the base rules if it has fewer
    than 50 words or more than half of them are repeated. Any other text is kept if it scores at
    least ``min_score``. A warning is logged if there was too little trusted text for scores to fall
    that low.

    Null, empty or blank text has zero counts and a score of 0, and fails. Texts are never
    truncated. Scoring depends only on the text, so duplicates and rows with a null id are returned
    like any other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    metrics = _quality_metrics_column(docs, log_ratios, min_score).alias("verdict")
    scored = ensure_min_partitions(docs.select("doc_id", "text")).select(
        col("doc_id").cast("bigint"), metrics
    )
    return scored.select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all columns and without a shuffle."""
    return docs.filter(_quality_metrics_column(docs, log_ratios, min_score)["kept"])


def hash_ngrams_to_buckets(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every n-gram in a batch of texts."""
    bigrams, is_bigram = words.windows(2)
    byte_classes = _build_byte_classes()
    shapes = (
        byte_classes[words.data[words.starts]] << np.uint64(8)
        | byte_classes[words.data[words.ends - 1]]
    )
    length_bins = np.minimum((words.ends - words.starts) // 4, 3).view(np.uint64)
    shapes = shapes << np.uint64(2) | length_bins
    shape_bigrams = mix64(shapes * GOLDEN_GAMMA + np.roll(shapes, -1))
    hashes = np.concatenate(
        [words.hashes, bigrams[is_bigram], shape_bigrams[is_bigram]]
    )
    doc_indices = np.concatenate(
        [words.owners, words.owners[is_bigram], words.owners[is_bigram]]
    )
    return (hashes % np.uint64(n_buckets)).view(np.int64), doc_indices


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: uppercase, digit, or other letter. Punctuation bytes stay distinct."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("AZ", "az", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[128:] = ord("a")
    return byte_classes


def _quality_metrics_column(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float
) -> Column:
    if log_ratios.min() > 2 * min_score:
        log.warning(
            "Too little trusted text: no n-gram scores below %.2f, so hardly any document will "
            "average below %.2f. Label more documents, or raise min_score.",
            log_ratios.min(),
            min_score,
        )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @arrow_udf(METRICS_SCHEMA)
    def score_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in slice_text_batches(batches, max_bytes=MAX_SLICE_BYTES):
            yield _compute_quality_metrics(
                batch["text"], broadcast_ratios.value, min_score
            )

    return score_texts(text_as_bytes())


def _count_ngram_batches(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in slice_text_batches(batches, max_bytes=MAX_SLICE_BYTES):
        buckets, _ = hash_ngrams_to_buckets(Words.of(batch["text"]), n_buckets)
        counts += np.bincount(buckets, minlength=n_buckets)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})


def _compute_quality_metrics(
    texts: pa.Array, log_ratios: np.ndarray, min_score: float
) -> pa.StructArray:
    words, n_texts = Words.of(texts), len(texts)
    buckets, doc_indices = hash_ngrams_to_buckets(words, len(log_ratios))
    n_ngrams = np.maximum(np.bincount(doc_indices, minlength=n_texts), 1)
    scores = np.bincount(doc_indices, log_ratios[buckets], n_texts) / n_ngrams
    word_bytes = np.bincount(words.owners, words.ends - words.starts, n_texts).astype(
        np.int64
    )
    continuation_bytes = count_flags_per_segment(
        words.data >> 6 == 0b10, words.byte_offsets
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS)).take(words.data)
    n_words = np.diff(words.word_offsets)
    n_repeated = _count_repeated_words(words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": count_flags_per_segment(is_symbol, words.byte_offsets),
        "n_dup_lines": list(map(_count_duplicate_lines, texts.to_pylist())),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (scores >= min_score),
        "score": scores,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int = 3) -> np.ndarray:
    hashes, is_window = words.windows(window_size)
    window_starts = np.flatnonzero(is_window)
    keys = (
        hashes[window_starts]
        + words.owners[window_starts].view(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(window_size)] = True
    return count_flags_per_segment(is_repeated, words.word_offsets)
