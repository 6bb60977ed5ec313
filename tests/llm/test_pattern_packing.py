import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from cardloom.llm import jobs, length_patterns
from cardloom.llm.length_patterns import (
    pack_best_fit_decreasing,
    fit_repeat_counts,
    compute_residual_weights,
    plan_sequences,
)
from cardloom.llm.pattern_packing import split_documents, assign_pieces_to_sequences
from cardloom.llm.tokenizing import vocabulary_path
from cardloom.sources.tables import create_literal_df, read_table, write_table
from tests.llm.support import (
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)


def assert_contiguous_packing(rows, capacity):
    """Assert contiguous offsets and sequence IDs with no overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expected_segments(rows, capacity):
    segments = Counter()
    encoded = reference_token_ids(
        [text for _, text in rows], jobs.WORD_VOCABULARY, match_special=True
    )
    for (doc_id, _), ids in zip(rows, encoded):
        ids = np.array([*ids, 1], "<u4")
        for segment_index, start in enumerate(range(0, len(ids), capacity)):
            segment_ids = ids[start : start + capacity]
            segments[
                doc_id, segment_index, start, len(segment_ids), zlib.crc32(segment_ids)
            ] += 1
    return segments


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=30))
def test_plan_covers_length_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    plan = plan_sequences(histogram)
    assigned_counts = np.zeros_like(histogram)
    for pattern, n_sequences in (plan.fitted + plan.residual).items():
        size = sum(length * n for length, n in pattern)
        assert size == len(counts) if pattern in plan.fitted else size <= len(counts)
        for length, n in pattern:
            assigned_counts[length] += n * n_sequences
    assert assigned_counts.tolist() == histogram.tolist()
    assert len(plan.fitted) + len(plan.residual) <= 20 * len(counts)


def test_fit_reaches_least_squares_optimum_over_all_patterns(monkeypatch):
    monkeypatch.setattr(length_patterns, "GRADIENT_STEPS", 1000)
    histogram = np.array([0, *np.random.default_rng(1).integers(1, 500, 24)])
    patterns, repeat_counts = fit_repeat_counts(histogram)
    fitted_counts = np.bincount(patterns.ravel(), repeat_counts.repeat(3), 25)
    weighted_residuals = compute_residual_weights(histogram) * (
        histogram - fitted_counts
    )
    all_patterns = [
        p for p in combinations_with_replacement(range(25), 3) if sum(p) == 24
    ]
    assert (repeat_counts > 0).all() and np.abs(
        weighted_residuals[patterns].sum(axis=1)
    ).max() < 1e-4
    assert weighted_residuals[np.array(all_patterns)].sum(axis=1).max() < 1e-4


@given(st.lists(st.integers(1, 40), max_size=80))
def test_residual_packing_matches_naive_best_fit_decreasing(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=40)
        if gap < 40:
            gaps.remove(gap)
        gaps.append(gap - length)
    patterns = pack_best_fit_decreasing(
        np.bincount(np.array(lengths, int), minlength=41)
    ).elements()
    assert sorted(
        40 - sum(size * n for size, n in pattern) for pattern in patterns
    ) == sorted(gaps)


def test_fitted_patterns_find_full_sequences_that_best_fit_misses():
    histogram = np.bincount([45, 30, 25] * 1000, minlength=101)
    plan = plan_sequences(histogram)
    assert (plan.fitted.total(), plan.residual.total()) == (1000, 0)
    assert pack_best_fit_decreasing(histogram).total() > 1080


def test_packs_sample_documents_into_near_optimal_sequence_count(spark, medium_dir):
    rows = read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    segments = jobs.whole_document_packing(spark, medium_dir).collect()
    assert Counter(row[:5] for row in segments) == expected_segments(rows, 4096)
    assert (
        assert_contiguous_packing(segments, 4096)
        <= sum(row.length for row in segments) // 4096 + 2
    )


def test_packs_all_edge_case_documents(spark, out_dir):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "No ID"), (4, "twice"), (4, "twice")]
    rows += [
        (5, "a " * 4095),
        (6, "a " * 4096),
        (7, generate_text(1, 60_000)),
        (8, "a<|endoftext|>İb"),
    ]
    conflicting_columns = "length", "ids", "piece", "row", "lot", "offset"
    write_table(
        with_conflicting_columns(documents(spark, rows), *conflicting_columns),
        out_dir,
        "documents",
    )
    segments = jobs.whole_document_packing(spark, out_dir).collect()
    assert Counter(row[:5] for row in segments) == expected_segments(rows, 4096)
    assert sorted(row.length for row in segments if row.doc_id in (5, 6)) == [
        1,
        4096,
        4096,
    ]
    assert_contiguous_packing(segments, 4096)


def test_preserves_token_ids_and_handles_empty_input(spark):
    def pack(rows):
        vocabulary = vocabulary_path(jobs.WORD_VOCABULARY)
        return assign_pieces_to_sequences(
            split_documents(documents(spark, rows), vocabulary, 1, 8), 8
        ).collect()

    text = generate_text(2, 20) + " <|endoftext|>"
    ids = b"".join(row.ids for row in sorted(pack([(1, text)])))
    assert np.frombuffer(ids, "<u4").tolist() == [
        *reference_token_ids([text], jobs.WORD_VOCABULARY)[0],
        1,
    ]
    assert pack([]) == []


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    lengths_df = create_literal_df(
        spark, [(n,) for n in (None, 0, -1, 11, 10, 4, 6)], "length INT"
    )
    assigned_df = assign_pieces_to_sequences(
        with_conflicting_columns(lengths_df, "lane", "rank", "row", "offset"), 10
    )
    assert assigned_df.columns == [
        "length",
        "lane",
        "rank",
        "row",
        "offset",
        "sequence_id",
    ]
    assert {row.length for row in assigned_df.filter("offset IS NULL").collect()} == {
        None,
        0,
        -1,
        11,
    }
    assert (
        assert_contiguous_packing(
            assigned_df.filter("rank = 'extra'").dropna().collect(), 10
        )
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_length_is_distributed_across_partitions(spark):
    rng = random.Random(0)
    lengths = [(7 if n % 3 else rng.randint(1, 64),) for n in range(30_000)]
    assigned_df = assign_pieces_to_sequences(
        create_literal_df(spark, lengths, "length INT"), 64
    )
    rows = assigned_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 4
    assert_contiguous_packing(rows, 64)
