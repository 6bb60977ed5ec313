import random
from itertools import combinations
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm import jobs, near_duplicates, sketching
from cardloom.llm.components import find_connected_components
from cardloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cardloom.llm.sketching import SimilarityConfig
from cardloom.llm.text_arrays import Words, mix64
from cardloom.sources.tables import create_literal_df, read_table
from cardloom.workspace import stage
from tests.llm.support import (
    documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(rows, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            roots[id_a] != roots[id_b]
            and set_a
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\t\x0b\x1c\xa0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_counts_match_reference(texts, width):
    _, doc_indices = sketching.hash_shingles(
        Words.of(pa.array(texts), lower=True), width
    )
    shingle_counts = np.bincount(doc_indices, minlength=len(texts))
    assert shingle_counts.tolist() == [len(shingles(text, width)) for text in texts]


def test_long_words_are_hashed_without_truncation():
    words = ["x" * n + suffix for n in (7, 8, 31, 32, 500) for suffix in "ab"]
    assert len(set(Words.of(pa.array([" ".join(words * 2)])).hashes)) == len(words)


@pytest.mark.parametrize("size", [1, 2, 30, 5000])
def test_minhash_fills_every_bin_for_non_empty_sets(size):
    hashes = mix64(np.arange(size, dtype=np.uint64))
    sketches = sketching.compute_minhash_sketches(
        hashes, np.ones(size, np.int64), 2, 200
    )
    assert (sketches[0] == sketching.EMPTY_BIN).all()
    assert (sketches[1] != sketching.EMPTY_BIN).all()


def test_fallback_rounds_fill_bins_left_empty_by_random_rounds():
    sketches = sketching.compute_minhash_sketches(
        np.array([7], np.uint64), np.array([0]), 1, 200
    )
    rounds = sketches[0] >> np.uint64(64 - sketching.ROUND_BITS)
    fallback_bins = np.flatnonzero(rounds >= 200)
    assert len(fallback_bins) and (rounds[fallback_bins] == 200 + fallback_bins).all()


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(union):
    n_trials, set_size = 300, union * 9 // 10
    hashes = mix64(np.arange(n_trials * union, dtype=np.uint64)).reshape(
        n_trials, union
    )
    doc_indices = np.repeat(np.arange(n_trials), set_size)
    a, b = (
        sketching.compute_minhash_sketches(subset.ravel(), doc_indices, n_trials, 200)
        for subset in (hashes[:, :set_size], hashes[:, -set_size:])
    )
    jaccard_estimates = (a == b).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert jaccard_estimates.std() < 1.1 * (0.8 * 0.2 / 200) ** 0.5
    assert (
        (sketching.compute_lsh_buckets(a, 40) == sketching.compute_lsh_buckets(b, 40))
        .any(axis=1)
        .all()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100, 300), 200)
    edges = [sorted(pair) for pair in zip(path_nodes, path_nodes[1:])] + [
        (n, 99) for n in range(1, 50)
    ]
    components_df = find_connected_components(
        stage(create_literal_df(spark, edges * 2, "low BIGINT, high BIGINT"))
    )
    expected = [(n, 100) for n in range(101, 300)] + [
        (n, 1) for n in [*range(2, 50), 99]
    ]
    assert_rows_equal(components_df, expected)


def test_handles_threshold_boundary_short_texts_and_edge_case_rows(spark):
    words = generate_words(1, 14)
    long_text = generate_text(2, 200_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
        (4, "Two\tWORDS"),
        (5, " two words\n"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, ""),
        (11, ""),
        (12, " \n"),
        (13, long_text),
        (-14, long_text + " end"),
    ]
    expected = reference_near_duplicates(rows)
    assert [row[2] for row in expected] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        -14,
        -14,
    ]
    docs_df = documents(spark, [*rows, rows[1], (None, rows[0][1])])
    docs_df = with_conflicting_columns(docs_df, "digest", "kept", "group", "low")
    assert_rows_equal(
        find_near_duplicate_groups(docs_df),
        [*expected, expected[1], (None, 10, None, True)],
    )


def test_skewed_lsh_buckets_do_not_lose_matches(spark, as_if_large):
    rng = random.Random(3)
    base_words = generate_words(3, 120)
    common_prefix = generate_text(4, 150)
    texts = []
    for _ in range(150):
        dropped_indices = set(rng.sample(range(120), rng.randint(1, 4)))
        texts.append(
            " ".join(
                word
                for index, word in enumerate(base_words)
                if index not in dropped_indices
            )
        )
    texts += [
        f"{common_prefix} {generate_text(100 + n % 140, 45)} {n}" for n in range(150)
    ]
    rows = list(enumerate(texts + texts[:1] * 150))
    expected = reference_near_duplicates(rows)
    assert 150 < sum(is_kept for *_, is_kept in expected) < 250
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), block_size=2), expected
    )


def test_drop_near_duplicates_preserves_all_columns(spark):
    docs_df = documents(spark, [(2, "a b"), (1, "A B"), (None, "a b"), (3, None)])
    docs_df = with_conflicting_columns(docs_df, "kept").select("kept", "doc_id", "text")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(
        deduplicated_df,
        [("extra", 1, "A B"), ("extra", None, "a b"), ("extra", 3, None)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_sample_documents_match_sql_reference(spark, small_dir):
    groups_df = jobs.near_duplicate_documents(spark, small_dir)
    assert_matches_sql(groups_df, "near_duplicate_documents", small_dir)


def test_large_clusters_need_about_one_comparison_per_document(spark, monkeypatch):
    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.n_rows)
        return original_confirm(pairs, *args)

    pair_counts = []
    original_confirm = near_duplicates._confirm
    rows = []
    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    for doc_id in range(400):
        words = generate_words(doc_id % 2, 200)
        words[doc_id // 2] = "changed"
        rows.append((doc_id, " ".join(words)))
    groups = find_near_duplicate_groups(documents(spark, rows), block_size=32).collect()
    assert sorted((row.doc_id, row.component_id) for row in groups) == [
        (doc_id, doc_id % 2) for doc_id in range(400)
    ]
    assert sum(pair_counts) < 1.3 * len(rows)


def test_sample_documents_match_brute_force_with_four_word_shingles(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        jobs.near_duplicate_documents(spark, small_dir),
        reference_near_duplicates(rows, width=4),
    )


def test_candidate_pair_in_multiple_buckets_is_evaluated_once(
    spark, monkeypatch, tmp_path
):
    def tile_batches_spy(
        rule, batches, output_dir=str(tmp_path), original=near_duplicates._tile_batches
    ):
        batches = list(batches)
        # A zero threshold filters nothing out, so every evaluated pair is returned.
        for pairs in original(SimpleNamespace(percent=0), batches):
            np.save(f"{output_dir}/{uuid4()}", np.array(pairs.columns).T)
        return original(rule, batches)

    monkeypatch.setattr(near_duplicates, "_tile_batches", tile_batches_spy)
    rows = [
        (n, f"{generate_text(0, 100)} {generate_text(n + 1, 8 + n % 20)}")
        for n in range(60)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(documents(spark, rows), block_size=8),
        reference_near_duplicates(rows),
    )
    evaluated_pairs = np.concatenate([np.load(path) for path in tmp_path.glob("*.npy")])
    assert len(evaluated_pairs) == len(np.unique(evaluated_pairs, axis=0)) > 1000
