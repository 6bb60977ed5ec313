import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from cardloom import limits
from cardloom.errors import HighCardinalityError
from cardloom.operators import splitting
from cardloom.plans import profiles, splits
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df, read_table
from tests.support import collect_by_key, get_final_plan, collect_sorted_rows

class_sizes = st.dictionaries(st.integers(0, 9), st.integers(1, 10**15), min_size=1)


@pytest.fixture(scope="module")
def cards(spark):
    """Return a DataFrame with classes of 12,000, 7,000, 3 and 1 rows, plus 5 unlabelled rows."""
    labels = [0] * 12_000 + [1] * 7_000 + [2] * 3 + [3] + [None] * 5
    return create_literal_df(spark, enumerate(labels), "id BIGINT, label INT")


@given(class_sizes)
def test_quotas_sum_to_test_size_and_are_proportional_within_one_row(counts):
    quotas = splitting.allocate_proportional_quotas(counts, 0.3)
    total = sum(counts.values())
    n_test = (3 * total + 9) // 10
    assert sum(quotas.values()) == n_test
    assert all(
        abs(quotas[label] * total - n_test * n) < total for label, n in counts.items()
    )


def test_quotas_use_exact_arithmetic_and_break_ties_by_lowest_label():
    assert splitting.allocate_proportional_quotas({0: 100}, 0.07) == {0: 7}
    assert splitting.allocate_proportional_quotas({2: 5, 1: 5}, 0.3) == {1: 2, 2: 1}


@given(class_sizes, st.integers(2, 10))
def test_folds_are_balanced_within_classes_and_in_total(counts, n_folds):
    sizes_by_label = splitting.compute_fold_sizes(counts, n_folds)
    assert {label: sum(sizes) for label, sizes in sizes_by_label.items()} == counts
    fold_totals = [sum(fold) for fold in zip(*sizes_by_label.values())]
    assert all(
        max(sizes) - min(sizes) <= 1
        for sizes in [fold_totals, *sizes_by_label.values()]
    )


def test_stratified_split_has_exact_sizes(cards):
    sizes_df = splitting.split_sizes(
        splitting.stratified_split(cards, "id", "label"), ["label"]
    )
    assert set(collect_sorted_rows(sizes_df)) == {
        (0, 8399, 3601, 0),
        (1, 4900, 2100, 0),
        (2, 2, 1, 0),
        (3, 1, 0, 0),
        (None, 0, 0, 5),
    }


@pytest.mark.parametrize(
    "divide", [splitting.stratified_split, splitting.stratified_folds]
)
def test_assignment_depends_on_seed_but_not_on_partitioning(cards, divide):
    baseline = collect_sorted_rows(divide(cards, "id", "label"))
    assert (
        collect_sorted_rows(
            divide(cards.orderBy(desc("id")).repartition(5), "id", "label")
        )
        == baseline
    )
    assert collect_sorted_rows(divide(cards, "id", "label", seed=1)) != baseline


def test_random_split_is_uniform_over_ids_and_avoids_shuffle(spark):
    split_df = splitting.random_split(spark.range(50_000), "id", test_share=0.25)
    test_ids = [row.id for row in split_df.collect() if row.split == "test"]
    assert len(test_ids) == 12_500
    for bucket_counts in (
        Counter(i // 5000 for i in test_ids),
        Counter(i % 10 for i in test_ids),
    ):
        assert all(abs(n - 1250) < 5 * math.sqrt(1250) for n in bucket_counts.values())
    assert "Exchange" not in get_final_plan(split_df)


def test_split_sizes_are_exact_with_non_uniform_hashes(spark):
    low_hash_df = splitting.random_split(spark.range(30_000), "id").filter(
        "split = 'test'"
    )
    resplit_df = splitting.random_split(low_hash_df.drop("split"), "id")
    assert collect_sorted_rows(splitting.split_sizes(resplit_df)) == [(6300, 2700, 0)]


@pytest.mark.parametrize("share, n_test", [(0, 0), (0.01, 1), (1, 7)])
def test_split_handles_extreme_fractions_and_string_keys(spark, share, n_test):
    df = create_literal_df(spark, zip("abcdefg", "xxxxyyy"), "key STRING, label STRING")
    sizes_df = splitting.split_sizes(
        splitting.stratified_split(df, "key", "label", share)
    )
    assert collect_sorted_rows(sizes_df) == [(7 - n_test, n_test, 0)]


def test_high_cardinality_label_raises_unless_limit_is_increased(cards):
    with pytest.raises(HighCardinalityError, match=limits.CLASS_LIMIT.setting):
        splitting.stratified_split(cards, "id", "id")
    with session_settings(cards.sparkSession, {limits.CLASS_LIMIT.setting: "1500"}):
        assert len(splitting.count_classes(cards.filter("id < 1200"), "id")) == 1200


def test_fold_job_balances_every_class(spark, odd_dir):
    rows = splits.stratified_folds(spark, odd_dir).collect()
    for label in (None, 0, 1, 2, 5):
        sizes = Counter(row.fold for row in rows if label in (None, row.rarity_numeric))
        assert max(sizes.values()) - min(sizes[fold] for fold in range(5)) <= 1


def test_split_job_writes_all_columns_and_overwrites_output(
    spark, odd_dir, small_dir, out_dir
):
    splits.stratified_split(spark, small_dir, out_dir)
    assigned = collect_by_key(splits.stratified_split(spark, odd_dir, out_dir))
    source = collect_by_key(read_table(spark, odd_dir, "card_features"))
    for split_name in ("train", "test"):
        expected = {
            key: source[key] for key, row in assigned.items() if row.split == split_name
        }
        assert collect_by_key(splits.read_split(spark, out_dir, split_name)) == expected
    n_test = (3 * len(assigned) + 9) // 10
    assert collect_sorted_rows(read_table(spark, out_dir, "split_sizes")) == [
        (len(assigned) - n_test, n_test, len(source) - len(assigned))
    ]


def test_sample_is_deterministic_and_spread_across_table(spark, cards, odd_dir):
    sample = collect_sorted_rows(splitting.sample_rows(cards, "id", 10))
    assert (
        collect_sorted_rows(splitting.sample_rows(cards.repartition(3), "id", 10))
        == sample
    )
    assert max(row[1] for row in sample) - min(row[1] for row in sample) > 5_000
    assert splitting.sample_rows(spark.range(3), "id", 10).count() == 3
    assert sorted(collect_by_key(profiles.metadata_sample(spark, odd_dir))) == list(
        range(1, 11)
    )
