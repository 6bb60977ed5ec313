"""Exact-size random splits, folds and samples that avoid shuffling the input rows.

Each row gets a seeded hash of its unique key (the ``lot`` column). The ``k`` lowest hashes in a
class form a uniform sample regardless of row order or partitioning, so a split reduces to one hash
cutoff per class and is applied as a simple projection.

Because hashes are uniform, the ``k``-th lowest of ``n`` falls within precomputed bounds that contain
O(sqrt(n)) rows. Only those rows are ranked; the rest are just counted (X. Meng, "Scalable Simple
Random Sampling and Stratified Sampling", ICML 2013).
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    when,
    xxhash64,
)

from cardloom import limits
from cardloom.functions.values import column
from cardloom.operators.ranking import add_running_totals, top_k_rows

SEED = 42
TRAIN, TEST = "train", "test"

LOWEST_LOT, HIGHEST_LOT = -(2**63), 2**63 - 1
# Half-width of the hash search range, in units of sqrt(n) rows: at least six standard deviations.
BAND_MARGIN = 3

ClassCounts = Mapping[Hashable, int]


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column stratified by label.

    ``test_share`` of the labelled rows (rounded up) get 'test' and the rest get 'train'.
    Unlabelled rows get null.
    """
    return df.withColumn(
        "split", build_stratified_split_expr(df, key, label, test_share, seed)
    )


def build_stratified_split_expr(
    df: DataFrame, key: str, label: str, test_share: float = 0.3, seed: int = SEED
) -> Column:
    """Build the :func:`stratified_split` expression.

    It depends only on the key and label, so it can be applied to any DataFrame of the same records.
    """
    return _build_split_expr(
        df, key, column(label), count_classes(df, label), test_share, seed
    )


def random_split(
    df: DataFrame, key: str, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for ``test_share`` of the rows (rounded up), else 'train'."""
    return df.withColumn(
        "split", _build_split_expr(df, key, lit(0), {0: df.count()}, test_share, seed)
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, which is null for unlabelled rows.

    Fold sizes differ by at most one row, both per class and overall.
    """
    sizes = compute_fold_sizes(count_classes(df, label), n_folds)
    return df.withColumn(
        "fold", _assign_split_index(df, _lot("fold", key, seed), column(label), sizes)
    )


def stratified_sample(
    df: DataFrame, key: str, label: str, max_rows: int, seed: int = SEED
) -> tuple[DataFrame, ClassCounts]:
    """Return a stratified sample of up to ``max_rows`` rows of labelled data, and its class counts.

    Every class keeps at least one row, deducted from the largest quota. The sample exceeds
    ``max_rows`` if there are more classes than that.
    """
    counts = count_classes(df, label)
    total = sum(counts.values())
    if total <= max_rows:
        return df, counts
    quotas = allocate_proportional_quotas(counts, Fraction(max_rows, total))
    for rare_class in [c for c, n in quotas.items() if not n]:
        largest_class = max(quotas, key=quotas.get)
        quotas |= {largest_class: max(quotas[largest_class] - 1, 1), rare_class: 1}
    sizes = {c: [quotas[c], n - quotas[c]] for c, n in counts.items()}
    is_sampled = (
        _assign_split_index(df, _lot("fit", key, seed), column(label), sizes) == 0
    )
    return df.filter(is_sampled), quotas


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Return a deterministic uniform sample of ``n`` rows, numbered from 1 in ``sample_no``."""
    return top_k_rows(df, [_lot("sample", key, seed), column(key)], n, "sample_no")


def split_sizes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the training, test and unlabelled rows of a DataFrame with a ``split`` column."""
    split = col("split")
    return df.groupBy(*by).agg(
        count_if(split == TRAIN).alias("n_train"),
        count_if(split == TEST).alias("n_test"),
        count_if(split.isNull()).alias("n_unlabelled"),
    )


def count_classes(df: DataFrame, label: str) -> dict[Hashable, int]:
    """Return the row count per class, sorted by class. Null labels are excluded."""
    counts_df = df.filter(column(label).isNotNull()).groupBy(column(label)).count()
    rows = limits.CLASS_LIMIT.collect(counts_df, f"classes in '{label}'")
    return dict(sorted(map(tuple, rows)))


def allocate_proportional_quotas(
    counts: ClassCounts, share: float | Fraction
) -> dict[Hashable, int]:
    """Allocate ``share`` of all rows (rounded up) by largest remainder; ties go to lower labels."""
    total = sum(counts.values())
    if not total:
        return dict.fromkeys(counts, 0)
    # Use exact arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
    sample_size = math.ceil(Fraction(str(share)) * total)
    quotas = {label: sample_size * n // total for label, n in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(sample_size * counts[label] % total), label)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def compute_fold_sizes(counts: ClassCounts, n_folds: int) -> dict[Hashable, list[int]]:
    """Compute per-class fold sizes round-robin, continuing the rotation from class to class."""
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, not {n_folds}.")
    sizes, n_assigned = {}, 0
    for label, n in counts.items():
        base_size, remainder = divmod(n, n_folds)
        sizes[label] = [
            base_size + ((fold - n_assigned) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        n_assigned += n
    return sizes


def _lot(salt: str, key: str, seed: int) -> Column:
    """Hash the key with a seed and salt. The salt keeps folds independent of the train/test split."""
    return xxhash64(lit(f"{salt}:{seed}"), column(key))


def _build_split_expr(
    df: DataFrame,
    key: str,
    stratum: Column,
    counts: ClassCounts,
    test_share: float,
    seed: int,
) -> Column:
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    quotas = allocate_proportional_quotas(counts, test_share)
    sizes = {label: [quotas[label], n - quotas[label]] for label, n in counts.items()}
    split_index = _assign_split_index(df, _lot("split", key, seed), stratum, sizes)
    return get(lit([TEST, TRAIN]), split_index)


def _assign_split_index(
    df: DataFrame,
    row_hash: Column,
    stratum: Column,
    sizes: Mapping[Hashable, Sequence[int]],
) -> Column:
    """Return each row's zero-based split index, given the split sizes for each class."""
    boundaries = {
        label: list(accumulate(class_sizes[:-1]))
        for label, class_sizes in sizes.items()
    }
    cut_points = [
        (c, rank, sum(sizes[c]))
        for c, ranks in boundaries.items()
        for rank in set(ranks)
        if rank
    ]
    cutoffs = _find_hashes_at_ranks(
        df.select(stratum.alias("stratum"), row_hash.alias("lot")), cut_points
    )

    def build_index_expr(label: Hashable) -> Column:
        above_cutoff = (
            (row_hash > cutoffs[label, rank]).cast("int")
            for rank in boundaries[label]
            if rank
        )
        return sum(above_cutoff, lit(boundaries[label].count(0)))

    index_exprs = (when(stratum == label, build_index_expr(label)) for label in sizes)
    return coalesce(*index_exprs, lit(None).cast("int"))


def _find_hashes_at_ranks(
    hashes_df: DataFrame,
    cut_points: Sequence[tuple[Hashable, int, int]],
    margin: int = BAND_MARGIN,
) -> dict[tuple[Hashable, int], int]:
    """For each (class, rank, class size), find the hash at that rank within the class."""
    if not cut_points:
        return {}
    bounds = [_estimate_hash_bounds(rank, n, margin) for _, rank, n in cut_points]
    cut_ids_by_class: dict[Hashable, list[int]] = {}
    for i, (label, _, _) in enumerate(cut_points):
        cut_ids_by_class.setdefault(label, []).append(i)

    row_hash, cut_id = col("lot"), col("cut")
    class_cut_ids = coalesce(
        *(when(col("stratum") == c, lit(ids)) for c, ids in cut_ids_by_class.items())
    )
    low, high = (lit(list(edges))[cut_id] for edges in zip(*bounds))
    # Hashes below the lower bound collapse into a single null group, which sorts first.
    counts_df = (
        hashes_df.select(row_hash, explode(class_cut_ids).alias("cut"))
        .filter(row_hash <= high)
        .groupBy(cut_id, when(row_hash >= low, row_hash).alias("lot"))
        .count()
    )
    rank = lit([rank for _, rank, _ in cut_points])[cut_id]
    running_count = col("n_so_far")
    matches_df = add_running_totals(counts_df, ["cut"], ["lot"], n=col("count")).filter(
        row_hash.isNotNull()
        & (running_count >= rank)
        & (running_count - col("count") < rank)
    )
    cutoffs = {cut_points[row.cut][:2]: row.lot for row in matches_df.collect()}

    missing_ids = [
        i for i, cut_point in enumerate(cut_points) if cut_point[:2] not in cutoffs
    ]
    if any(bounds[i] == (LOWEST_LOT, HIGHEST_LOT) for i in missing_ids):
        raise RuntimeError("The table changed while it was being split.")
    return cutoffs | _find_hashes_at_ranks(
        hashes_df, [cut_points[i] for i in missing_ids], margin * 32
    )


def _estimate_hash_bounds(rank: int, n: int, margin: int) -> tuple[int, int]:
    half_width = margin * (math.isqrt(n) + 1)
    low, high = (
        LOWEST_LOT + 2**64 * edge // n
        for edge in (rank - half_width, rank + half_width)
    )
    return max(low, LOWEST_LOT), min(high, HIGHEST_LOT)
