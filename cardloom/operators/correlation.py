"""Correlation and association between columns.

Pearson correlations are pairwise complete: a missing value in a third column does not exclude a
row. ``pyspark.ml.stat.Correlation`` does not support this, and with SQL aggregates 41 columns would
need thousands of buffers per row. Instead, each task reduces its rows to centred moments with matrix
products, and Spark merges the moments per pair (Chan, Golub and LeVeque, 1979).

The columns are split into tiles, and each pair of tiles gets a scan that reads only its columns.
As a result, a task's matrices do not grow with the table width, and no input rows are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnan,
    isnull,
    lit,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cardloom.functions.values import quoted
from cardloom.operators.cleaning import all_finite
from cardloom.operators.ranking import add_running_totals
from cardloom.operators.reshape import count_matches_per_column, unpivot_numeric
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import CheckpointedTable, stage

MAX_COMMON_VALUES = 1_000
# The moment matrices for two tiles of this width take 32 MiB.
TILE_COLUMNS = 512
PAIR_MOMENTS_SCHEMA = (
    "a BIGINT, b BIGINT, n BIGINT, mean_a DOUBLE, mean_b DOUBLE, "
    "squares_a DOUBLE, squares_b DOUBLE, products DOUBLE"
)


def pearson_matrix(
    df: DataFrame, columns: Sequence[str], tile_columns: int = TILE_COLUMNS
) -> DataFrame:
    """Compute ``n_pairs`` and the Pearson ``correlation`` for every ordered pair of columns.

    The correlation is null when either column is constant on the rows where both are finite. Each
    column is scanned once per tile, so materialize ``df`` first if it is wider than ``tile_columns``.
    """
    k = len(columns)
    tiles = [
        range(k)[start : start + tile_columns]
        for start in range(0, k or 1, tile_columns)
    ]
    a, b, n = col("a"), col("b"), col("n")
    # A zero-count row for each pair keeps the matrix complete when the input is empty.
    empty_moments = (
        df.sparkSession.range(0, k, numPartitions=len(tiles))
        .toDF("a")
        .select(a, explode(sequence(a, lit(k - 1))).alias("b"), lit(0).alias("n"))
    )
    tile_pairs = combinations_with_replacement(tiles, 2)
    partial_moments = reduce(
        DataFrame.union,
        (_compute_tile_moments(df, columns, *pair) for pair in tile_pairs),
    )

    # Each column pair has one row per scan task.
    pair_window = Window.partitionBy(a, b)

    def mean_offset(mean_col: str) -> Column:
        return col(mean_col) - try_divide(
            F.sum(n * col(mean_col)).over(pair_window), F.sum(n).over(pair_window)
        )

    def root_sum_of_squares(side: str) -> Column:
        squares = col(f"squares_{side}")
        mean = col(f"mean_{side}")
        has_variance = (F.max(squares) > 0) | (F.min(mean) < F.max(mean))
        return when(has_variance, sqrt(F.sum(squares + n * F.pow(f"offset_{side}", 2))))

    cross_products = F.sum(col("products") + n * col("offset_a") * col("offset_b"))
    upper_triangle = (
        partial_moments.unionByName(empty_moments, allowMissingColumns=True)
        .withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy(a, b)
        .agg(
            F.sum(n).alias("n_pairs"),
            try_divide(
                cross_products, root_sum_of_squares("a") * root_sum_of_squares("b")
            ).alias("r"),
        )
    )
    r = col("r")
    names = lit(list(columns))
    order = col("order")
    correlation = (
        when(isnan(r), None).when((a == b) | (F.abs(r) > 1), signum(r)).otherwise(r)
    )
    ordered_pairs = array_distinct(array(array(a, b), array(b, a)))
    return upper_triangle.withColumn("order", explode(ordered_pairs)).select(
        names[order[0]].alias("column_a"),
        names[order[1]].alias("column_b"),
        "n_pairs",
        correlation.alias("correlation"),
    )


def spearman_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman rank correlations over the rows where all columns are finite.

    Ties get their mean rank. Ranks are computed on the distinct values and joined back, so the
    input rows are never sorted.
    """
    finite_df = df.filter(all_finite(df, columns)).select(*map(quoted, columns))
    frequencies = (
        unpivot_numeric(finite_df, columns).groupBy("column_no", "column_value").count()
    )
    mean_rank = col("n_so_far") - (col("count") - 1) / 2
    is_common = (col("count") * MAX_COMMON_VALUES >= col("n_total")).alias("is_common")
    ranks = stage(
        add_running_totals(
            frequencies, ["column_no"], ["column_value"], n=col("count")
        ).select("column_no", "column_value", mean_rank.alias("rank"), is_common)
    )
    ranked_df = finite_df.toDF(*(f"value_{i}" for i in range(len(columns))))
    for i in range(len(columns)):
        column_ranks = ranks.rows.filter(col("column_no") == i).drop("column_no")
        # One high-cardinality column must not force a shuffle join for the other columns.
        column_ranks = (
            replace(ranks, rows=column_ranks) if ranks.is_small else stage(column_ranks)
        )
        ranked_df = _join_ranks(ranked_df, f"value_{i}", column_ranks, f"rank_{i}")
    ranks_only_df = ranked_df.select(*(f"rank_{i}" for i in range(len(columns))))
    return pearson_matrix(ranks_only_df.toDF(*columns), columns).withColumnRenamed(
        "n_pairs", "n_rows"
    )


def strong_pairs(matrix: DataFrame, threshold: float) -> DataFrame:
    """Return the unordered pairs of distinct columns with absolute correlation >= ``threshold``."""
    return matrix.filter(
        (col("column_a") < col("column_b")) & (F.abs("correlation") >= threshold)
    ).select("column_a", "column_b", "correlation")


def find_correlated_groups(
    matrix: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Group the columns into connected components of strongly correlated pairs.

    The graph has one node per column regardless of row count, so it is processed on the driver.
    """
    groups = {name: {name} for name in columns}
    n_links = dict.fromkeys(columns, 0)
    for column_a, column_b, _ in strong_pairs(matrix, threshold).collect():
        n_links[column_a] += 1
        n_links[column_b] += 1
        merged = groups[column_a] | groups[column_b]
        groups.update(dict.fromkeys(merged, merged))
    return create_literal_df(
        matrix.sparkSession,
        [
            (name, min(group), len(group), n_links[name])
            for name, group in groups.items()
        ],
        "feature STRING, group_name STRING, group_size INT, n_links INT",
    )


def indicator_association(
    df: DataFrame, indicators: Sequence[str], label: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each 0/1 column against a class label."""
    class_counts = count_matches_per_column(
        df.filter(col(label).isNotNull()), indicators, 1, by=[label]
    )
    names_df = create_literal_df(
        df.sparkSession, [(name,) for name in indicators], "column_name STRING"
    )

    n_ones = col("n_matches")
    n_class = col("n_rows")
    positive_rate = col("share")
    column_window = Window.partitionBy("column_name")
    # For a binary column, a class's chi-square contributions for 0 and 1 sum to this single term.
    term = try_divide(
        F.pow(n_ones - n_class * positive_rate, 2),
        n_class * positive_rate * (1 - positive_rate),
    )
    is_defined = count(term) > 1
    return (
        class_counts.unionByName(names_df, allowMissingColumns=True)
        .withColumn(
            "share",
            F.sum(n_ones).over(column_window) / F.sum(n_class).over(column_window),
        )
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(n_class)).alias("n_rows"),
            when(is_defined, F.sum(term)).otherwise(0.0).alias("chi_square"),
            when(is_defined, count(term) - 1)
            .otherwise(0)
            .cast("int")
            .alias("degrees_of_freedom"),
            when(is_defined, sqrt(F.sum(term) / F.sum(n_class))).alias("cramers_v"),
        )
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices; entry [i, j] describes column i on rows where i and j are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_tile_moments(
    df: DataFrame, columns: Sequence[str], left: range, right: range
) -> DataFrame:
    """Compute per-partition moments for each pair of a ``left`` column and a ``right`` column."""
    column_indices = sorted({*left, *right})
    values_df = df.select(*(quoted(columns[i]) for i in column_indices))
    values_df = values_df.toDF(*(f"value_{i}" for i in column_indices))
    return values_df.mapInArrow(
        partial(_compute_partition_moments, left, right), PAIR_MOMENTS_SCHEMA
    )


def _compute_partition_moments(
    left: range, right: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_batch_moments(batch) for batch in batches if batch.num_rows
    )
    first = next(batch_moments, None)
    if first is not None:
        n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
        column_indices = np.union1d(left, right)
        a, b = np.nonzero(
            np.triu(n)
            * np.outer(np.isin(column_indices, left), np.isin(column_indices, right))
        )
        arrays = (
            n[a, b],
            mean[a, b],
            mean[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        )
        names = [field.split()[0] for field in PAIR_MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch([column_indices[a], column_indices[b], *arrays], names)


def _compute_batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.array(
        [c.to_numpy(zero_copy_only=False) for c in batch.columns], np.float64
    )
    is_finite = np.isfinite(values)
    values[~is_finite] = 0
    k, n_rows = values.shape

    mean, centred = _center_values(values, is_finite)
    products = centred @ centred.T
    moments = _Moments(
        np.full((k, k), n_rows),
        mean[:, None].repeat(k, axis=1),
        products.diagonal()[:, None].repeat(k, axis=1),
        products,
    )
    # If a column has missing values, each of its pairs is re-centred on that pair's complete rows.
    for j in np.flatnonzero(~is_finite.all(axis=1)):
        both_finite = is_finite & is_finite[j]
        moments.mean[:, j], centred_others = _center_values(values, both_finite)
        moments.mean[j, :], centred_j = _center_values(
            np.broadcast_to(values[j], values.shape), both_finite
        )
        moments.n[:, j] = moments.n[j, :] = both_finite.sum(axis=1)
        moments.squares[:, j] = np.einsum("ij,ij->i", centred_others, centred_others)
        moments.squares[j, :] = np.einsum("ij,ij->i", centred_j, centred_j)
        moments.products[:, j] = moments.products[j, :] = np.einsum(
            "ij,ij->i", centred_j, centred_others
        )
    return moments


def _center_values(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and deviations of the values selected by ``mask``.

    Shifting by an observed value first makes the deviations of a constant column exactly 0.
    """
    reference = values[np.arange(len(values)), mask.argmax(axis=1)] * mask.any(axis=1)
    shifted = (values - reference[:, None]) * mask
    shifted_mean = shifted.sum(axis=1) / np.maximum(mask.sum(axis=1), 1)
    return reference + shifted_mean, (shifted - shifted_mean[:, None]) * mask


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _Moments(
        n,
        left.mean + delta * weight,
        left.squares + right.squares + left.n * weight * delta * delta,
        left.products + right.products + left.n * weight * delta * delta.T,
    )


def _join_ranks(
    df: DataFrame, value_col: str, ranks: CheckpointedTable, rank_col: str
) -> DataFrame:
    """Add the rank of each value in ``value_col`` as ``rank_col``.

    If the rank table is large, the ranks of common values are broadcast, and their rows are salted
    to avoid skew in the join with the remaining ranks.
    """
    if ranks.is_small:
        return df.join(
            ranks.for_join().drop("is_common").toDF(value_col, rank_col), value_col
        )
    common_ranks = (
        ranks.rows.filter("is_common").drop("is_common").toDF(value_col, "_common")
    )
    rare_ranks = ranks.rows.filter("NOT is_common").selectExpr(
        "column_value", "rank", "0L"
    )
    salt = when(isnull("_common"), 0).otherwise(xxhash64(*df.columns))
    return (
        df.join(broadcast(common_ranks), value_col, "left")
        .withColumn("_salt", salt)
        .join(
            rare_ranks.toDF(value_col, rank_col, "_salt"), [value_col, "_salt"], "left"
        )
        .withColumn(rank_col, coalesce("_common", rank_col))
        .drop("_common", "_salt")
    )
