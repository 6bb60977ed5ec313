"""Pearson correlations among a few numeric columns and any number of sparse binary indicators.

Each row lists only its active indicators (value 1), so no dense matrix is built. Co-occurrences are
counted only for pairs that share a row. For a disjoint pair (one that never co-occurs), the
correlation follows from the counts alone: it is the negative square root of the product of their
odds. An indicator's strongest disjoint pair is therefore with the most frequent indicator it never
co-occurs with, which avoids enumerating all disjoint pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from cardloom.functions.values import column, null_if_non_finite
from cardloom.operators.correlation import pearson_matrix
from cardloom.operators.ranking import add_row_numbers
from cardloom.workspace import checkpoint, stage

# Longer arrays are split into tiles of this size to distribute pair generation across tasks.
TILE = 128
# Keeps a correlation exactly at the threshold from being dropped by floating-point error.
ROUNDING_TOLERANCE = 1e-12


class SparseCorrelation:
    """Pairwise correlations of ``numeric_columns`` and the indicators in ``active_indicators``.

    ``active_indicators`` is an array of names, which must differ from the numeric column names;
    nulls and duplicates are ignored. As in :func:`pearson_matrix`, each pair uses the rows where
    both values are finite, and its correlation is undefined if either is constant on those rows.
    """

    def __init__(
        self, df: DataFrame, numeric_columns: Sequence[str], active_indicators: Column
    ):
        values = [
            null_if_non_finite(column(name)).alias(f"value_{i}")
            for i, name in enumerate(numeric_columns)
        ]
        input_df = df.select(
            *values, array_distinct(array_compact(active_indicators)).alias("ones")
        )
        self.n_rows, *moments = input_df.select(
            count("*"), *map(_moments, input_df.columns[:-1])
        ).first()

        correlation_structs = [
            struct(
                lit(name).alias("b"),
                _indicator_correlation(value, *stats).alias("correlation"),
            )
            for name, value, stats in zip(numeric_columns, input_df.columns, moments)
        ]
        correlations = array(*correlation_structs).cast(
            "array<struct<b: string, correlation: double>>"
        )
        grouped = input_df.withColumn("a", explode("ones")).groupBy("a")
        self._totals = checkpoint(
            grouped.agg(count("*").alias("n"), correlations.alias("measures"))
        )
        non_constant_df = (
            self.counts()
            .withColumn("n_zeros", self.n_rows - col("n"))
            .filter("n_zeros > 0")
        )
        self._ranked = stage(
            add_row_numbers(non_constant_df, [], ["n_zeros", "name"], "rank")
        )

        cooccurring_df = _count_cooccurrences(input_df.select("ones")).join(
            self._side("a"), "a"
        )
        self._together = checkpoint(cooccurring_df.join(self._side("b"), "b"))
        self._measured = self._totals.select("a", inline("measures"))
        if numeric_columns:
            matrix_df = (
                pearson_matrix(df, numeric_columns)
                .filter("column_a < column_b")
                .drop("n_pairs")
            )
            self._measured = self._measured.union(checkpoint(matrix_df))

    def counts(self) -> DataFrame:
        """Return the ``name`` and row count ``n`` of each observed indicator."""
        return self._totals.selectExpr("a AS name", "n")

    def strongest(self) -> DataFrame:
        """Return the maximum absolute correlation for each ``name`` that has a defined one."""
        excluded_df = _symmetrize_pairs(self._together, "rank_a", "rank_b").toDF(
            "rank_a", "rank_b"
        )
        excluded_df = excluded_df.union(
            self._ranked.rows.selectExpr("rank", "explode(array(0L, rank))")
        )
        # The lowest disjoint rank directly follows an excluded one: 0, its own or a co-occurring rank.
        candidates_df = excluded_df.withColumn("rank_b", col("rank_b") + 1).join(
            excluded_df, excluded_df.columns, "anti"
        )
        disjoint_df = candidates_df.groupBy("rank_a").agg(
            F.min("rank_b").alias("rank_b")
        )
        pairs_df = self._listed().union(self._apart(disjoint_df)).dropna()
        exploded_df = pairs_df.select(
            explode(array("a", "b")).alias("name"), "correlation"
        )
        return exploded_df.groupBy("name").agg(
            F.max(F.abs("correlation")).alias("max_correlation")
        )

    def strong_pairs(self, threshold: float) -> DataFrame:
        """Return unique pairs ``a``, ``b`` with an absolute ``correlation`` of at least ``threshold``."""
        threshold -= ROUNDING_TOLERANCE
        # A disjoint pair can only qualify if its more frequent indicator has odds >= threshold.
        # The average number of active indicators per row limits how many can be that frequent.
        n_frequent = self._ranked.rows.filter(
            col("n") >= threshold * col("n_zeros")
        ).count()
        max_rank = least(col("rank") - 1, lit(n_frequent))
        candidates_df = self._ranked.rows.select(
            "rank", explode(sequence(lit(0), max_rank))
        )
        cooccurring_df = _symmetrize_pairs(self._together, "rank_a", "rank_b").toDF(
            "rank_a", "rank_b"
        )
        disjoint_df = (
            candidates_df.toDF(*cooccurring_df.columns)
            .filter("rank_b > 0")
            .join(cooccurring_df, cooccurring_df.columns, "anti")
        )
        return (
            self._listed()
            .union(self._apart(disjoint_df))
            .filter(F.abs("correlation") >= threshold)
        )

    def _side(self, side: str) -> DataFrame:
        stat_exprs = (f"{name} AS {name}_{side}" for name in ("n", "n_zeros", "rank"))
        return self._ranked.for_join().selectExpr(f"name AS {side}", *stat_exprs)

    def _listed(self) -> DataFrame:
        return self._measured.union(
            self._together.select("a", "b", self._phi(col("n_both")))
        )

    def _apart(self, rank_pairs_df: DataFrame) -> DataFrame:
        pairs_df = rank_pairs_df.join(self._side("a"), "rank_a").join(
            self._side("b"), "rank_b"
        )
        return pairs_df.select("a", "b", self._phi(lit(0)))

    def _phi(self, n_both: Column) -> Column:
        n_a = col("n_a").cast("double")
        n_b = col("n_b").cast("double")
        denominator = sqrt(n_a * col("n_zeros_a") * n_b * col("n_zeros_b"))
        return _clamp_correlation(
            (n_both * float(self.n_rows) - n_a * n_b) / denominator
        ).alias("correlation")


def _moments(value: str) -> Column:
    sum_of_squares = when(F.min(value) < F.max(value), var_pop(value) * count(value))
    return struct(count(value), avg(value), sum_of_squares)


def _indicator_correlation(
    value: str, n: int, mean: float | None, sum_of_squares: float | None
) -> Column:
    """Build the point-biserial correlation of a numeric column, for rows grouped by indicator."""
    if not sum_of_squares:
        return lit(None).cast("double")
    n_ones = count(value).cast("double")
    denominator = sqrt(sum_of_squares * n_ones * (n - n_ones) / n)
    return _clamp_correlation(try_divide(F.sum(col(value) - mean), denominator))


def _clamp_correlation(r: Column) -> Column:
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def _symmetrize_pairs(pairs_df: DataFrame, first: str, second: str) -> DataFrame:
    return pairs_df.select(first, second).union(pairs_df.select(second, first))


def _count_cooccurrences(df: DataFrame) -> DataFrame:
    """Count co-occurrences (``n_both``) per pair ``a < b``. Short arrays skip the repartition."""
    is_long = size("ones") > TILE
    tile_starts = sequence(lit(1), size("ones"), lit(TILE))
    tiled_df = df.filter(is_long).select(
        transform(tile_starts, lambda first: F.slice("ones", first, TILE)).alias(
            "tiles"
        )
    )
    tile_pairs_df = tiled_df.select(explode("tiles").alias("left"), "tiles")
    tile_pairs_df = tile_pairs_df.select("left", explode("tiles").alias("right"))
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    array_pairs_df = tile_pairs_df.repartition(n_partitions).union(
        df.filter(~is_long).select("ones", "ones")
    )
    pairs_df = array_pairs_df.select(explode("left").alias("a"), "right").withColumn(
        "b", explode("right")
    )
    return pairs_df.filter("a < b").groupBy("a", "b").agg(count("*").alias("n_both"))
