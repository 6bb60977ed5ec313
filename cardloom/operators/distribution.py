"""Exact statistics of numeric columns, computed from a single frequency table.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here the rows are
first aggregated to (value, count) pairs, which are then ranked by a distributed running total. This
is exact at any cardinality, and one scan is reused for summaries, box plots, value counts and
histograms.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, sqrt, try_divide, when

from cardloom.errors import HighCardinalityError
from cardloom.functions.values import truncate_toward_zero
from cardloom.operators.joins import join_lookup
from cardloom.operators.ranking import add_running_totals
from cardloom.operators.reshape import (
    column_name,
    unpivot_numeric,
    add_placeholder_cells,
)
from cardloom.workspace import stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


class Distribution:
    """Frequency distribution of numeric columns, optionally grouped by the ``by`` columns.

    The constructor scans the table once. Null, NaN and infinite values are treated as missing.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()):
        long_df = unpivot_numeric(df, columns, keep=by)
        long_df = (
            long_df.withColumn("n_rows", lit(1))
            if by
            else add_placeholder_cells(long_df, columns)
        )
        self._group = [*by, "column_name"]
        self._frequencies = stage(
            long_df.groupBy(*by, "column_no", "column_value")
            .agg(F.sum("n_rows").alias("n_rows"))
            .select(*by, column_name(columns), "column_value", "n_rows")
        )

    def value_counts(self, columns: Sequence[str]) -> DataFrame:
        """Return ``n_rows`` for each non-missing ``column_value`` in the given columns."""
        return _filter_by_column_names(self._frequencies.rows, columns).filter(
            col("column_value").isNotNull()
        )

    def summary(self) -> DataFrame:
        """Compute each column's counts, mean, sample standard deviation, min, max and quartiles."""
        value = col("column_value")
        n_rows = col("n_rows")
        n_values = F.max("values_total")
        mean = try_divide("sum_total", "values_total")
        sum_of_squares = F.sum(n_rows * F.pow(value - mean, 2))
        return self._ranked.groupBy(*self._group).agg(
            F.sum(n_rows).alias("n_rows"),
            n_values.alias("n_values"),
            (F.sum(n_rows) - n_values).alias("n_missing"),
            count(value).alias("n_distinct"),
            F.max(when(value.isNotNull(), n_rows).otherwise(0)).alias("top_count"),
            F.sum(when(value == 0, n_rows).otherwise(0)).alias("n_zeros"),
            F.max(mean).alias("mean"),
            when(n_values > 1, sqrt(sum_of_squares / (n_values - 1))).alias("std"),
            F.min(value).alias("min_value"),
            *(_quantile(p).alias(name) for name, p in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )

    def fences(self) -> DataFrame:
        """Compute each column's quartiles and the Tukey fences used to detect outliers."""
        quartiles = (_quantile(p).alias(name) for name, p in QUARTILES.items())
        q1, q3 = col("q1"), col("q3")
        margin = IQR_MULTIPLIER * (q3 - q1)
        return (
            self._ranked.groupBy(*self._group)
            .agg(*quartiles)
            .withColumns({"lower_fence": q1 - margin, "upper_fence": q3 + margin})
        )

    def boxplots(self, columns: Sequence[str]) -> DataFrame:
        """Compute quartiles, whiskers and outlier counts. A value on a fence is not an outlier."""
        value = col("column_value")
        n_rows = col("n_rows")
        is_low = value < col("lower_fence")
        is_high = value > col("upper_fence")
        inlier_value = when(~is_low & ~is_high, value)
        with_fences = join_lookup(
            _filter_by_column_names(self._ranked, columns), self.fences(), self._group
        )
        return with_fences.groupBy(*self._group).agg(
            F.max("values_total").alias("n_values"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(is_low, n_rows).otherwise(0)).alias("n_low_outliers"),
            F.sum(when(is_high, n_rows).otherwise(0)).alias("n_high_outliers"),
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        value = col("column_value")
        n_rows = col("n_rows")
        measures = {"values": when(value.isNotNull(), n_rows), "sum": value * n_rows}
        return add_running_totals(
            self._frequencies, self._group, ["column_value"], **measures
        )


def find_outliers(
    df: DataFrame, key: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the values strictly outside the Tukey fences of their column and group."""
    fences = Distribution(df, columns, by).fences().drop(*QUARTILES)
    long_df = unpivot_numeric(df, columns, keep=[key, *by])
    long_df = long_df.select(key, column_name(columns), *by, "column_value")
    is_inlier = col("column_value").between(col("lower_fence"), col("upper_fence"))
    return join_lookup(long_df, fences, [*by, "column_name"], "inner").filter(
        ~is_inlier
    )


def build_histogram(
    counts: DataFrame, first_edge: float, n_bins: int, width: float = 1.0
) -> DataFrame:
    """Aggregate value counts into equal-width bins that include their lower edge.

    No value may be below ``first_edge``. Empty bins are included in the result.
    """
    if n_bins >= 2**31:
        raise HighCardinalityError(
            f"{n_bins} bins from {first_edge} on cannot be numbered as ints."
        )

    def bin_edge(bin_no: Column) -> Column:
        return first_edge + bin_no * width

    # Rounding can make the quotient off by one near an edge, so correct it against the bin edges.
    value = col("column_value")
    estimated_bin = truncate_toward_zero((value - first_edge) / width)
    correction = (
        when(value < bin_edge(estimated_bin), -1)
        .when(value >= bin_edge(estimated_bin + 1), 1)
        .otherwise(0)
    )
    bins = counts.select((estimated_bin + correction).alias("bin_no"), "n_rows")
    all_bins = counts.sparkSession.range(n_bins)
    bins = bins.union(all_bins.select(col("id").cast("double"), lit(0)))
    bin_no = col("bin_no")
    return (
        bins.groupBy(bin_no)
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            bin_no.cast("int").alias("bin_no"),
            bin_edge(bin_no).alias("lower_edge"),
            bin_edge(bin_no + 1).alias("upper_edge"),
            "n_rows",
        )
    )


def _filter_by_column_names(
    frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return frequencies.filter(col("column_name").isin(*columns))


def _quantile(p: float) -> Column:
    """Interpolate linearly at zero-based position p * (n - 1) of the sorted values."""
    position = p * (col("values_total") - 1)
    lower, upper = (
        F.min(when(col("values_so_far") > index, col("column_value")))
        for index in (floor(position), ceil(position))
    )
    return lower + F.max(position % 1) * (upper - lower)
