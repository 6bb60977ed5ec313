"""Column-level data profiling and the data quality alerts derived from it."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    avg,
    btrim,
    col,
    count_if,
    desc,
    inline,
    isnull,
    least,
    length,
    lit,
    posexplode,
    row_number,
    size,
    stddev_samp,
    struct,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from cardloom.functions.values import column, map_values, null_if_missing, quoted
from cardloom.operators.cleaning import (
    columns_with_prefix,
    missing_to_null,
    numeric_columns,
    non_finite_to_null,
    text_columns,
)
from cardloom.operators.distribution import Distribution
from cardloom.operators.reshape import (
    column_name,
    count_matches_per_column,
    unpivot_numeric,
    unpivot_text,
    add_placeholder_cells,
)

REPORT_COUNTS = ("n_rows", "n_missing", "n_distinct", "top_count", "n_zeros")
REPORT_STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


@dataclass(frozen=True)
class AlertThresholds:
    """Row-share and correlation thresholds that trigger profile alerts."""

    missing: float = 0.01
    zeros: float = 0.01
    imbalance: float = 0.05
    correlation: float = 0.75


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, NaN and empty-string values in each column."""
    schema = df.schema
    counts = array(
        *(F.count(null_if_missing(column(n), schema[n].dataType)) for n in columns)
    )
    totals = df.agg(F.count("*").alias("n_rows"), counts.alias("counts"))
    n_missing = col("n_rows") - col("n_values")
    return totals.select(
        "n_rows", posexplode("counts").alias("column_no", "n_values")
    ).select(
        column_name(columns),
        "n_rows",
        n_missing.alias("n_missing"),
        _percent_of_rows(n_missing).alias("missing_pct"),
    )


def zero_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of rows that are exactly 0 in each column."""
    n_zeros = col("n_matches")
    return count_matches_per_column(df, columns, 0).select(
        "column_name",
        n_zeros.alias("n_zeros"),
        _percent_of_rows(n_zeros).alias("zero_pct"),
    )


def imbalance_profile(
    df: DataFrame, columns: Sequence[str], rare_pct: float = 5.0
) -> DataFrame:
    """Rank indicator columns from rarest to most common, flagging those below ``rare_pct``."""
    n_ones = col("n_matches")
    # An unpartitioned window is safe here: it holds one row per column, regardless of table size.
    rarest_first = Window.orderBy(n_ones, "column_name")
    return count_matches_per_column(df, columns, 1).select(
        "column_name",
        n_ones.alias("n_ones"),
        _percent_of_rows(n_ones).alias("ones_pct"),
        (_percent_of_rows(n_ones) < rare_pct).alias("is_rare"),
        row_number().over(rarest_first).alias("sort_no"),
    )


def indicator_totals_by_prefix(df: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Count the ones in each indicator column and rank it among columns with the same prefix."""
    prefix_by_column = columns_with_prefix(df.columns, prefixes)
    name = col("column_name")
    prefix = map_values(name, prefix_by_column) if prefix_by_column else lit("")
    totals = count_matches_per_column(df, list(prefix_by_column), 1).select(
        btrim(prefix, lit("_")).alias("family"),
        substr(name, length(prefix) + 1).alias("trait"),
        col("n_matches").alias("n_rows"),
    )
    most_common_first = Window.partitionBy("family").orderBy(desc("n_rows"), "trait")
    return totals.withColumn("sort_no", row_number().over(most_common_first))


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count, top frequency and max text length of columns of any type."""
    value = col("column_value")
    n_rows = col("n_rows")
    n_non_null = when(value.isNotNull(), n_rows).otherwise(0)
    return (
        add_placeholder_cells(unpivot_text(df, columns), columns)
        .groupBy("column_no", value)
        .agg(F.sum(n_rows).alias("n_rows"))
        .groupBy(column_name(columns))
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_non_null).alias("n_values"),
            F.sum(n_rows - n_non_null).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            F.max(n_non_null).alias("top_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def moment_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max of numeric columns.

    Also supports streaming DataFrames.
    """
    value = col("column_value")
    moments = (
        unpivot_numeric(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            count_if(value == 0).alias("n_zeros"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    return moments.select(column_name(columns), *moments.columns[1:])


def profile_report(
    df: DataFrame,
    indicators: Sequence[str] = (),
    distribution: Distribution | None = None,
) -> DataFrame:
    """Return one row of summary statistics for each numeric and text column.

    Pass ``distribution`` to reuse an existing distribution of the numeric columns.
    """
    distribution = distribution or Distribution(df, numeric_columns(df))
    kind = when(_column_name_in(indicators), "indicator").otherwise("numeric")
    text_stats = distinct_profile(df, text_columns(df)).withColumn("kind", lit("text"))
    report = (
        distribution.summary()
        .withColumn("kind", kind)
        .unionByName(text_stats, allowMissingColumns=True)
    )
    return report.select(
        "column_name", "kind", *REPORT_COUNTS, *REPORT_STATISTICS, "max_length"
    )


def profile_overview(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, columns, missing cells and duplicate rows."""
    n_copies = col("_copies")
    n_missing = size(
        array_remove(array(*(isnull(quoted(n)) for n in df.columns)), False)
    )
    grouped = missing_to_null(non_finite_to_null(df)).groupBy(*map(quoted, df.columns))
    return grouped.agg(F.count("*").alias("_copies")).agg(
        zeroifnull(F.sum(n_copies)).alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        zeroifnull(F.sum(n_copies * n_missing)).alias("n_missing_cells"),
        zeroifnull(F.sum(n_copies - 1)).alias("n_repeated_rows"),
    )


def profile_alerts(
    df: DataFrame,
    correlations: DataFrame,
    indicators: Sequence[str] = (),
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per column and triggered alert, with the ``measure`` that triggered it."""
    n_rows = col("n_rows")
    n_missing = col("n_missing")
    n_zeros = col("n_zeros")
    missing_share, zero_share, minority_share = (
        try_divide(count, n_rows)
        for count in (n_missing, n_zeros, least(n_zeros, n_rows - n_missing - n_zeros))
    )
    is_indicator = _column_name_in(indicators)
    checks = {
        "missing": (missing_share, missing_share > thresholds.missing),
        "zeros": (zero_share, ~is_indicator & (zero_share > thresholds.zeros)),
        "constant": (lit(1.0), col("is_constant")),
        "imbalance": (
            minority_share,
            is_indicator
            & (minority_share > 0)
            & (minority_share < thresholds.imbalance),
        ),
    }
    alerts = (
        when(condition, struct(lit(name).alias("alert"), measure.alias("measure")))
        for name, (measure, condition) in checks.items()
    )
    column_alerts = _compute_alert_stats(df).select(
        "column_name", inline(array_compact(array(*alerts)))
    )
    correlation_alerts = (
        correlations.filter(col("column_a") != col("column_b"))
        .filter(F.abs("correlation") >= thresholds.correlation)
        .groupBy(col("column_a").alias("column_name"))
        .agg(
            lit("high_correlation").alias("alert"),
            F.max(F.abs("correlation")).alias("measure"),
        )
    )
    return column_alerts.unionByName(correlation_alerts)


def _compute_alert_stats(df: DataFrame) -> DataFrame:
    """Compute the per-column statistics used by the alerts.

    Constant columns are detected by min == max, which avoids shuffling distinct values.
    """
    text_cols = text_columns(df)
    numeric_stats = moment_profile(df, numeric_columns(df)).withColumn(
        "is_constant", col("min_value") == col("max_value")
    )
    if not text_cols:
        return numeric_stats

    def build_stats(name: str, value: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
            (F.min(value) == F.max(value)).alias("is_constant"),
        )

    text_df = missing_to_null(df.select(*map(quoted, text_cols)))
    text_stats = text_df.agg(
        array(*(build_stats(name, column(name)) for name in text_cols)).alias("facts")
    )
    return numeric_stats.unionByName(
        text_stats.select(inline("facts")), allowMissingColumns=True
    )


def _column_name_in(names: Sequence[str]) -> Column:
    return col("column_name").isin(list(names))


def _percent_of_rows(count: Column) -> Column:
    return try_divide(100.0 * count, col("n_rows"))
