"""Unpivot columns to long format, so that a statistic is defined once and computed in one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    lit,
    posexplode,
)

from cardloom.functions.values import (
    column,
    null_if_non_finite,
    null_if_missing,
    quoted,
)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``column_no`` and ``column_value``, a finite double or null."""
    cells = array(*map(quoted, columns)).cast("array<double>")
    unpivoted_df = df.select(
        *keep, posexplode(cells).alias("column_no", "column_value")
    )
    return unpivoted_df.withColumn(
        "column_value", null_if_non_finite(col("column_value"))
    )


def unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell: ``column_no`` and ``column_value``, a string or null if missing."""
    schema = df.schema
    cells = array(
        *(
            null_if_missing(column(n), schema[n].dataType).cast("string")
            for n in columns
        )
    )
    return df.select(
        posexplode(cells.cast("array<string>")).alias("column_no", "column_value")
    )


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return (
        lit(list(columns)).cast("array<string>")[col("column_no")].alias("column_name")
    )


def add_placeholder_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``n_rows`` weight of 1 to each cell, and append a null cell of weight 0 per column.

    This ensures that every column appears in a report even when the table is empty.
    """
    placeholders = cells.sparkSession.range(0, len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column_no"), lit(0).alias("n_rows")
    )
    return cells.withColumn("n_rows", lit(1)).unionByName(
        placeholders, allowMissingColumns=True
    )


def count_matches_per_column(
    df: DataFrame, columns: Sequence[str], value: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows equal to ``value`` (``n_matches``) and all rows (``n_rows``) per column and group."""
    match_value = lit(value)
    counts = array(
        *(count_if(equal_null(column(name), match_value)) for name in columns)
    )
    totals = df.groupBy(*by).agg(
        count("*").alias("n_rows"), counts.cast("array<bigint>").alias("all")
    )
    unpivoted_df = totals.select(
        *by, "n_rows", posexplode("all").alias("column_no", "n_matches")
    )
    return unpivoted_df.select(*by, column_name(columns), "n_matches", "n_rows")
