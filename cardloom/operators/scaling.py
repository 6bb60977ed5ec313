"""Standard and min-max scalers, fitted in one pass and applied as a projection.

The ``pyspark.ml`` scalers divide by the sample standard deviation, map a constant column to 0.5
and reject nulls. These use the population standard deviation, map a constant column to 0 and
preserve missing values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from cardloom.functions.values import column, null_if_non_finite
from cardloom.operators.cleaning import (
    deduplicate_by_content,
    drop_incomplete,
    numeric_columns,
    non_finite_to_null,
)
from cardloom.operators.reshape import unpivot_numeric


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales by each column's min and max; both are ``None`` if it had no finite values."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        """Compute the min and max of each column's finite values."""
        return cls(
            _collect_column_stats(
                df, columns, F.min("column_value"), F.max("column_value")
            )
        )

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale ``df`` with the fitted ranges. Out-of-range values are not clipped."""
        return df.withColumns(
            {
                name
                + suffix: min_max_scale(
                    null_if_non_finite(column(name)),
                    _double_literal(low),
                    _double_literal(high),
                )
                for name, (low, high) in self.ranges.items()
            }
        )


@dataclass(frozen=True)
class StandardScaler:
    """Scales by each column's mean and stddev; both are ``None`` if it had no finite values."""

    moments: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "StandardScaler":
        """Compute the mean and population standard deviation of each column's finite values."""
        value = col("column_value")
        # Floating-point error can give a constant column a tiny stddev, so also check min == max.
        is_constant = (F.min(value) == F.max(value)) | (stddev_pop(value) == 0)
        mean = when(is_constant, F.min(value)).otherwise(avg(value))
        stddev = when(is_constant, 1.0).otherwise(stddev_pop(value))
        return cls(_collect_column_stats(df, columns, mean, stddev))

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Standardise ``df`` with the fitted means and standard deviations."""
        return df.withColumns(
            {
                name
                + suffix: (null_if_non_finite(column(name)) - _double_literal(mean))
                / _double_literal(stddev)
                for name, (mean, stddev) in self.moments.items()
            }
        )


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Return ``(value - low) / (high - low)``, treating a range of 0 as 1."""
    return (
        when(high == low, value - low)
        .when(high - low < math.inf, (value - low) / (high - low))
        .otherwise((value / 2 - low / 2) / (high / 2 - low / 2))
    )


def clean_and_scale(df: DataFrame, key: str) -> DataFrame:
    """Drop incomplete and duplicate rows, then scale the numeric columns except ``key`` to [0, 1].

    Standardising first is unnecessary, as min-max scaling is invariant to shifting and rescaling.
    Duplicates do not affect the min or max, so the scaler is fitted before deduplication.
    """
    numeric_cols = numeric_columns(df, exclude=[key])
    complete_df = drop_incomplete(non_finite_to_null(df))
    return MinMaxScaler.fit(complete_df, numeric_cols).apply(
        deduplicate_by_content(complete_df, key).drop("n_copies")
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def _collect_column_stats(
    df: DataFrame, columns: Sequence[str], first_agg: Column, second_agg: Column
) -> dict:
    rows = (
        unpivot_numeric(df, columns)
        .groupBy("column_no")
        .agg(first_agg, second_agg)
        .collect()
    )
    stats_by_index = {index: (a, b) for index, a, b in rows}
    return {
        name: stats_by_index.get(index, (None, None))
        for index, name in enumerate(columns)
    }
