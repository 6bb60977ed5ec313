"""Column selection, rule-based row validation, missing-value handling and deduplication."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from cardloom.functions.text import as_decimal, as_integer
from cardloom.functions.values import (
    to_cell_text,
    column,
    null_if_non_finite,
    null_if_empty,
    default_if_null,
    null_if_missing,
    quoted,
)

# Named conditions that a valid row must satisfy, in evaluation order.
Rules = Mapping[str, Column]

FLOAT_TYPES = (DoubleType, FloatType)
# The types that can be inferred from text, from narrowest to widest.
CELL_TYPES = ("empty", "bigint", "double", "string")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def columns_with_prefix(
    columns: Iterable[str], prefixes: Iterable[str]
) -> dict[str, str]:
    """Map each column that starts with one of the prefixes to its longest matching prefix."""
    sorted_prefixes = sorted(prefixes, key=len)
    return {
        name: prefix
        for name in columns
        for prefix in sorted_prefixes
        if name.startswith(prefix)
    }


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that is false or null for a row, or null if all pass."""
    return coalesce(
        *(
            when(~default_if_null(condition, False), name)
            for name, condition in rules.items()
        )
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule, using plain filters to allow predicate pushdown."""
    for condition in rules.values():
        df = df.filter(condition)
    return df


def build_rule_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the input, dropped and output rows of each successive rule in a single pass."""
    is_valid = lit(True)
    n_in = count("*")
    steps = []
    for step_no, (name, condition) in enumerate(rules.items(), start=1):
        is_valid &= condition
        n_out = count_if(is_valid)
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(name).alias("step_name"),
                n_in.alias("n_in"),
                (n_in - n_out).alias("n_dropped"),
                n_out.alias("n_out"),
            )
        )
        n_in = n_out
    return df.agg(array(*steps).alias("steps")).select(inline("steps"))


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, so that missing values have one representation."""
    return df.withColumns(
        {f.name: null_if_missing(column(f.name), f.dataType) for f in df.schema}
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns(
        {
            name: null_if_non_finite(column(name))
            for name in _columns_of_type(df, FLOAT_TYPES)
        }
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(and_, (isnotnull(column(name)) for name in columns))


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether all of the given numeric columns are finite. The result is never null."""
    float_columns = set(_columns_of_type(df, FLOAT_TYPES))
    # Use one SQL expression for all non-float columns: with one expression per column, a wide
    # table takes seconds to plan.
    not_null_checks = [
        f"{quoted(name)} IS NOT NULL" for name in columns if name not in float_columns
    ]
    finite_checks = (
        null_if_non_finite(column(name)).isNotNull()
        for name in columns
        if name in float_columns
    )
    return reduce(and_, finite_checks, expr(" AND ".join(not_null_checks) or "true"))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``, which defaults to all columns."""
    return missing_to_null(df).filter(is_complete(columns or df.columns))


def deduplicate_by_content(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the lowest ``key`` and adding ``n_copies``.

    Missing values compare equal. Duplicates are partially aggregated before the shuffle.
    """
    content_columns = [column(name) for name in df.columns if name != key]
    aggregates = F.min(column(key)).alias(key), count("*").alias("n_copies")
    return (
        missing_to_null(df)
        .groupBy(*content_columns)
        .agg(*aggregates)
        .select(key, *content_columns, "n_copies")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming rows with the same key are identical. Supports streams.

    Spark deduplicates before the shuffle in batch queries but not in streaming ones. For a stream,
    each Arrow batch is deduplicated first, so that a frequently redelivered row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates([key])


def to_spreadsheet_cells(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Convert every column not in ``keep`` to non-null, spreadsheet-safe text."""
    fields = [field for field in df.schema if field.name not in keep]
    return df.withColumns(
        {f.name: to_cell_text(column(f.name), f.dataType) for f in fields}
    )


def cell_type_index(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can hold a cell."""
    return (
        when(null_if_empty(cell).isNull(), 0)
        .when(as_integer(cell).isNotNull(), 1)
        .when(as_decimal(cell).isNotNull(), 2)
        .otherwise(3)
    )


def infer_types(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast each string column to bigint or double if all its non-empty values parse as that type."""
    names = text_columns(df, exclude)
    if not names:
        return df
    type_indices = df.agg(
        *(F.max(cell_type_index(column(name))) for name in names)
    ).first()
    types = {name: CELL_TYPES[index or 0] for name, index in zip(names, type_indices)}
    numeric_types = {
        name: dtype for name, dtype in types.items() if dtype in ("bigint", "double")
    }
    return df.withColumns(
        {n: null_if_empty(column(n)).cast(dtype) for n, dtype in numeric_types.items()}
    )


def _columns_of_type(
    df: DataFrame, data_type: type | tuple, exclude: Collection[str] = ()
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]
