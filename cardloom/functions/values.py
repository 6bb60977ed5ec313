"""Helpers for column names, null and non-finite values, and value mapping."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnan,
    lit,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name; required when names are derived from data."""
    return col(quoted(name))


def make_unique_names(
    names: Iterable[str], fold: Callable[[str], str] = str.lower
) -> list[str]:
    """Resolve name collisions by appending ``__2``, ``__3``, and so on.

    Names are compared case-insensitively by default, as they are in Spark.
    """
    unique_names = {}
    for base_name in names:
        name, suffix = base_name, 1
        while fold(name) in unique_names:
            suffix += 1
            name = f"{base_name}__{suffix}"
        unique_names[fold(name)] = name
    return list(unique_names.values())


def null_if_non_finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinity with null."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return when(F.abs(number) < math.inf, number)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def default_if_null(value: Column, default: object) -> Column:
    """Replace null with ``default``."""
    return coalesce(value, lit(default))


def null_if_missing(value: Column, data_type: DataType) -> Column:
    """Normalize missing values (NaN, empty strings) to null."""
    if isinstance(data_type, StringType):
        return null_if_empty(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same string representation.
        return when(~isnan(value), value + 0.0)
    return value


def truncate_toward_zero(number: Column) -> Column:
    """Truncate toward zero. The result stays a double, so large values cannot overflow."""
    return number - number % 1


def map_values(value: Column, mapping: Mapping[object, object]) -> Column:
    """Look up a value in a static mapping; null if it is not found."""
    key_value_literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*key_value_literals), value)


def to_cell_text(value: Column, data_type: DataType) -> Column:
    """Format as spreadsheet-safe text: '' for null, NaN and infinity, and JSON for nested types."""
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif isinstance(data_type, (DoubleType, FloatType)):
        value = null_if_non_finite(value)
    return default_if_null(value.cast("string"), "")
