"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Unpack ``row``; each result column replaces the column of the same name or is appended."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
