"""Helpers for array columns and the delimited strings that represent them in flat files."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    concat,
    concat_ws,
    split,
    substring_index,
    when,
    zeroifnull,
)

from cardloom.functions.values import default_if_null


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return array().cast("array<string>")


def split_list(cell: Column, delimiter: str = ",") -> Column:
    """Split a delimited string without trimming. Null or empty input gives ``[]``, not ``['']``."""
    return when(cell != "", split(cell, re.escape(delimiter))).otherwise(
        empty_string_array()
    )


def join_list(items: Column, delimiter: str = ",") -> Column:
    """Join the non-null elements into a delimited string; '' for a null or empty array."""
    return concat_ws(delimiter, items)


def substring_before(cell: Column, delimiter: str) -> Column:
    """Return the substring before the first delimiter; '' for null input."""
    return default_if_null(substring_index(cell, delimiter, 1), "")


def count_non_null_elements(items: Column) -> Column:
    """Count the non-null elements; 0 for a null array."""
    return zeroifnull(array_size(array_compact(items)))


def merge_in_order(lists: Column) -> Column:
    """Concatenate string arrays in order, dropping elements already seen in an earlier array.

    Duplicates within a single array are preserved: ``[[A, A], [A, B]]`` gives ``[A, A, B]``.
    """

    def append_unseen(acc: Column, items: Column) -> Column:
        return concat(acc, F.filter(items, lambda item: ~array_contains(acc, item)))

    return aggregate(lists, empty_string_array(), append_unseen)
