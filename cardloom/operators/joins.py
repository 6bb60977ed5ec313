"""Joins against file listings and other lookup tables.

Any join key on the left side may be skewed. Adaptive query execution splits a skewed partition
only when both sides come directly from a shuffle, so the right side is never aggregated right
before the join: it is either a stored table with unique keys, or it is staged first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    first,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cardloom.functions.values import column
from cardloom.workspace import CheckpointedTable, stage


def keep_listed(df: DataFrame, listing: DataFrame, path: str = "path") -> DataFrame:
    """Return the rows whose ``path`` is in the listing."""
    return df.join(
        _select_listed_paths(listing), column(path) == col("_listed"), "left_semi"
    )


def keep_unlisted(df: DataFrame, listing: DataFrame, path: str = "path") -> DataFrame:
    """Return the rows whose ``path`` is not in the listing."""
    return df.join(
        _select_listed_paths(listing), column(path) == col("_listed"), "left_anti"
    )


def flag_listed(df: DataFrame, listing: DataFrame, path: str = "path") -> DataFrame:
    """Add ``is_stored``: whether the row's ``path`` is in a listing of unique paths."""
    joined = df.join(
        _select_listed_paths(listing), column(path) == col("_listed"), "left"
    )
    return joined.withColumn("is_stored", col("_listed").isNotNull()).drop("_listed")


def semi_join_array_elements(
    df: DataFrame, listing: DataFrame, key: str, paths_col: str
) -> DataFrame:
    """Filter each row's ``paths_col`` array to the elements in the listing, preserving order.

    Rows with one path need only a join. Only rows with multiple paths are exploded and regrouped
    by their unique ``key``, and rows with no paths bypass the joins.
    """
    n_paths = zeroifnull(array_size(paths_col))
    is_stored = col("is_stored")
    single_path_df = df.filter(n_paths == 1).withColumn("_path", col(paths_col)[0])
    single_path_df = flag_listed(single_path_df, listing, "_path").withColumn(
        paths_col, when(is_stored, col(paths_col)).otherwise(array())
    )

    exploded_df = df.filter(n_paths > 1).select(
        key, struct("*").alias("row"), posexplode(paths_col).alias("position", "path")
    )
    matched_paths = sort_array(
        collect_list(when(is_stored, struct("position", "path")))
    )["path"]
    updated_row = first("row").withField(paths_col, matched_paths).alias("row")
    multi_path_df = (
        flag_listed(exploded_df, listing).groupBy(key).agg(updated_row).select("row.*")
    )
    return (
        single_path_df.select(df.columns)
        .union(multi_path_df)
        .union(df.filter(n_paths == 0))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | CheckpointedTable,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a computed ``lookup`` table that has one row per join key.

    The lookup is staged and measured, then broadcast if it is small. The join is null-safe, so
    its output is not partitioned by the raw key. A subsequent finer-grained grouping therefore
    gets its own shuffle instead of processing all rows of a hot key in one task.
    """
    key_aliases = {name: f"_lookup_{i}" for i, name in enumerate(on)}
    right = stage(lookup).for_join().withColumnsRenamed(key_aliases)
    conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(right, conditions, how).drop(*key_aliases.values())


def _select_listed_paths(listing: DataFrame) -> DataFrame:
    return listing.select(col("path").alias("_listed"))
