"""Running totals, row numbers and top-k rows that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from cardloom.operators.joins import join_lookup
from cardloom.workspace import CheckpointedTable, checkpoint, stage

MAX_WINDOW_ROWS = 50_000


def add_running_totals(
    table: DataFrame | CheckpointedTable,
    by: Sequence[str],
    order_by: Sequence[str],
    **amounts: Column,
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_total`` for each amount, within each ``by`` group.

    ``order_by`` must be unique within a group; ``_so_far`` includes the current row. A small table
    uses a plain window. A larger one is range-partitioned into partitions of about equal size,
    regardless of group skew. Running totals are computed within each partition and then offset by
    the sum of the preceding partitions.
    """
    staged = stage(table)
    if staged.is_small and staged.n_rows <= MAX_WINDOW_ROWS:
        return _add_window_totals(staged.rows, by, order_by, amounts)

    repartitioned_df = staged.rows.repartitionByRange(*by, *order_by)
    # Range boundaries are resampled on each evaluation, so checkpoint to keep them stable.
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_key = [*by, "_slice"]
    partition_sums = checkpointed_df.groupBy(*partition_key).agg(
        *(F.sum(a).alias(f"_{n}") for n, a in amounts.items())
    )
    offsets = _add_window_totals(
        partition_sums, by, ["_slice"], {f"_{n}": col(f"_{n}") for n in amounts}
    )

    result = _add_window_totals(
        join_lookup(checkpointed_df, offsets, partition_key),
        partition_key,
        order_by,
        amounts,
    )
    for name in amounts:
        partition_offset = col(f"_{name}_so_far") - zeroifnull(f"_{name}")
        result = result.withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + partition_offset,
                f"{name}_total": col(f"_{name}_total"),
            }
        )
    return result.drop(*(name for name in offsets.columns if name not in by))


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order within each ``by`` group, of any size."""
    numbered_df = add_running_totals(df, by, order_by, place=lit(1))
    return numbered_df.withColumnRenamed("place_so_far", output_col).drop("place_total")


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``rank_col`` as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input split.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_place", row_number().over(newest_first))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def _add_window_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    amounts: dict[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": zeroifnull(F.sum(amount).over(frame))
            for name, amount in amounts.items()
            for suffix, frame in frames.items()
        }
    )
