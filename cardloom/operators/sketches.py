"""Approximate column profiles computed in one scan, shuffling only fixed-size sketches.

Each task builds one sketch per column. The sketches are merged in two stages, so the number that
reach the final task is bounded regardless of how many tasks the scan had.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from cardloom.operators.distribution import QUARTILES
from cardloom.operators.reshape import (
    column_name,
    unpivot_numeric,
    unpivot_text,
    add_placeholder_cells,
)

MERGE_BUCKETS = 256

# A partial aggregate over the cells, paired with the aggregate function that merges its results.
MergeableAggregate = tuple[Column, Callable[[str], Column]]


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], sketch_size: int = 16_384
) -> DataFrame:
    """Estimate each column's quartiles with a KLL sketch, alongside its exact count, min and max.

    With the default ``sketch_size``, the rank error is within 0.02% at 99% confidence.
    """
    value = col("column_value")
    merged = _aggregate_per_column(
        unpivot_numeric(df, columns),
        columns,
        min_value=(F.min(value), F.min),
        max_value=(F.max(value), F.max),
        sketch=(kll_sketch_agg_double(value, sketch_size), kll_merge_agg_double),
    )
    quartiles = (
        when(
            col("n_values") > 0, kll_sketch_get_quantile_double("sketch", lit(p))
        ).alias(q)
        for q, p in QUARTILES.items()
    )
    return merged.select(
        "column_name", "n_values", "min_value", *quartiles, "max_value"
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], log2_buckets: int = 15
) -> DataFrame:
    """Estimate distinct counts with HyperLogLog; the default standard error is about 0.6%."""
    sketch = hll_sketch_agg("column_value", log2_buckets), hll_union_agg
    return _aggregate_per_column(
        unpivot_text(df, columns), columns, sketch=sketch
    ).select(
        "column_name",
        "n_values",
        hll_sketch_estimate("sketch").alias("approx_distinct"),
    )


def estimate_frequent_items(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return every value that makes up at least ``min_share`` of a column's non-missing values.

    Values below half of ``min_share`` are never returned. The frequent-items sketch is sized to
    keep the error under a tenth of ``min_share``, and the cutoff is three quarters of
    ``min_share``, which leaves a margin on both sides.
    """
    sketch_size = lit(math.ceil(40 / min_share))
    sketch = (
        call_function("approx_top_k_accumulate", "column_value", sketch_size),
        lambda name: call_function("approx_top_k_combine", name, sketch_size),
    )
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return (
        _aggregate_per_column(unpivot_text(df, columns), columns, sketch=sketch)
        .select(
            "column_name",
            inline(top_items).alias("column_value", "approx_count"),
            "n_values",
        )
        .filter(col("column_value").isNotNull())
        .filter(col("approx_count") >= 0.75 * min_share * col("n_values"))
    )


def _aggregate_per_column(
    cells: DataFrame, columns: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    aggregates["n_values"] = count("column_value"), F.sum
    return (
        add_placeholder_cells(cells, columns)
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("column_no", "lane")
        .agg(
            *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
        )
        .groupBy(column_name(columns))
        .agg(*(merge(name).alias(name) for name, (_, merge) in aggregates.items()))
    )
