"""Feature selection: drop constant, rare and redundant features, for any number of indicators."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cardloom.functions.values import column, null_if_non_finite
from cardloom.operators.sparse_correlation import SparseCorrelation
from cardloom.sources.tables import create_literal_df, write_table
from cardloom.workspace import checkpoint, resolve_output_folder

MIN_SHARE = 0.005
MAX_CORRELATION = 0.75
KEPT = "kept"


def evaluate_features(
    df: DataFrame,
    measures: Sequence[str],
    indicators: Sequence[str],
    sparse_features: Column,
    min_share: float = MIN_SHARE,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Return one row per ``feature`` with the decision to keep or drop it.

    Sorting by ``place`` gives the measures, then the indicator columns, then the names in the
    ``sparse_features`` array in code-point order. ``decision`` is the first of these that applies:

    - 'constant': the feature does not vary.
    - 'rare': an indicator that is set in less than ``min_share`` of the rows.
    - 'redundant': the absolute correlation with an earlier kept feature is at least
      ``max_correlation``; ``redundant_to`` names the earliest such feature.
    - 'kept': none of the above.
    """
    active_indicators = array(*(when(column(name) == 1, name) for name in indicators))
    active_features = concat(active_indicators, coalesce(sparse_features, array()))
    correlations = SparseCorrelation(df, measures, active_features)
    n_nonzero = col("n_nonzero")
    min_count = math.ceil(Fraction(str(min_share)) * correlations.n_rows)

    zero_counts = create_literal_df(
        df.sparkSession, [(name, 0) for name in indicators], "f STRING, n LONG"
    )
    counts = (
        correlations.counts()
        .union(zero_counts)
        .groupBy("name")
        .agg(F.sum("n").alias("n_nonzero"))
    )
    drop_reason = when(n_nonzero.isin(0, correlations.n_rows), "constant").when(
        n_nonzero < min_count, "rare"
    )
    features = checkpoint(
        counts.withColumn("flaw", drop_reason).union(
            _compute_measure_stats(df, measures)
        )
    )

    def build_sort_key(name: str) -> Column:
        position = array_position(lit([*measures, *indicators]), col(name))
        fields = (position == 0).alias("is_listed"), position.alias("position")
        return struct(*fields, col(name).alias("name"))

    pairs = correlations.strong_pairs(max_correlation)
    for side in "ab":
        pairs = pairs.join(
            features.filter("flaw IS NULL").select("name").toDF(side), side, "semi"
        )
    sort_keys = build_sort_key("a"), build_sort_key("b")
    redundant_df = resolve_redundant_pairs(
        pairs.select(least(*sort_keys), greatest(*sort_keys)).toDF("earlier", "later")
    )
    redundant_df = redundant_df.selectExpr("later.name", "earlier.name AS redundant_to")

    redundancy_decision = when(isnull("redundant_to"), KEPT).otherwise("redundant")
    return (
        features.join(correlations.strongest(), "name", "left")
        .join(redundant_df, "name", "left")
        .select(
            col("name").alias("feature"),
            "n_nonzero",
            "max_correlation",
            coalesce("flaw", redundancy_decision).alias("decision"),
            "redundant_to",
            build_sort_key("name").alias("place"),
        )
    )


def resolve_redundant_pairs(pairs: DataFrame) -> DataFrame:
    """Map each redundant ``later`` item to the earliest kept ``earlier`` item it is paired with.

    The result matches a sequential greedy pass over the items, but is computed in batches. Each
    iteration keeps every item with no undecided predecessor, then removes those items and the
    ones they make redundant from the pairs.
    """
    folder = resolve_output_folder(pairs.sparkSession, None)
    step_counter = count()

    def materialize(df: DataFrame) -> DataFrame:
        # Write a table: a checkpoint would retain the joins' size estimate, which compounds with
        # each iteration.
        return write_table(df, folder, f"pairs_{next(step_counter)}")

    pairs = pending_pairs = materialize(pairs)
    redundant_df = pairs.select("later").limit(0)
    while not pending_pairs.isEmpty():
        resolved_pairs = pending_pairs.join(
            pending_pairs.select("later").toDF("earlier"), "earlier", "anti"
        )
        redundant_df = materialize(
            redundant_df.union(resolved_pairs.select("later").distinct())
        )
        pending_pairs = pending_pairs.join(redundant_df, "later", "anti")
        pending_pairs = materialize(
            pending_pairs.join(redundant_df.toDF("earlier"), "earlier", "anti")
        )
    pairs_with_kept_item = pairs.join(redundant_df.toDF("earlier"), "earlier", "anti")
    return pairs_with_kept_item.groupBy("later").agg(F.min("earlier").alias("earlier"))


def _compute_measure_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    def build_stats(name: str) -> Column:
        value = null_if_non_finite(column(name))
        drop_reason = when(F.min(value).eqNullSafe(F.max(value)), "constant")
        return struct(lit(name), count_if(column(name) != 0), drop_reason)

    schema = "array<struct<name: string, n_nonzero: bigint, flaw: string>>"
    return df.agg(array(*map(build_stats, measures)).cast(schema).alias("all")).select(
        inline("all")
    )
