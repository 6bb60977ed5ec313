"""Training examples: feature vectors and class indices with deterministic partitioning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import ArrayType

from cardloom import limits
from cardloom.errors import EmptyDatasetError
from cardloom.functions.java_udfs import map_partitions, new_java_object
from cardloom.functions.values import column, map_values, quoted
from cardloom.learning.recipes import CLASS_NO, VECTOR
from cardloom.operators.encoding import IndicatorFeature, get_feature_metadata
from cardloom.operators.splitting import stratified_sample
from cardloom.workspace import checkpoint

# Each partition sends statistics for every tree node, so smaller ones only add network traffic.
PARTITION_ROWS = 6_000
# At this partition count, partitions grow instead, until they are large enough to justify a task.
FEW_PARTITIONS, LARGE_PARTITION_ROWS = 24, 250_000
MAX_BINS = 100_000


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, in the given order."""
    return expr(f"array({', '.join(map(quoted, features))})").cast("array<double>")


@dataclass(frozen=True)
class Examples:
    """A prepared training set. ``CLASS_NO`` is an index into ``classes``.

    ``table`` is unordered and its ``VECTOR`` column may be a plain array, which is sufficient for a
    stored forest. ``values`` holds each distinct ``value`` for each feature index ``pos``.
    """

    table: DataFrame
    values: DataFrame
    key: str
    features: Sequence[str]
    classes: Sequence[int]
    origins: Mapping[str, IndicatorFeature]
    n_rows: int
    n_bins: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        bound: limits.Limit = limits.FIT_ROW_LIMIT,
    ) -> "Examples":
        """Build a training set from rows that all have a label and finite features.

        Larger inputs are downsampled to ``bound`` rows using a seeded hash of ``key``. The sample
        is stratified and includes every class. ``n_bins`` lets a tree split between any two values
        of a feature with up to ``MAX_BINS`` distinct values.
        """
        sampled_df, class_counts = stratified_sample(
            df, key, label, bound.of(df.sparkSession)
        )
        if not class_counts:
            raise EmptyDatasetError("There are no usable rows to train on.")
        n_rows = sum(class_counts.values())
        # Rare classes come last, so a fold that is missing one leaves no gap in the class indices.
        classes = sorted(class_counts, key=class_counts.get, reverse=True)
        examples_df = sampled_df.select(
            key, *_feature_and_class_columns(features, label, classes)
        )
        if n_rows <= PARTITION_ROWS:
            # Checkpointing a sample this small is cheaper than recomputing it.
            examples_df = _checkpoint_in_stable_order(examples_df, key, n_rows)
        values_df = checkpoint(_get_distinct_feature_values(examples_df))
        max_cardinality = (
            values_df.groupBy("pos").count().agg(F.max("count")).first()[0]
        )
        # With fewer than sqrt(n_rows) bins, Spark would find split candidates from a sample only.
        n_bins = max(min(max_cardinality, MAX_BINS), math.isqrt(n_rows) + 1)
        feature_metadata = get_feature_metadata(df)
        return cls(
            examples_df,
            values_df,
            key,
            list(features),
            classes,
            feature_metadata,
            n_rows,
            n_bins,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The examples as Spark ML vectors, in a deterministic order."""
        is_array = isinstance(self.table.schema[VECTOR].dataType, ArrayType)
        return (
            _checkpoint_in_stable_order(self.table, self.key, self.n_rows)
            if is_array
            else self.table
        )

    def with_rows(self, preprocessed_df: DataFrame) -> "Examples":
        """Return a copy backed by ``preprocessed_df``, a preprocessor's output for ``rows``."""
        return replace(
            self,
            table=preprocessed_df,
            values=_get_distinct_feature_values(preprocessed_df),
        )

    def encode(self, df: DataFrame, label: str) -> DataFrame:
        """Encode ``df`` with the same feature order and class indices; unseen classes get -1."""
        encoded_df = df.select(
            self.key, *_feature_and_class_columns(self.features, label, self.classes)
        )
        return encoded_df.withColumn(VECTOR, array_to_vector(VECTOR))


def _checkpoint_in_stable_order(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort by ``key``, convert the features to vectors and checkpoint.

    Spark ML draws bootstrap samples by row position. The partition count depends only on
    ``n_rows``, so the fit is unaffected by input order, cluster size or executor loss.
    """
    max_partitions = max(FEW_PARTITIONS, math.ceil(n_rows / LARGE_PARTITION_ROWS))
    partitioned_df = df.repartition(
        min(math.ceil(n_rows / PARTITION_ROWS), max_partitions), key
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(key).withColumn(
            VECTOR, array_to_vector(VECTOR)
        )
    )


def _get_distinct_feature_values(df: DataFrame) -> DataFrame:
    extract_values = new_java_object(df.sparkSession, "Trees").sifting()
    return map_partitions(
        df.select(VECTOR), extract_values, "pos INT, value DOUBLE"
    ).distinct()


def _feature_and_class_columns(
    features: Sequence[str], label: str, classes: Sequence[int]
) -> list[Column]:
    class_index = map_values(
        column(label), {c: float(i) for i, c in enumerate(classes)}
    )
    # Declaring the class count saves a pass over the data per fit; Spark requires at least two.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return [
        feature_array(features).alias(VECTOR),
        coalesce(class_index, lit(-1.0)).alias(CLASS_NO, metadata=metadata),
    ]
