"""Multi-hot encoding of list columns: build a vocabulary, then apply it to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from cardloom import limits
from cardloom.functions.values import make_unique_names, map_values
from cardloom.operators.ranking import add_row_numbers
from cardloom.operators.reshape import column_name
from cardloom.workspace import stage

# Vocabularies up to this size are inlined in the query plan; larger ones are joined.
MAX_INLINE_VALUES = 500

# Maps each list column, in feature order, to the name prefix of its indicator features.
Prefixes = Mapping[str, str]


def build_list_vocabulary(df: DataFrame, prefixes: Prefixes) -> DataFrame:
    """Return the distinct values of each list column, indexed from 0 in code-point order.

    ``n_rows`` is the number of rows containing the value. The vocabulary may be of any size.
    """
    counts = (
        df.select(posexplode(array(*prefixes)).alias("column_no", "values"))
        .select("column_no", explode(array_distinct("values")).alias("list_value"))
        .groupBy("column_no", "list_value")
        .agg(count("*").alias("n_rows"))
    )
    prefix = lit(list(prefixes.values()))[col("column_no")]
    return add_row_numbers(counts, ["column_no"], ["list_value"], "place").select(
        column_name(list(prefixes)).alias("source_column"),
        "list_value",
        (col("place") - 1).cast("int").alias("value_index"),
        concat(prefix, "list_value").alias("feature_name"),
        "n_rows",
    )


def feature_names(lists_by_prefix: Mapping[str, Column]) -> Column:
    """Prefix the values of each list and merge them into one sorted, deduplicated array."""

    def add_prefix(prefix: str) -> Column:
        return transform(
            lists_by_prefix[prefix], lambda value: concat(lit(prefix), value)
        )

    return sort_array(array_distinct(concat(*map(add_prefix, lists_by_prefix))))


class IndicatorFeature(NamedTuple):
    """A 0/1 feature indicating whether the list column ``source`` contains ``value``."""

    source: str
    value: str


def get_feature_metadata(df: DataFrame) -> dict[str, IndicatorFeature]:
    """Return the source and value of each indicator column that has encoder metadata."""
    return {
        field.name: IndicatorFeature(field.metadata["source"], field.metadata["value"])
        for field in df.schema
        if field.metadata.keys() >= set(IndicatorFeature._fields)
    }


@dataclass(frozen=True)
class MultiHotEncoder:
    """An encoder with a fixed, ordered set of indicator features, applied as a projection."""

    prefixes: Prefixes
    features: Sequence[IndicatorFeature]

    @classmethod
    def from_vocabulary(
        cls, vocabulary: DataFrame, prefixes: Prefixes
    ) -> "MultiHotEncoder":
        """Create an encoder from a computed or saved :func:`build_list_vocabulary` result."""
        entries = vocabulary.select("source_column", "value_index", "list_value")
        rows = sorted(
            limits.INDICATOR_COLUMN_LIMIT.collect(
                entries, "values to make 0/1 columns of"
            )
        )
        return cls(
            prefixes,
            [
                IndicatorFeature(s, v)
                for name in prefixes
                for s, _, v in rows
                if s == name
            ],
        )

    def columns(self) -> dict[str, Column]:
        """Return one column per feature, with its source and value as metadata.

        Name collisions are resolved by :func:`make_unique_names`.
        """
        names = make_unique_names(
            self.prefixes[source] + value for source, value in self.features
        )
        return {
            name: array_contains(*feature)
            .cast("int")
            .alias(name, metadata=feature._asdict())
            for name, feature in zip(names, self.features)
        }

    def flags(self) -> Column:
        """Return the features as a single array column."""
        return array(*self.columns().values()).cast("array<int>")

    def unseen(self) -> Column:
        """Return the feature names of each row's out-of-vocabulary values."""

        def get_unseen_values(source: str) -> Column:
            known_values = [
                feature.value for feature in self.features if feature.source == source
            ]
            return array_except(source, lit(known_values).cast("array<string>"))

        return feature_names(
            {
                prefix: get_unseen_values(source)
                for source, prefix in self.prefixes.items()
            }
        )


def multi_hot_encode(
    df: DataFrame, key: str, vocabulary: DataFrame, prefixes: Prefixes
) -> DataFrame:
    """Encode each row as ``flags``, with one element per entry of a vocabulary of any size.

    ``unseen`` lists the feature names of the row's out-of-vocabulary values.
    """
    sizes = dict(vocabulary.groupBy("source_column").count().collect())
    *offsets, n_features = accumulate(
        (sizes.get(source, 0) for source in prefixes), initial=0
    )
    if n_features <= min(
        MAX_INLINE_VALUES, limits.INDICATOR_COLUMN_LIMIT.of(df.sparkSession)
    ):
        encoder = MultiHotEncoder.from_vocabulary(vocabulary, prefixes)
        return df.select(
            key, encoder.flags().alias("flags"), encoder.unseen().alias("unseen")
        )

    source = col("source_column")
    index = col("value_index")
    exploded_df = df.select(
        key, posexplode(array(*prefixes)).alias("column_no", "values")
    ).select(
        key,
        column_name(list(prefixes)).alias("source_column"),
        explode_outer("values").alias("list_value"),
    )
    index_lookup = stage(vocabulary.select(source, "list_value", index))
    feature_name = concat(map_values(source, prefixes), "list_value")
    indexed_df = (
        exploded_df.join(
            index_lookup.for_join(), ["source_column", "list_value"], "left"
        )
        .groupBy(key)
        .agg(
            collect_set(map_values(source, dict(zip(prefixes, offsets))) + index).alias(
                "ones"
            ),
            sort_array(collect_set(when(index.isNull(), feature_name))).alias("unseen"),
        )
    )
    zeros = array_repeat(lit(0), n_features)
    flags = transform(zeros, lambda _, i: array_contains("ones", i).cast("int"))
    return indexed_df.select(key, flags.alias("flags"), "unseen")


def sparse_encode(
    df: DataFrame, key: str, source: str, vocabulary: DataFrame
) -> DataFrame:
    """Encode each row's values as sorted ``indices`` into a vocabulary of any size."""
    source_vocabulary = vocabulary.filter(col("source_column") == source)
    index_lookup = stage(source_vocabulary.select("list_value", "value_index"))
    return (
        df.select(key, explode_outer(array_distinct(source)).alias("list_value"))
        .join(index_lookup.for_join(), "list_value", "left")
        .groupBy(key)
        .agg(sort_array(collect_list("value_index")).alias("indices"))
        .withColumn("vocabulary_size", lit(index_lookup.n_rows))
    )
