"""Build the wide table of numeric features, 0/1 indicators and rarity label from flat metadata."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    lit,
    lower,
    size,
    transform,
)

from cardloom.cards.metadata import PATH_SEPARATOR
from cardloom.functions.lists import substring_before, split_list
from cardloom.functions.values import map_values
from cardloom.operators.cleaning import (
    columns_with_prefix,
    filter_valid_rows,
    build_rule_funnel,
)
from cardloom.operators.encoding import IndicatorFeature, MultiHotEncoder, feature_names
from cardloom.operators.joins import flag_listed, keep_listed

KEY_COLUMN = "row_id"
LABEL_COLUMN = "rarity_numeric"
# Cards that cost more than this are dropped as outliers.
MAX_COST = 20
# By default, cards from this year onward count as new, and older cards are used for training.
NEW_CARD_MIN_YEAR = 2020

# Label encoding for each rarity.
RARITY_CODES = {
    "common": 0,
    "uncommon": 1,
    "rare": 2,
    "mythic": 3,
    "special": 4,
    "bonus": 5,
}
# The list columns to multi-hot encode, mapped to the prefix of their indicator columns.
INDICATOR_PREFIXES = {
    "colors": "color_",
    "color_identity": "color_identity_",
    "types": "type_",
    "supertypes": "supertype_",
}
# Subtypes have high cardinality, so they are encoded only when a job requests them.
SUBTYPE_PREFIXES = {"subtypes": "subtype_"}
LIST_SIZE_COLUMNS = {
    "num_colors": "colors",
    "num_types": "types",
    "num_supertypes": "supertypes",
}

RAW_NUMERIC_COLUMNS = ("cmc", "num_colors", "year", "num_types", "text_length")
NUMERIC_COLUMNS = (*RAW_NUMERIC_COLUMNS, "num_supertypes")
NON_FEATURE_COLUMNS = (
    KEY_COLUMN,
    "image_path",
    "collector_number",
    "subtypes",
    LABEL_COLUMN,
    "split",
)
# The columns that precede the indicators in the feature table.
LEADING_COLUMNS = (
    KEY_COLUMN,
    "cmc",
    "collector_number",
    "num_colors",
    "year",
    "num_types",
    "text_length",
    "subtypes",
    "image_path",
    "num_supertypes",
)


def get_indicator_columns(features: DataFrame) -> list[str]:
    """Return the 0/1 indicator columns of a feature table, in schema order."""
    return list(columns_with_prefix(features.columns, INDICATOR_PREFIXES.values()))


def get_feature_columns(features: DataFrame) -> list[str]:
    """Return the model input columns of a feature table, in schema order."""
    return [name for name in features.columns if name not in NON_FEATURE_COLUMNS]


def parse_list_columns(metadata: DataFrame) -> DataFrame:
    """Split the comma-separated indicator source columns into arrays."""
    return metadata.withColumns(
        {name: split_list(col(name)) for name in INDICATOR_PREFIXES}
    )


def clean_metadata(metadata: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Return the valid rows, with ``image_path``, parsed arrays, array sizes and the label.

    If ``listing`` is given, it must also contain the row's first image.
    """
    valid_df = filter_valid_rows(
        _with_first_image(metadata), _cleaning_rules(is_stored=lit(True))
    )
    if listing is not None:
        valid_df = keep_listed(valid_df, listing, "image_path")
    return _with_derived_fields(valid_df)


def compute_cleaning_funnel(metadata: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the rows removed by each rule of :func:`clean_metadata`."""
    flagged_df = flag_listed(_with_first_image(metadata), listing, "image_path")
    return build_rule_funnel(flagged_df, _cleaning_rules(is_stored=col("is_stored")))


def build_feature_table(cleaned_df: DataFrame, encoder: MultiHotEncoder) -> DataFrame:
    """Build the wide feature table: leading columns, one column per indicator, and the label."""
    return cleaned_df.select(
        *LEADING_COLUMNS, *encoder.columns().values(), LABEL_COLUMN
    )


def active_indicators() -> Column:
    """Return the names of the indicators that are 1 in a cleaned row."""
    return feature_names(
        {prefix: col(source) for source, prefix in INDICATOR_PREFIXES.items()}
    )


def encode_for_model(
    metadata: DataFrame,
    features: Sequence[str],
    indicator_sources: Mapping[str, IndicatorFeature],
) -> DataFrame:
    """Encode new metadata rows to match the feature schema of a trained model.

    ``indicator_sources`` maps each indicator to its source column and value in training; missing
    entries are inferred from the indicator name. A list value sets the indicator that matches it
    exactly, as in training. Without an exact match, it sets all case-insensitive matches, if any.
    """
    source_by_prefix = {
        prefix: source
        for source, prefix in (INDICATOR_PREFIXES | SUBTYPE_PREFIXES).items()
    }
    indicators = {
        name: indicator_sources.get(
            name, IndicatorFeature(source_by_prefix[prefix], name.removeprefix(prefix))
        )
        for name, prefix in columns_with_prefix(features, source_by_prefix).items()
    }

    def encode_indicator(source: str, value: str) -> Column:
        case_variants = [
            v
            for s, v in indicators.values()
            if s == source and v.lower() == value.lower()
        ]
        other_variants = lit(
            [variant for variant in case_variants if variant != value]
        ).cast("array<string>")
        candidates = transform(
            array_except(source, other_variants), lambda element: lower(element)
        )
        return array_contains(candidates, lower(lit(value))).cast("int")

    scorable_df = metadata.filter(_has_valid_cost()).dropna(
        subset=["year", "text_length"]
    )
    scorable_df = scorable_df.withColumn("subtypes", split_list(col("subtypes")))
    indicator_columns = (
        encode_indicator(*feature).alias(name) for name, feature in indicators.items()
    )
    return _with_derived_fields(scorable_df).select(
        KEY_COLUMN, *NUMERIC_COLUMNS, *indicator_columns, LABEL_COLUMN
    )


def _has_valid_cost() -> Column:
    """Check the cost range with two plain comparisons, which allow predicate pushdown.

    NaN fails the upper bound, as Spark orders it above all other values.
    """
    return (col("cmc") > -math.inf) & (col("cmc") <= MAX_COST)


def _cleaning_rules(is_stored: Column) -> dict[str, Column]:
    return {
        "cmc_range": _has_valid_cost(),
        "blank_path": col("image_path") != "",
        "image_not_stored": is_stored,
        "missing_key_value": col("year").isNotNull() & (col("rarity") != ""),
    }


def _with_first_image(metadata: DataFrame) -> DataFrame:
    return metadata.withColumn(
        "image_path", substring_before(col("image_paths"), PATH_SEPARATOR)
    )


def _with_derived_fields(df: DataFrame) -> DataFrame:
    size_columns = {name: size(source) for name, source in LIST_SIZE_COLUMNS.items()}
    return parse_list_columns(df).withColumns(
        {**size_columns, LABEL_COLUMN: map_values(col("rarity"), RARITY_CODES)}
    )
