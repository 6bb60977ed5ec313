"""Eligibility rules and flat metadata fields for card records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, nanvl

from cardloom.functions.lists import join_list, count_non_null_elements
from cardloom.functions.text import extract_year, word_count
from cardloom.functions.type_line import head_word_count
from cardloom.functions.values import default_if_null
from cardloom.operators.cleaning import first_failed_rule

# The language of eligible cards, and the layout of art prints, which are excluded.
LANGUAGE = "en"
EXCLUDED_LAYOUT = "art_series"
# Default values for missing fields.
FIELD_DEFAULTS = {"cmc": 0.0, "collector_number": "0", "rarity": "", "year": 2000}


def eligibility_rules() -> dict[str, Column]:
    """Return the filter rules for the image and metadata jobs: English cards, no art prints."""
    layout = col("layout")
    return {
        "language": col("lang") == LANGUAGE,
        "art_series": layout.isNull() | (layout != EXCLUDED_LAYOUT),
    }


def count_by_eligibility(records: DataFrame) -> DataFrame:
    """Count records by language and layout, and flag whether each group is eligible."""
    counts_df = records.groupBy("lang", "layout").agg(count("*").alias("n_records"))
    return counts_df.withColumn(
        "eligible", first_failed_rule(eligibility_rules()).isNull()
    )


def release_year() -> Column:
    """Extract the year from ``released_at``; null if the value is malformed."""
    return extract_year(col("released_at"), FIELD_DEFAULTS["year"])


def flat_metadata_columns() -> dict[str, Column]:
    """Return the metadata columns derived from the record alone, with defaults applied."""
    return {
        "cmc": default_if_null(nanvl("cmc", lit(None)), FIELD_DEFAULTS["cmc"]),
        "collector_number": default_if_null(
            col("collector_number"), FIELD_DEFAULTS["collector_number"]
        ),
        "rarity": default_if_null(col("rarity"), FIELD_DEFAULTS["rarity"]),
        "colors": join_list(col("colors")),
        "color_identity": join_list(col("color_identity")),
        "num_colors": count_non_null_elements(col("colors")),
        "year": release_year(),
        "text_length": word_count(col("oracle_text")),
        "num_types": head_word_count(col("type_line")),
    }
