"""Flatten nested card records into metadata rows, with a reason for every rejected record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnotnull

from cardloom.cards.catalog import CATALOG_ENDPOINTS, TypeCatalog
from cardloom.cards.image_paths import expected_image_paths
from cardloom.cards.records import (
    LANGUAGE,
    eligibility_rules,
    flat_metadata_columns,
    release_year,
)
from cardloom.functions.lists import join_list
from cardloom.functions.values import null_if_empty
from cardloom.operators.cleaning import first_failed_rule, filter_valid_rows
from cardloom.operators.joins import semi_join_array_elements
from cardloom.schemas import METADATA_COLUMNS
from cardloom.sources.lookup import KeyedLookup
from cardloom.workspace import checkpoint, stage

PATH_SEPARATOR = ";"


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten English records to the fields that need no lookup, dropping long text and URL maps.

    This is a plain projection, so it also supports streaming input.
    """
    return records.filter(col("lang") == LANGUAGE).select(
        "card_id",
        "name",
        "type_line",
        expected_image_paths().alias("paths"),
        first_failed_rule(_pre_lookup_rules()).alias("reason"),
        *(value.alias(name) for name, value in flat_metadata_columns().items()),
    )


def validate_records(
    flat_df: DataFrame, catalog: TypeCatalog, listing: DataFrame | KeyedLookup
) -> DataFrame:
    """Return a metadata row per flattened record, with its ``name`` and any rejection ``reason``.

    ``flat_df`` is checkpointed so that later steps reuse the narrow projection. If ``listing`` is
    a ``KeyedLookup``, only the buckets for these records' paths are read.
    """
    reason = coalesce("reason", first_failed_rule(_post_lookup_rules()))
    flat_df = checkpoint(flat_df)
    if isinstance(listing, KeyedLookup):
        listing = listing.matching(flat_df.select(explode("paths").alias("path")))
    parsed_df = catalog.parse(flat_df).drop("type_line")
    parsed_df = parsed_df.withColumns(
        {name: join_list(col(name)) for name in CATALOG_ENDPOINTS}
    )
    with_images_df = _with_stored_images(parsed_df, listing)
    return with_images_df.select(
        "card_id", *METADATA_COLUMNS, "name", reason.alias("reason")
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the metadata rows that passed :func:`validate_records`."""
    return validated_df.filter(col("reason").isNull()).select(
        "card_id", *METADATA_COLUMNS
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the ID, name and reason of each record rejected by :func:`validate_records`."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "card_id", "name", "reason"
    )


def rejected_records(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Return every full record, in any language, that yields no metadata row, with its ``reason``.

    Records that fail the pre-lookup rules are rejected during the scan. For the rest, only the ID,
    year and paths are joined to the listing.
    """
    is_rejected = col("reason").isNotNull()
    pre_lookup_rejects_df = records.withColumn(
        "reason", first_failed_rule(_pre_lookup_rules())
    ).filter(is_rejected)
    eligible_df = filter_valid_rows(records, _pre_lookup_rules())
    projected_df = eligible_df.select(
        "card_id", release_year().alias("year"), expected_image_paths().alias("paths")
    )
    with_images_df = _with_stored_images(checkpoint(projected_df), listing)
    post_lookup_df = with_images_df.select(
        "card_id", first_failed_rule(_post_lookup_rules()).alias("reason")
    )
    return pre_lookup_rejects_df.unionByName(
        eligible_df.join(
            stage(post_lookup_df.filter(is_rejected)).for_join(), "card_id"
        )
    )


def _pre_lookup_rules() -> dict[str, Column]:
    """Return the validation rules applied before a record's images are looked up."""
    return eligibility_rules() | {
        "no_name": col("name").isNotNull(),
        "no_images": col("image_uris").isNotNull() | col("card_faces").isNotNull(),
    }


def _post_lookup_rules() -> dict[str, Column]:
    return {"no_stored_image": isnotnull("image_paths"), "bad_date": isnotnull("year")}


def _with_stored_images(cards: DataFrame, listing: DataFrame) -> DataFrame:
    stored_df = semi_join_array_elements(cards, listing, "card_id", "paths")
    return stored_df.withColumn(
        "image_paths", null_if_empty(join_list(col("paths"), PATH_SEPARATOR))
    )
