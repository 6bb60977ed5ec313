"""Jobs that flatten card records into metadata and report on each step."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.cards import metadata
from cardloom.cards.catalog import CATALOG_ENDPOINTS
from cardloom.cards.image_paths import expected_image_paths
from cardloom.cards.records import count_by_eligibility, flat_metadata_columns
from cardloom.errors import EmptyDatasetError
from cardloom.plans.ingest import read_catalog
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources.csv_files import read_csv, write_csv
from cardloom.sources.tables import read_table, write_table
from cardloom.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


@job
def card_metadata_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fail_if_empty: bool = False,
) -> DataFrame:
    """Flatten the English cards that have a stored image into the 13 metadata columns.

    Writes ``card_metadata`` as CSV and as a table, with the card ID as ``row_id``, and writes the
    rejected English cards to ``dropped_records``. If no valid rows remain, writes nothing and logs
    an error; with ``fail_if_empty`` it also raises ``EmptyDatasetError``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    flattened_df = metadata.flatten_records(read_table(spark, data_dir, "card_records"))
    listing_df = read_table(spark, data_dir, "image_files")
    validated_df = checkpoint(
        metadata.validate_records(
            flattened_df, read_catalog(spark, data_dir), listing_df
        )
    )
    valid_df = metadata.get_valid_rows(validated_df)
    if valid_df.isEmpty():
        counts_by_reason = dict(
            sorted(validated_df.groupBy("reason").count().collect())
        )
        message = (
            f"The metadata of {data_dir} is empty; nothing was written. "
            f"English records dropped, by reason: {counts_by_reason}"
        )
        log.error(message)
        if fail_if_empty:
            raise EmptyDatasetError(message)
        return valid_df

    export_df = valid_df.withColumnRenamed("card_id", "row_id")
    run_together(
        spark,
        [
            lambda: write_csv(export_df, out_dir, "card_metadata"),
            lambda: write_table(export_df, out_dir, "card_metadata"),
            lambda: write_table(
                metadata.get_rejected_rows(validated_df), out_dir, "dropped_records"
            ),
        ],
    )
    return valid_df


@job
def record_rejections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List records that produce no metadata row and write them in full to ``rejected_records``."""
    rejected_df = metadata.rejected_records(
        read_table(spark, data_dir, "card_records"),
        read_table(spark, data_dir, "image_files"),
    )
    stored_df = write_table(
        rejected_df, resolve_output_folder(spark, out_dir), "rejected_records"
    )
    return stored_df.select("card_id", "name", "reason")


@job
def eligible_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by language and layout, flagging those eligible for processing."""
    return count_by_eligibility(read_table(spark, data_dir, "card_records"))


@job
def record_scalar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's scalar fields, filling missing values with defaults."""
    columns = (expr.alias(name) for name, expr in flat_metadata_columns().items())
    return read_table(spark, data_dir, "card_records").select("card_id", *columns)


@job
def image_path_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image paths that the metadata job expects for each card with a non-null name."""
    named_cards_df = read_table(spark, data_dir, "card_records").filter(
        col("name").isNotNull()
    )
    return named_cards_df.select("card_id", expected_image_paths().alias("paths"))


@job
def type_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's type line into supertypes, types and subtypes."""
    records_df = read_table(spark, data_dir, "card_records")
    return (
        read_catalog(spark, data_dir)
        .parse(records_df)
        .select("card_id", *CATALOG_ENDPOINTS)
    )


@job
def unknown_type_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the type-line words missing from the catalog, to show where it is out of date."""
    return read_catalog(spark, data_dir).unknown_words(
        read_table(spark, data_dir, "card_records")
    )


@job
def metadata_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the metadata as CSV and return the rows read back from the export."""
    metadata_df = read_table(spark, data_dir, "card_metadata")
    path = write_csv(
        metadata_df, resolve_output_folder(spark, out_dir), "card_metadata"
    )
    return read_csv(spark, path, metadata_df.schema)
