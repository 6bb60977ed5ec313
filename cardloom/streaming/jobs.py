"""Streaming versions of the batch transformations.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint with exactly-once semantics,
and the result does not depend on micro-batch boundaries. No watermark is set, so late rows are
never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom import schemas
from cardloom.cards import feed, metadata
from cardloom.cards.downloads import compute_hourly_progress
from cardloom.cards.features import NEW_CARD_MIN_YEAR, RAW_NUMERIC_COLUMNS
from cardloom.cards.predictions import daily_accuracy
from cardloom.learning.recipes import RARITY_FOREST
from cardloom.learning.saved_models import load_model, get_latest_release_path
from cardloom.operators.profiling import moment_profile
from cardloom.plans import training
from cardloom.plans.ingest import read_catalog
from cardloom.registry import job
from cardloom.sources import storage
from cardloom.sources.lookup import ROWS_PER_BUCKET, KeyedLookup
from cardloom.sources.tables import read_table, stream_table, table_path
from cardloom.sources.versioned import VersionedTable
from cardloom.streaming.runner import (
    FILES_PER_BATCH,
    run_available_now,
    upsert_stream_aggregates,
    stream_to_versioned_table,
)
from cardloom.workspace import resolve_output_folder


@job
def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest version of each card into the versioned table ``delivered_cards``.

    Invalid deliveries go to the versioned table ``quarantine``. The latest versions are held in
    streaming state, so a micro-batch updates only its own cards and never reads the target table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    deliveries = stream_table(spark, data_dir, "card_feed", files_per_batch)
    with feed.repeated_keys_allowed(spark):
        validated = feed.screen_deliveries(deliveries)
        upsert_stream_aggregates(
            feed.unusable(validated), f"{out_dir}/quarantine", ["feed_id"]
        )
        latest_cards = feed.newest_in_stream(validated)
        cards = upsert_stream_aggregates(
            latest_cards, f"{out_dir}/delivered_cards", ["card_id"]
        )
    return cards.select(
        "card_id", "feed_id", "name", "set_code", "type_line", "rarity", "cmc"
    )


@job
def stream_card_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    paths_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Incrementally transform card records into metadata rows.

    The versioned table ``screened_records`` stores both valid rows and rejected records with their
    rejection reason. The image listing is bucketed under ``image_lookup`` and rebuilt only when it
    changes. Each micro-batch reads only the buckets that its image paths map to.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    image_paths = read_table(spark, data_dir, "image_files").select("path")
    fingerprint = storage.compute_fingerprint(
        spark, table_path(data_dir, "image_files")
    )
    image_lookup = KeyedLookup.of(
        image_paths, "path", f"{out_dir}/image_lookup", fingerprint, paths_per_bucket
    )
    path = f"{out_dir}/screened_records"
    schema = f"card_id BIGINT, {schemas.METADATA_FIELDS}, name STRING, reason STRING"
    table = VersionedTable(spark, path, schema)

    def append_batch(batch_df: DataFrame, version: int) -> None:
        table.add(metadata.validate_records(batch_df, catalog, image_lookup), version)

    records = stream_table(spark, data_dir, "card_records", files_per_batch)
    return metadata.get_valid_rows(
        stream_to_versioned_table(
            metadata.flatten_records(records), table, append_batch
        )
    )


@job
def stream_download_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert hourly download counts and bytes into the versioned table ``download_progress``."""
    hourly_progress = compute_hourly_progress(
        stream_table(spark, data_dir, "image_fetches", files_per_batch)
    )
    path = f"{resolve_output_folder(spark, out_dir)}/download_progress"
    return upsert_stream_aggregates(hourly_progress, path, ["fetch_date", "fetch_hour"])


@job
def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each model's daily accuracy and alerts into the versioned table ``daily_accuracy``."""
    daily_metrics = daily_accuracy(
        stream_table(spark, data_dir, "prediction_log", files_per_batch),
        read_table(spark, data_dir, "monitor_runs"),
    )
    path = f"{resolve_output_folder(spark, out_dir)}/daily_accuracy"
    return upsert_stream_aggregates(daily_metrics, path, ["model_name", "score_date"])


@job
def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain numeric column statistics for card metadata in versioned table ``running_profile``."""
    card_metadata = stream_table(spark, data_dir, "card_metadata", files_per_batch)
    profile = moment_profile(card_metadata, RAW_NUMERIC_COLUMNS)
    path = f"{resolve_output_folder(spark, out_dir)}/running_profile"
    table = VersionedTable(spark, path, profile.schema)
    return stream_to_versioned_table(profile, table, table.replace, "complete")


@job
def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    model_path: str | None = None,
    new_from: int = NEW_CARD_MIN_YEAR,
) -> DataFrame:
    """Score new cards with a saved model as they arrive, appending to ``streamed_predictions``.

    Without ``model_path``, the first run fits the rarity forest on the older cards and saves it;
    later runs load that model. Sharded forests are rejected because they require multiple passes.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    year = col("year")
    if model_path is None:
        model_path = f"{out_dir}/{training.MODEL_NAME}"
        if not get_latest_release_path(spark, model_path):
            train_df = training.read_training_table(spark, data_dir).filter(
                year < new_from
            )
            training.fit_cards(RARITY_FOREST, train_df).save(spark, model_path)

    new_cards = stream_table(spark, data_dir, "card_features", files_per_batch).filter(
        year >= new_from
    )
    predictions = training.predict_cards(load_model(spark, model_path), new_cards)
    path = table_path(out_dir, "streamed_predictions")
    run_available_now(
        predictions.writeStream.format("parquet").option("path", path), path
    )
    return spark.read.schema(predictions.schema).parquet(path)
