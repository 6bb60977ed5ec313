"""Resumable end-to-end pipeline from raw records to an evaluated model."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from cardloom.cards.features import LABEL_COLUMN, clean_metadata
from cardloom.learning.recipes import RARITY_FOREST, Recipe
from cardloom.operators.quality import require_rows
from cardloom.operators.splitting import TEST, TRAIN
from cardloom.plans import training
from cardloom.plans.ingest import catalog_source
from cardloom.plans.metadata import card_metadata_build
from cardloom.plans.processing import write_feature_table
from cardloom.plans.splits import read_split, write_split
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.tables import (
    is_write_complete,
    read_table,
    table_path,
    write_table,
)
from cardloom.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage: its build function, output tables and the settings it depends on."""

    name: str
    build: Callable[[], object]
    tables: Sequence[str]
    settings: str = ""


@job
def records_to_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = RARITY_FOREST,
) -> DataFrame:
    """Build metadata, features and splits, train and evaluate the model, and summarise by label.

    Rerunning with the same ``out_dir`` resumes from the first stage that is incomplete or whose
    input has changed. The model is saved with its test set for use in monitoring.
    """
    out_dir = resolve_output_folder(spark, out_dir)

    def read_stage_input(name: str) -> DataFrame:
        return require_rows(read_table(spark, out_dir, name), f"The table '{name}'")

    def build_metadata() -> None:
        card_metadata_build(spark, data_dir, out_dir, fail_if_empty=True)

    def build_features() -> None:
        features_df = write_feature_table(
            clean_metadata(read_stage_input("card_metadata")), out_dir
        )
        write_split(features_df, out_dir)

    def build_model() -> None:
        test_df = read_split(spark, out_dir, TEST)
        model = training.fit_cards(recipe, read_split(spark, out_dir, TRAIN))

        def evaluate() -> None:
            predictions_df = write_table(
                training.predict_cards(model, test_df), out_dir, "predictions"
            )
            training.write_evaluation(predictions_df, out_dir)

        model_path = f"{out_dir}/{training.MODEL_NAME}"
        run_together(spark, [evaluate, lambda: model.save(spark, model_path, test_df)])

    source_paths = [
        table_path(data_dir, name) for name in ("card_records", "image_files")
    ]
    source_paths.append(catalog_source(spark, data_dir))
    input_fingerprint = " ".join(
        storage.compute_fingerprint(spark, path) for path in source_paths
    )
    run_stages(
        spark,
        out_dir,
        [
            Stage("metadata", build_metadata, ["card_metadata"], input_fingerprint),
            Stage("features", build_features, ["card_features", "sets", "split_sizes"]),
            Stage("model", build_model, ["predictions", "metrics"], recipe.describe()),
        ],
    )
    return _summarize_labels(
        read_split(spark, out_dir, TRAIN), read_table(spark, out_dir, "predictions")
    )


def run_stages(spark: SparkSession, out_dir: str, stages: Sequence[Stage]) -> None:
    """Run the stages in order, skipping those already completed with the same input.

    A stage's completion marker is cleared before it starts and written on success. Each marker
    includes a hash of the previous one, so rerunning a stage invalidates all downstream stages.
    """
    marker = ""
    for stage in stages:
        fingerprint = hashlib.sha256(f"{marker}|{stage.settings}".encode()).hexdigest()
        marker_path = f"{out_dir}/_finished/{stage.name}"
        has_tables = all(
            is_write_complete(spark, table_path(out_dir, name)) for name in stage.tables
        )
        marker = (
            storage.read_text(spark, marker_path)
            if has_tables and storage.exists(spark, marker_path)
            else ""
        )
        if marker.endswith(fingerprint):
            log.info("Reusing the finished stage '%s'.", stage.name)
            continue
        storage.write_text(spark, marker_path, "")
        stage.build()
        marker = f"{uuid.uuid4().hex} {fingerprint}"
        storage.write_text(spark, marker_path, marker)


def _summarize_labels(train_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    label = col("label")
    predicted = col("predicted")
    role = col("role")
    label_roles_df = (
        train_df.select(col(LABEL_COLUMN).alias("label"), lit("trained").alias("role"))
        .union(
            predictions_df.select(
                label, when(label == predicted, "right").otherwise("wrong")
            )
        )
        .union(predictions_df.select(predicted, lit("predicted")))
    )
    return label_roles_df.groupBy(label).agg(
        count_if(role != "predicted").alias("n_rows"),
        count_if(role == "trained").alias("n_train"),
        count_if(role.isin("right", "wrong")).alias("n_test"),
        count_if(role == "right").alias("n_correct"),
        count_if(role == "predicted").alias("n_predicted"),
    )
