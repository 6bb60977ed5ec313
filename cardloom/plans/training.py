"""Jobs that train and evaluate the rarity random forest and score cards with it.

Trees use the maximum depth Spark supports. Training uses all labelled input rows unless the session
sets ``spark.cardloom.maxFitRows``; scoring always covers every row.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from cardloom.cards.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    encode_for_model,
    get_feature_columns,
)
from cardloom.learning.examples import Examples, feature_array
from cardloom.learning.model import Model
from cardloom.learning.recipes import RARITY_FOREST, SCALED_FOREST, Recipe
from cardloom.learning.saved_models import load_model, get_latest_release_path
from cardloom.learning.sharded_forest import ShardedForest
from cardloom.operators import metrics
from cardloom.operators.cleaning import all_finite
from cardloom.operators.quality import validate_dataset
from cardloom.operators.scaling import MinMaxScaler
from cardloom.operators.splitting import TEST, TRAIN, random_split, stratified_split
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.tables import (
    create_literal_df,
    read_table,
    table_path,
    write_table,
    write_tables,
)
from cardloom.workspace import resolve_output_folder, ensure_min_partitions

MODEL_NAME = "model"


@job
def feature_vector_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble a label and a feature vector for each usable card.

    Saves the feature order to ``feature_names.json`` and quarantines unusable rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    features_df = read_table(spark, data_dir, "card_features")
    feature_cols = get_feature_columns(features_df)
    storage.write_text(
        spark, f"{out_dir}/feature_names.json", json.dumps(feature_cols, indent=2)
    )
    quarantine_unusable_rows(features_df, out_dir)
    vector = feature_array(feature_cols).alias("features")
    return features_df.filter(is_usable(features_df)).select(
        KEY_COLUMN, vector, col(LABEL_COLUMN).alias("label")
    )


@job
def forest_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = RARITY_FOREST,
) -> DataFrame:
    """Fit the rarity forest on a stratified 70% of the cards and evaluate it on the rest.

    Writes the ``model`` with its test set, all ``predictions``, ``metrics`` and ``class_report``,
    and quarantines unusable rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    features_df = read_training_table(spark, data_dir)
    split_df, _ = run_together(
        spark,
        [
            lambda: split_train_test(features_df),
            lambda: quarantine_unusable_rows(features_df, out_dir),
        ],
    )
    model = fit_cards(recipe, split_df.filter(col("split") == TRAIN))

    def evaluate() -> DataFrame:
        predictions_df = write_table(
            predict_cards(model, split_df, "split"), out_dir, "predictions"
        )
        write_evaluation(predictions_df.filter(col("split") == TEST), out_dir)
        return predictions_df

    return run_together(
        spark, [evaluate, lambda: save_with_test_set(model, split_df, out_dir)]
    )[0]


@job
def sharded_forest_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: Recipe = RARITY_FOREST,
    min_shards: int = 2,
) -> DataFrame:
    """Fit the rarity forest as a voting ensemble of per-shard forests, with no training row limit.

    The cards are split as in :func:`forest_train_evaluate`. Writes the ``model`` with its test set,
    all ``predictions``, and the held-out ``metrics`` and ``class_report``. The saved model is
    compatible with monitoring, self-checks and batch scoring.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    split_df = split_train_test(read_training_table(spark, data_dir))
    train_df = split_df.filter(col("split") == TRAIN)
    model_path = f"{out_dir}/{MODEL_NAME}"
    forest = ShardedForest.fit(
        recipe,
        train_df,
        KEY_COLUMN,
        get_feature_columns(split_df),
        LABEL_COLUMN,
        model_path,
        min_shards,
        _select_test_set(split_df),
    )
    predictions_df = write_table(
        predict_cards(forest, split_df, "split"), out_dir, "predictions"
    )
    write_evaluation(predictions_df.filter(col("split") == TEST), out_dir)
    return predictions_df


@job
def scaled_forest_predict(
    spark: SparkSession, data_dir: str, recipe: Recipe = SCALED_FOREST
) -> DataFrame:
    """Fit a min-max scaler and forest pipeline on a random 75% split, and score all usable cards."""
    features_df = read_training_table(spark, data_dir)
    split_df = random_split(
        features_df.filter(is_usable(features_df)), KEY_COLUMN, test_share=0.25
    )
    return predict_cards(
        fit_cards(recipe, split_df.filter(col("split") == TRAIN)), split_df, "split"
    )


@job
def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Encode metadata rows to a saved model's feature schema and predict their rarity.

    Without ``model_path``, the rarity forest is first fitted on the whole feature table and saved.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    metadata_df = read_table(spark, data_dir, "card_metadata")
    if model_path is None:
        model_path = f"{out_dir}/{MODEL_NAME}"
        fit_cards(RARITY_FOREST, read_training_table(spark, data_dir)).save(
            spark, model_path
        )
    model = load_model(spark, model_path)
    predictions_df = predict_cards(
        model, encode_for_model(metadata_df, model.features, model.origins)
    )
    return write_table(predictions_df, out_dir, "predictions")


@job
def forest_feature_importance(
    spark: SparkSession, data_dir: str, recipe: Recipe = RARITY_FOREST
) -> DataFrame:
    """Rank the features by their importance in a forest fitted on all usable cards."""
    features_df = read_table(spark, data_dir, "card_features")
    ranges = MinMaxScaler.fit(
        features_df.filter(is_usable(features_df)), get_feature_columns(features_df)
    ).ranges
    is_constant = {name: low == high for name, (low, high) in ranges.items()}
    importances = dict.fromkeys(ranges, 0.0)
    if not all(is_constant.values()):
        importances = fit_cards(recipe, features_df).importances()
    ranked = enumerate(
        sorted(importances, key=lambda name: (-importances[name], name)), start=1
    )
    return create_literal_df(
        spark,
        [(name, importances[name], rank, is_constant[name]) for rank, name in ranked],
        "feature STRING, importance DOUBLE, importance_rank INT, is_constant BOOLEAN",
    )


def read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature table and validate that it is non-empty and has the label column."""
    return validate_dataset(read_table(spark, data_dir, "card_features"), LABEL_COLUMN)


def is_usable(features_df: DataFrame) -> Column:
    """Return a predicate for rows that have a label and a finite value for every feature."""
    return all_finite(features_df, [*get_feature_columns(features_df), LABEL_COLUMN])


def quarantine_unusable_rows(features_df: DataFrame, out_dir: str) -> None:
    """Write rows unusable for training to ``unusable_rows``, and the totals to ``row_counts``."""
    usable = is_usable(features_df)
    counts_df = features_df.agg(count_if(usable), count_if(~usable)).toDF(
        "n_usable", "n_unusable"
    )
    write_tables(
        {"unusable_rows": features_df.filter(~usable), "row_counts": counts_df}, out_dir
    )


def build_card_examples(features_df: DataFrame) -> Examples:
    """Build training examples from the usable rows of a feature table."""
    return Examples.of(
        features_df.filter(is_usable(features_df)),
        KEY_COLUMN,
        get_feature_columns(features_df),
        LABEL_COLUMN,
    )


def fit_cards(recipe: Recipe, features_df: DataFrame) -> Model:
    """Fit the model defined by ``recipe`` on the usable rows of a feature table."""
    return Model.fit(recipe, build_card_examples(features_df))


def predict_cards(
    model: Model | ShardedForest, features_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each card's id, ``label``, passthrough columns and ``predicted`` rarity code."""
    input_df = ensure_min_partitions(features_df)
    output_cols = [KEY_COLUMN, LABEL_COLUMN, *passthrough_cols]
    scored_df = (
        model.predict(input_df, output_cols)
        if isinstance(model, Model)
        else model.predict(input_df)
    )
    return scored_df.select(
        KEY_COLUMN, col(LABEL_COLUMN).alias("label"), *passthrough_cols, "predicted"
    )


def split_train_test(features_df: DataFrame) -> DataFrame:
    """Return the usable rows of a feature table, with a stratified 30% marked as the test set."""
    return stratified_split(
        features_df.filter(is_usable(features_df)), KEY_COLUMN, LABEL_COLUMN
    )


def save_with_test_set(model: Model, split_df: DataFrame, out_dir: str) -> None:
    """Atomically replace the ``model`` and held-out test set that monitoring reads."""
    model.save(
        split_df.sparkSession, f"{out_dir}/{MODEL_NAME}", _select_test_set(split_df)
    )


def locate_model_and_test_set(
    spark: SparkSession, training_dir: str
) -> tuple[str, str]:
    """Return the current model's path and the folder that contains its ``test`` table.

    Neither is affected by a concurrent training run. For a model saved without a test set, falls
    back to the test set in ``training_dir``.
    """
    model_path = f"{training_dir}/{MODEL_NAME}"
    release_path = get_latest_release_path(spark, model_path) or model_path
    return release_path, (
        release_path
        if storage.exists(spark, table_path(release_path, TEST))
        else training_dir
    )


def train_for_monitoring(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Fit the rarity forest as the training job does, and write only the model and its test set."""
    split_df = split_train_test(read_training_table(spark, data_dir))
    save_with_test_set(
        fit_cards(RARITY_FOREST, split_df.filter(col("split") == TRAIN)),
        split_df,
        out_dir,
    )


def write_evaluation(predictions_df: DataFrame, out_dir: str) -> None:
    """Write the ``metrics`` (accuracy and mean absolute error) and ``class_report`` tables."""
    confusion_counts = metrics.pair_counts(predictions_df, "label", "predicted")
    reports = {
        "metrics": metrics.summarize_errors(confusion_counts),
        "class_report": metrics.class_report(confusion_counts),
    }
    write_tables(reports, out_dir)


def _select_test_set(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split") == TEST).drop("split")
