"""Compute model quality metrics from the prediction log and the monitoring runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from cardloom.functions.times import utc_date
from cardloom.operators.cleaning import deduplicate_by_key
from cardloom.operators.metrics import filter_complete_pairs, count_where, pair_counts
from cardloom.operators.quality import ACCURACY_THRESHOLD, apply_gate
from cardloom.operators.ranking import top_k_rows
from cardloom.workspace import stage

ALERT_FIELDS = ("accuracy", "threshold", "test_status", "test_log")


def deduplicate_predictions(predictions: DataFrame, *keep: str) -> DataFrame:
    """Deduplicate by ``prediction_id``, selecting only the ID, labels and ``keep`` columns."""
    return deduplicate_by_key(
        predictions.select("prediction_id", "y_true", "y_pred", *keep), "prediction_id"
    )


def count_confusion_by_run(predictions: DataFrame) -> DataFrame:
    """Count each run's predictions by true and predicted label."""
    return pair_counts(deduplicate_predictions(predictions, "run_id"), by=["run_id"])


def count_confusion_by_model(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each named model's predictions by run and label pair, excluding missing labels."""
    return count_confusion_by_run(filter_complete_pairs(predictions)).join(
        _get_model_names(runs), "run_id"
    )


def get_top_models(predictions: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` models with the highest accuracy, pooled over their runs."""
    n_correct = count_where(col("y_true") == col("y_pred"))
    model_metrics_df = (
        count_confusion_by_model(predictions, runs)
        .groupBy("model_name")
        .agg(
            count_distinct("run_id").alias("n_runs"),
            F.sum("n").alias("n_predictions"),
            (n_correct / F.sum("n")).alias("accuracy"),
        )
    )
    return top_k_rows(
        model_metrics_df, [desc("accuracy"), "model_name"], k, "model_rank"
    )


def apply_quality_gate(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Apply the quality gate to every run. Predictions with a null label count as incorrect here."""
    n_correct = count_where(col("y_true") == col("y_pred"))
    run_metrics_df = (
        count_confusion_by_run(predictions)
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("n_predictions"),
            (n_correct / F.sum("n")).alias("accuracy"),
        )
    )
    return apply_gate(
        runs.join(run_metrics_df, "run_id", "left").fillna({"n_predictions": 0})
    )


def count_errors_by_card_name(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """Count over- and underpredictions across each card name's printings, with accuracy and MAE.

    Predictions are aggregated to one row per card before the join, so frequently scored cards and
    frequently reprinted names do not cause skew.
    """
    error = col("y_pred").cast("bigint") - col("y_true")
    scored_df = filter_complete_pairs(predictions).filter(col("card_id").isNotNull())
    card_errors_df = (
        deduplicate_predictions(scored_df, "card_id")
        .groupBy("card_id")
        .agg(
            count("*").alias("n"),
            count_if(error > 0).alias("high"),
            count_if(error < 0).alias("low"),
            F.sum(F.abs(error)).alias("distance"),
        )
    )
    card_names_df = records.select("card_id", "name").filter(col("name").isNotNull())
    n_predictions = F.sum("n")
    n_too_high = F.sum("high")
    n_too_low = F.sum("low")
    return (
        card_errors_df.join(card_names_df, "card_id")
        .groupBy("name")
        .agg(
            n_predictions.alias("n_predictions"),
            count("*").alias("n_cards"),
            n_too_high.alias("n_too_high"),
            n_too_low.alias("n_too_low"),
            ((n_predictions - n_too_high - n_too_low) / n_predictions).alias(
                "accuracy"
            ),
            (F.sum("distance") / n_predictions).alias("mae"),
        )
    )


def daily_accuracy(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each named model's accuracy per UTC day, flagging values below the threshold.

    Supports streaming input.
    """
    timestamped_df = predictions.filter(col("scored_at").isNotNull())
    n_correct = count_if(col("y_true") == col("y_pred"))
    accuracy = n_correct / count("*")
    # Stateful streams do not use adaptive query execution, so measure the runs' size up front.
    model_names_df = stage(_get_model_names(runs)).for_join()
    return (
        deduplicate_predictions(timestamped_df, "run_id", "scored_at")
        .join(model_names_df, "run_id")
        .groupBy("model_name", utc_date(col("scored_at")).alias("score_date"))
        .agg(
            count("*").alias("n_predictions"),
            n_correct.alias("n_correct"),
            accuracy.alias("accuracy"),
            (accuracy < ACCURACY_THRESHOLD).alias("alert"),
        )
    )


def _get_model_names(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "model_name").filter(col("model_name").isNotNull())
