"""Model monitoring jobs and quality reports on the prediction log."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, desc

from cardloom import schemas
from cardloom.cards import predictions
from cardloom.cards.features import LABEL_COLUMN
from cardloom.learning.saved_models import load_model
from cardloom.learning.self_checks import CHECK_RESULT_SCHEMA, check_model
from cardloom.operators import metrics
from cardloom.operators.quality import (
    ACCURACY_THRESHOLD,
    apply_gate,
    require_rows,
    validate_dataset,
)
from cardloom.operators.splitting import TEST
from cardloom.plans import training
from cardloom.registry import job
from cardloom.sources.tables import create_literal_df, read_table, write_table
from cardloom.sources.versioned import VersionedTable
from cardloom.workspace import checkpoint, resolve_output_folder

log = logging.getLogger(__name__)


@job
def model_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_dir: str | None = None,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Score the saved model on its test set, and alert on low accuracy or failed self-checks.

    ``training_dir`` is the output folder of the training job; if omitted, a model is trained first.
    Self-check results come from the latest run that :func:`model_self_checks` recorded in
    ``out_dir``, falling back to the latest run in ``monitor_runs``. The result is appended to the
    versioned table ``model_alerts`` only if it triggers an alert.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    check_runs_table = _open_check_runs_table(spark, out_dir)
    runs_df = (
        check_runs_table.read()
        if check_runs_table.version() >= 0
        else read_table(spark, data_dir, "monitor_runs")
    )
    if training_dir is None:
        training_dir = out_dir
        training.train_for_monitoring(spark, data_dir, training_dir)

    model_path, test_dir = training.locate_model_and_test_set(spark, training_dir)
    model = load_model(spark, model_path)
    test_df = validate_dataset(read_table(spark, test_dir, TEST), LABEL_COLUMN)
    predictions_df = training.predict_cards(model, test_df)
    is_correct = col("predicted") == col("label")
    n_test, n_correct = predictions_df.agg(count("*"), count_if(is_correct)).first()
    sorted_runs_df = runs_df.orderBy(desc("started_at"), desc("run_id")).select(
        "test_status", "test_log"
    )
    results_df = create_literal_df(
        spark,
        [
            (
                n_test,
                n_correct,
                n_correct / n_test,
                *(sorted_runs_df.first() or (None, None)),
            )
        ],
        "n_test BIGINT, n_correct BIGINT, accuracy DOUBLE, test_status STRING, test_log STRING",
    )

    gate_results_df = apply_gate(results_df, threshold)
    alerts_df = gate_results_df.filter("alert").select(
        current_timestamp().alias("raised_at"), *predictions.ALERT_FIELDS
    )
    if alert := alerts_df.first():
        log.warning(
            "Model alert: accuracy %.4f, checks %s.", alert.accuracy, alert.test_status
        )
        VersionedTable(spark, f"{out_dir}/model_alerts", alerts_df.schema).add(
            alerts_df
        )
    return gate_results_df.select(
        "n_test", "n_correct", "accuracy", "threshold", "test_status", "alert"
    )


@job
def model_self_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Check that a saved model loads and can score its test set, and record the result.

    ``data_dir`` is the output folder of a training job, or contains a ``test`` table. Its ``model``
    is checked unless ``model_path`` is given. A failed check does not fail the job. The status and
    log are appended to the versioned table ``check_runs``, which :func:`model_monitoring_run` reads.
    """
    default_model_path, test_dir = training.locate_model_and_test_set(spark, data_dir)
    model_path = model_path or default_model_path
    started_at = datetime.now(timezone.utc)
    result = check_model(
        spark, model_path, lambda: read_table(spark, test_dir, TEST), LABEL_COLUMN
    )
    check_runs_table = _open_check_runs_table(
        spark, resolve_output_folder(spark, out_dir)
    )
    run_row = (
        check_runs_table.version() + 1,
        model_path,
        started_at,
        result.test_status,
        result.test_log,
    )
    check_runs_table.add(
        create_literal_df(spark, [run_row], schemas.TABLE_SCHEMAS["monitor_runs"])
    )
    return create_literal_df(spark, [result], CHECK_RESULT_SCHEMA)


@job
def quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the quality gate to every past monitoring run and flag those that trigger an alert.

    Alerts are appended to the versioned table ``run_alerts``, skipping runs already recorded there.
    """
    runs_df = read_table(spark, data_dir, "monitor_runs")
    gate_results_df = checkpoint(
        predictions.apply_quality_gate(runs_df, _read_prediction_log(spark, data_dir))
    )
    alerts_df = gate_results_df.filter("alert").select(
        "run_id", *predictions.ALERT_FIELDS
    )
    alerts_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/run_alerts", alerts_df.schema
    )
    alerts_table.add(alerts_df.join(alerts_table.read(), "run_id", "left_anti"))
    return gate_results_df.select(
        "run_id",
        "n_predictions",
        "accuracy",
        "test_status",
        "below_threshold",
        "tests_failed",
        "alert",
    )


@job
def run_accuracy_mae(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Compute each run's accuracy and mean absolute error on the class codes.

    If ``run_id`` is given, evaluates only that run and fails if it has no scored rows.
    """
    predictions_df = _read_prediction_log(spark, data_dir)
    if run_id is not None:
        predictions_df = predictions_df.filter(col("run_id") == run_id)
        require_rows(
            metrics.filter_complete_pairs(predictions_df),
            f"The set of scored rows of run {run_id}",
        )
    return metrics.summarize_errors(
        predictions.count_confusion_by_run(predictions_df), ["run_id"]
    ).drop("n_correct")


@job
def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's precision, recall, F1 and support per class to ``class_report``."""
    confusion_counts_df = predictions.count_confusion_by_run(
        metrics.filter_complete_pairs(_read_prediction_log(spark, data_dir))
    )
    report_df = metrics.class_report(confusion_counts_df, ["run_id"])
    return write_table(report_df, resolve_output_folder(spark, out_dir), "class_report")


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix of actual versus predicted rarity."""
    runs_df = read_table(spark, data_dir, "monitor_runs")
    confusion_counts_df = predictions.count_confusion_by_model(
        _read_prediction_log(spark, data_dir), runs_df
    )
    return metrics.build_confusion_matrix(confusion_counts_df, ["model_name"])


@job
def top_models(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` models, ranked by accuracy across all their runs."""
    runs_df = read_table(spark, data_dir, "monitor_runs")
    return predictions.get_top_models(_read_prediction_log(spark, data_dir), runs_df, k)


@job
def error_analysis_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and direction of rarity misclassifications for each card name."""
    records_df = read_table(spark, data_dir, "card_records")
    return predictions.count_errors_by_card_name(
        _read_prediction_log(spark, data_dir), records_df
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _open_check_runs_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{folder}/check_runs", schemas.TABLE_SCHEMAS["monitor_runs"]
    )
