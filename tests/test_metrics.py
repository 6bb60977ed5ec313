import pytest
from pyspark.sql.types import StructType
from pytest import approx

from cardloom.errors import EmptyDatasetError, MissingColumnError
from cardloom.operators import metrics, quality
from cardloom.plans import monitoring
from cardloom.sources.tables import create_literal_df
from tests.support import assert_rows_equal, collect_sorted_rows


def predictions(spark, y_true, y_pred):
    return create_literal_df(spark, zip(y_true, y_pred), "y_true INT, y_pred INT")


def test_evaluate_computes_accuracy_and_mae(spark):
    summary = metrics.evaluate(
        predictions(spark, [2, 2, 0, 1, 3, None], [2, 2, 0, 1, 0, 1])
    )
    assert summary == (5, 1, 4, approx(0.8), approx(0.6))


def test_evaluation_raises_on_empty_input(spark, odd_dir):
    with pytest.raises(EmptyDatasetError):
        metrics.evaluate(predictions(spark, [], []))
    with pytest.raises(EmptyDatasetError):
        monitoring.run_accuracy_mae(spark, odd_dir, run_id=6)
    assert (
        monitoring.run_accuracy_mae(spark, odd_dir, run_id=5).first().accuracy == 0.65
    )


def test_classes_without_support_or_predictions_score_zero(spark):
    pair_counts_df = metrics.pair_counts(predictions(spark, [0, 0, 0, 1], [0, 0, 2, 0]))
    assert_rows_equal(
        metrics.class_report(pair_counts_df),
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3),
            ("1", 0.0, 0.0, 0.0, 1),
            ("2", 0.0, 0.0, 0.0, 0),
            ("accuracy", None, None, 0.5, 4),
            ("macro avg", 2 / 9, 2 / 9, 2 / 9, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_validation_checks_empty_dataset_before_missing_target(spark):
    with pytest.raises(EmptyDatasetError, match=r"^Dataset is empty\.$"):
        quality.validate_dataset(
            spark.createDataFrame([], StructType()), "rarity_numeric"
        )
    with pytest.raises(MissingColumnError, match="rarity_numeric"):
        quality.validate_dataset(spark.range(1), "rarity_numeric")


def test_dataset_status_reports_validation_outcome(spark):
    df = predictions(spark, [1, None], [1, 1])
    assert collect_sorted_rows(quality.get_dataset_status(df, "a", "y_true")) == [
        ("a", 2, True, 1, "ok")
    ]
    assert quality.get_dataset_status(df, "a", "other").first()[2:] == (
        False,
        None,
        "missing_target",
    )
    assert (
        quality.get_dataset_status(df.limit(0), "a", "other").first().outcome == "empty"
    )


def test_quality_gate_passes_at_threshold_and_fails_on_missing_results(spark):
    results = [
        (0.65, "PASSED"),
        (0.6499, "PASSED"),
        (None, "PASSED"),
        (0.9, ""),
        (0.9, "failed"),
    ]
    results_df = create_literal_df(
        spark, results, "accuracy DOUBLE, test_status STRING"
    )
    alerts_df = quality.apply_gate(results_df)
    assert [row.alert for row in alerts_df.collect()] == [
        False,
        True,
        True,
        True,
        False,
    ]
