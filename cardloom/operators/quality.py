"""Fail-fast dataset validation, and the quality gate that triggers alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from cardloom.errors import EmptyDatasetError, MissingColumnError
from cardloom.functions.values import column, null_if_empty, default_if_null

# Minimum accuracy to pass the quality gate, and the default values for missing results.
ACCURACY_THRESHOLD = 0.65
MISSING_ACCURACY = -999.0
FAILED = "FAILED"


def require_rows(df: DataFrame, dataset_name: str = "Dataset") -> DataFrame:
    """Return ``df``, or raise ``EmptyDatasetError`` if it has no rows."""
    if df.isEmpty():
        raise EmptyDatasetError(f"{dataset_name} is empty.")
    return df


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnError`` listing the missing columns."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnError(
            f"Dataset has no column {', '.join(map(repr, missing))}."
        )
    return df


def validate_dataset(df: DataFrame, target: str) -> DataFrame:
    """Check that a training dataset is non-empty, then that it has the target column."""
    return require_columns(require_rows(df), target)


def get_dataset_status(df: DataFrame, name: str, target: str) -> DataFrame:
    """Report the outcome of the :func:`validate_dataset` checks as one row instead of raising."""
    has_target = target in df.columns
    n_null = (
        count_if(column(target).isNull()) if has_target else lit(None).cast("bigint")
    )
    n_rows = count("*")
    outcome = when(n_rows == 0, "empty").otherwise(
        "ok" if has_target else "missing_target"
    )
    return df.agg(
        lit(name).alias("dataset"),
        n_rows.alias("n_rows"),
        lit(has_target).alias("has_target"),
        n_null.alias("n_null_targets"),
        outcome.alias("outcome"),
    )


def apply_gate(results: DataFrame, threshold: float = ACCURACY_THRESHOLD) -> DataFrame:
    """Apply the quality gate to ``accuracy`` and ``test_status``; a missing result fails.

    Adds ``threshold``, ``below_threshold``, ``tests_failed`` and ``alert``. An accuracy equal to
    the threshold passes.
    """
    accuracy = default_if_null(col("accuracy"), MISSING_ACCURACY)
    status = default_if_null(null_if_empty(col("test_status")), FAILED)
    below_threshold = accuracy < threshold
    tests_failed = status == FAILED
    return results.withColumns(
        {
            "accuracy": accuracy,
            "test_status": status,
            "threshold": lit(threshold),
            "below_threshold": below_threshold,
            "tests_failed": tests_failed,
            "alert": below_threshold | tests_failed,
        }
    )
