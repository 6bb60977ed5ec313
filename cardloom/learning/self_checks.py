"""Smoke checks that a saved model and its test set can be monitored, regardless of accuracy."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardloom.errors import CardloomError
from cardloom.learning.saved_models import load_model
from cardloom.learning.sharded_forest import ShardedForest
from cardloom.operators.metrics import evaluate
from cardloom.operators.quality import FAILED, validate_dataset
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import ensure_min_partitions

CHECKS = ("load", "dataset", "predict", "metric")
CHECK_RESULT_SCHEMA = "test_status STRING, failed_check STRING, n_passed INT, n_predicted BIGINT, test_log STRING"
# (label, prediction) pairs with a known accuracy, used to verify the metric.
KNOWN_PAIRS = [(0, 0), (1, 1), (1, 0), (1, 1), (0, 0)]
KNOWN_ACCURACY = 0.8


class CheckResult(NamedTuple):
    """Outcome of the checks; ``test_log`` has one line per check that ran."""

    test_status: str
    failed_check: str | None
    n_passed: int
    n_predicted: int | None
    test_log: str


def check_model(
    spark: SparkSession,
    model_path: str,
    read_test_set: Callable[[], DataFrame],
    label: str,
) -> CheckResult:
    """Run the ``CHECKS`` in order and stop at the first failure."""
    log_lines, n_predicted = [], None
    try:
        for check_name, n_predicted in zip(
            CHECKS, _run_checks(spark, model_path, read_test_set, label)
        ):
            log_lines.append(f"{check_name}: passed")
    except (CardloomError, PySparkException, Py4JJavaError) as error:
        check_name = CHECKS[len(log_lines)]
        log = "\n".join([*log_lines, f"{check_name}: {error}"])
        return CheckResult(FAILED, check_name, len(log_lines), n_predicted, log)
    return CheckResult(
        "PASSED", None, len(log_lines), n_predicted, "\n".join(log_lines)
    )


def _run_checks(
    spark: SparkSession,
    model_path: str,
    read_test_set: Callable[[], DataFrame],
    label: str,
) -> Iterator[int | None]:
    """Yield the prediction count after each passing check, or None if it is not yet known."""
    model = load_model(spark, model_path)
    if isinstance(model, ShardedForest):
        model.check_members(spark)
    yield None

    test_set = validate_dataset(read_test_set(), label)
    yield None

    n_rows = test_set.count()
    test_df = ensure_min_partitions(test_set)
    scored_df = (
        model.predict(test_df)
        if isinstance(model, ShardedForest)
        else model.predict(test_df, [])
    )
    n_predicted = scored_df.select(count("predicted")).first()[0]
    if n_predicted != n_rows:
        raise CardloomError(f"{n_rows} rows got {n_predicted} predictions.")
    yield n_predicted

    accuracy = evaluate(
        create_literal_df(spark, KNOWN_PAIRS, "y INT, p INT"), "y", "p"
    ).accuracy
    if not math.isclose(accuracy, KNOWN_ACCURACY, rel_tol=0, abs_tol=1e-9):
        raise CardloomError(
            f"An accuracy of {KNOWN_ACCURACY} was computed as {accuracy}."
        )
    yield n_predicted
