"""Classification metrics.

Predictions are first aggregated to counts per (true, predicted) pair. Every metric is derived from
that table, whose size depends on the number of classes and groups and not on the number of rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cardloom.errors import EmptyDatasetError

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def pair_counts(
    df: DataFrame,
    label_col: str = "y_true",
    prediction_col: str = "y_pred",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` for each observed (``y_true``, ``y_pred``) pair, including nulls."""
    grouped = df.groupBy(
        *by, col(label_col).alias("y_true"), col(prediction_col).alias("y_pred")
    )
    return grouped.agg(count("*").alias("n"))


def summarize_errors(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and mean absolute error over the pairs where both labels are non-null."""
    error = col("y_pred").cast("bigint") - col("y_true")
    n_scored = count_where(error.isNotNull())
    n_correct = count_where(error == 0)
    return pairs.groupBy(*by).agg(
        n_scored.alias("n_scored"),
        count_where(error.isNull()).alias("n_incomplete"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_scored).alias("accuracy"),
        try_divide(F.sum(F.abs(error) * col("n")), n_scored).alias("mae"),
    )


def evaluate(
    df: DataFrame, label_col: str = "y_true", prediction_col: str = "y_pred"
) -> Row:
    """Return the :func:`summarize_errors` row for a set of predictions; raise if none are scored."""
    summary = summarize_errors(pair_counts(df, label_col, prediction_col)).first()
    if not summary.n_scored:
        raise EmptyDatasetError("There are no scored predictions to evaluate.")
    return summary


def class_report(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus their averages and the accuracy.

    A score with a zero denominator is reported as 0.
    """
    label = col("label")
    y_true = col("y_true")
    y_pred = col("y_pred")
    n_correct = count_where(y_true == y_pred)
    support = count_where(y_true == label)
    n_predicted = count_where(y_pred == label)
    ratios = (
        (n_correct, n_predicted),
        (n_correct, support),
        (2 * n_correct, n_predicted + support),
    )
    class_scores = (
        filter_complete_pairs(pairs)
        .withColumn("label", explode(array_distinct(array(y_true, y_pred))))
        .groupBy(*by, label)
        .agg(
            *(
                _safe_divide(*ratio).alias(name)
                for name, ratio in zip(SCORE_COLUMNS, ratios)
            ),
            support.alias("support"),
            n_correct.alias("n_right"),
        )
    )

    total = F.sum("support")
    class_rows = collect_list(
        _build_report_row(label.cast("string"), map(col, SCORE_COLUMNS), col("support"))
    )
    weighted_scores = (
        _safe_divide(F.sum(col(score) * col("support")), total)
        for score in SCORE_COLUMNS
    )
    null_score = lit(None).cast("double")
    summary_rows = array(
        _build_report_row(
            lit("accuracy"),
            (null_score, null_score, _safe_divide(F.sum("n_right"), total)),
            total,
        ),
        _build_report_row(lit("macro avg"), map(avg, SCORE_COLUMNS), total),
        _build_report_row(lit("weighted avg"), weighted_scores, total),
    )
    report_rows = when(total > 0, concat(class_rows, summary_rows))
    return (
        class_scores.groupBy(*by)
        .agg(report_rows.alias("lines"))
        .select(*by, inline("lines"))
    )


def build_confusion_matrix(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a dense confusion matrix for each group, with 0 for pairs that never occur."""
    cells = col("cells")
    y_true = col("y_true")
    y_pred = col("y_pred")
    classes = array_union(cells["y_true"], cells["y_pred"])

    def sum_counts(selected_cells: Column) -> Column:
        return aggregate(
            selected_cells["n"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    true_class_cells = F.filter(cells, lambda cell: cell["y_true"] == y_true)
    n_predictions = sum_counts(
        F.filter(true_class_cells, lambda cell: cell["y_pred"] == y_pred)
    )
    return (
        filter_complete_pairs(pairs)
        .groupBy(*by, y_true, y_pred)
        .agg(F.sum("n").alias("n"))
        .groupBy(*by)
        .agg(collect_list(struct(y_true, y_pred, "n")).alias("cells"))
        .withColumn("y_true", explode(classes))
        .withColumn("y_pred", explode(classes))
        .select(
            *by,
            y_true,
            y_pred,
            n_predictions.alias("n_predictions"),
            _safe_divide(n_predictions, sum_counts(true_class_cells)).alias(
                "true_class_share"
            ),
        )
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Return the rows where both the true and the predicted label are non-null."""
    return pairs.filter(col("y_true").isNotNull() & col("y_pred").isNotNull())


def count_where(condition: Column) -> Column:
    """Return an aggregate over pair counts that counts the predictions matching ``condition``."""
    return zeroifnull(F.sum(when(condition, col("n"))))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def _build_report_row(
    name: Column, scores: Iterable[Column], support: Column
) -> Column:
    score_fields = (
        score.alias(score_name) for score_name, score in zip(SCORE_COLUMNS, scores)
    )
    return struct(name.alias("report_line"), *score_fields, support.alias("support"))
