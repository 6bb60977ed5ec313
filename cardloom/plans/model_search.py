"""Cross-validated model selection jobs. The 30% test split is never used for selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom import limits
from cardloom.cards.features import KEY_COLUMN, LABEL_COLUMN, get_feature_columns
from cardloom.learning.evolution import Search
from cardloom.learning.recipes import Recipe
from cardloom.learning.selection import (
    DEFAULT_CANDIDATES,
    CrossValidation,
    Trial,
    rank_trials,
)
from cardloom.operators.metrics import evaluate
from cardloom.operators.splitting import TEST, TRAIN
from cardloom.plans import training
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources.tables import create_literal_df, write_table
from cardloom.workspace import checkpoint, resolve_output_folder

N_TOP_MODELS = 3
RANKING_SCHEMA = (
    "model_rank INT, candidate STRING, generation INT, fold_accuracies ARRAY<DOUBLE>, "
    "cv_accuracy DOUBLE, test_accuracy DOUBLE, n_train BIGINT, n_test BIGINT"
)


@job
def cross_validated_model_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Recipe] = DEFAULT_CANDIDATES,
    n_folds: int = 5,
) -> DataFrame:
    """Cross-validate a fixed set of classifiers, refit and save the best, and return the top three.

    Writes every candidate's score to ``candidate_scores``, and the best ``model`` with its test
    ``metrics`` and ``class_report``. The folds cover all training rows; each fit uses all rows of
    the other folds, unless the session sets ``spark.cardloom.maxFitRows``.
    """
    ranking_df = _run_model_selection(
        spark,
        data_dir,
        out_dir,
        n_folds,
        limits.FIT_ROW_LIMIT,
        lambda cv: cv.score(candidates),
    )
    return ranking_df.drop("generation")


@job
def evolutionary_model_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    population: int = Search.population,
    generations: int = Search.generations,
    n_folds: int = 5,
) -> DataFrame:
    """Evolve preprocessor and classifier combinations, save the best and return the top three.

    Writes the same outputs as :func:`cross_validated_model_ranking`, with the generation that
    produced each candidate. The defaults evaluate 80 candidates, each scored on all training rows.
    Each fold's fit uses up to ``spark.cardloom.maxSearchRows`` rows from the other folds. The best
    candidate is then refitted like any other model and evaluated on the full test set.
    """
    search = Search(population, generations)
    return _run_model_selection(
        spark,
        data_dir,
        out_dir,
        n_folds,
        limits.SEARCH_ROW_LIMIT,
        lambda cv: search.run(cv.score),
    )


def _run_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    n_folds: int,
    row_limit: limits.Limit,
    run_trials: Callable[[CrossValidation], list[Trial]],
) -> DataFrame:
    out_dir = resolve_output_folder(spark, out_dir)
    split_df = training.split_train_test(training.read_training_table(spark, data_dir))
    train_df = split_df.filter(col("split") == TRAIN)
    cv = CrossValidation(
        train_df,
        KEY_COLUMN,
        get_feature_columns(train_df),
        LABEL_COLUMN,
        n_folds,
        row_limit,
    )
    trials = rank_trials(run_trials(cv))
    n_train = sum(fold.n_held_out for fold in cv.folds)

    best_model = training.fit_cards(trials[0].recipe, train_df)
    predictions_df = checkpoint(
        training.predict_cards(best_model, split_df.filter(col("split") == TEST))
    )
    test_metrics, _, _ = run_together(
        spark,
        [
            lambda: evaluate(predictions_df, "label", "predicted"),
            lambda: training.write_evaluation(predictions_df, out_dir),
            lambda: training.save_with_test_set(best_model, split_df, out_dir),
        ],
    )

    ranking_rows = [
        (
            rank,
            trial.recipe.describe(),
            trial.generation,
            trial.fold_accuracies,
            trial.accuracy,
            test_metrics.accuracy if rank == 1 else None,
            n_train,
            test_metrics.n_scored,
        )
        for rank, trial in enumerate(trials, start=1)
    ]
    write_table(
        create_literal_df(spark, ranking_rows, RANKING_SCHEMA),
        out_dir,
        "candidate_scores",
    )
    return create_literal_df(spark, ranking_rows[:N_TOP_MODELS], RANKING_SCHEMA)
