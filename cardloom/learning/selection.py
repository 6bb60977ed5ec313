"""Model selection by cross-validated accuracy, sharing fits and scoring passes across recipes.

Spark's ``CrossValidator`` fits every candidate from scratch and keeps only mean scores. Here

- each preprocessor is fitted once per fold, and its output is reused by all later candidates;
- trees and forests that differ only in tree count, depth, or a monotonic scaler are evaluated as
  truncations of one forest, and all those forests are trained jointly (``tree_growth``);
- other classifiers are fitted concurrently, and scored in one pass over each preprocessed fold.

The folds cover all rows. Only the training set can be capped; validation folds are scored in full.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import or_
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from cardloom import limits
from cardloom.errors import EmptyDatasetError
from cardloom.functions.values import quoted
from cardloom.learning.examples import Examples
from cardloom.learning.recipes import (
    CLASS_NO,
    MAX_TREE_DEPTH,
    PREDICTED_NO,
    PREPROCESSORS,
    RARITY_FOREST,
    SCALED_FOREST,
    VECTOR,
    Recipe,
)
from cardloom.learning.tree_growth import Binned, ForestSize, count_correct, grow
from cardloom.learning.tree_nodes import ForestParams
from cardloom.operators.splitting import SEED, stratified_folds
from cardloom.session import MAX_CONCURRENT_ACTIONS, run_together
from cardloom.sources.tables import write_table
from cardloom.workspace import checkpoint, resolve_output_folder

DEFAULT_CANDIDATES = (
    RARITY_FOREST,
    SCALED_FOREST,
    Recipe.of("logistic_regression", "standard", regParam=0.001),
    Recipe.of("decision_tree", maxDepth=8, minInstancesPerNode=10),
)

# Hyperparameters supported by joint training, with Spark's defaults for a single tree.
TREE_DEFAULTS = {
    "numTrees": 1,
    "maxDepth": 5,
    "featureSubsetStrategy": "auto",
    "minInstancesPerNode": 1,
    "impurity": "gini",
    "bootstrap": False,
    "seed": SEED,
}
JOINT_TRAINING_DEFAULTS = {
    "decision_tree": TREE_DEFAULTS,
    "random_forest": TREE_DEFAULTS | {"numTrees": 20, "bootstrap": True},
}
MONOTONIC_PREPROCESSORS = ("min_max", "standard", "max_abs")


@dataclass(frozen=True)
class Trial:
    """A recipe and its per-fold validation accuracy."""

    recipe: Recipe
    fold_accuracies: tuple[float, ...]
    generation: int = 0

    @property
    def accuracy(self) -> float:
        """Mean accuracy across folds."""
        return fmean(self.fold_accuracies)


def rank_trials(trials: Iterable[Trial]) -> list[Trial]:
    """Sort trials by descending accuracy, breaking ties by recipe description."""
    return sorted(trials, key=lambda trial: (-trial.accuracy, trial.recipe.describe()))


@dataclass(frozen=True, eq=False)
class Fold:
    """Training ``examples`` sampled from the other folds, and this fold's ``held_out`` rows."""

    examples: Examples
    held_out: DataFrame
    n_held_out: int

    def prepared(self, preprocessor: str) -> "Fold":
        """Fit a preprocessor on the training set only, and apply it to both sets."""
        stage = PREPROCESSORS[preprocessor](inputCol=VECTOR, outputCol="_prepared")
        pipeline_model = Pipeline(stages=[stage]).fit(self.examples.rows)
        columns = self.examples.key, col("_prepared").alias(VECTOR), CLASS_NO
        train_df, held_out_df = (
            pipeline_model.transform(df).select(*columns)
            for df in (self.examples.rows, self.held_out)
        )
        return Fold(
            self.examples.with_rows(checkpoint(train_df)), held_out_df, self.n_held_out
        )

    @cached_property
    def binned(self) -> tuple[Binned, Binned]:
        """The training and held-out sets, both binned with the training set's bin edges."""
        train = Binned.of(self.examples)
        return train, Binned.at(
            train.bins, self.held_out, self.examples.key, self.n_held_out
        )

    def growth(self, family: Recipe, sizes: Sequence[ForestSize]) -> ForestParams:
        """Return the parameters for training a recipe family's forest on this fold."""
        return build_forest_params(
            family, sizes, self.examples, len(self.binned[0].bins.edges)
        )

    def fit(self, recipe: Recipe) -> PipelineModel:
        """Fit a recipe's classifier. Its preprocessor must already have been applied."""
        classifier_only = recipe.but(preprocessor="none")
        return classifier_only.pipeline(
            self.examples.n_bins, MAX_CONCURRENT_ACTIONS
        ).fit(self.examples.rows)

    def count_correct(self, models: Sequence[PipelineModel]) -> Sequence[int]:
        """Count each model's correct predictions on the held-out rows in a single pass."""
        df = self.held_out
        flag_cols = [f"_is_right_{i}" for i in range(len(models))]
        for flag_col, model in zip(flag_cols, models):
            is_correct = col(PREDICTED_NO) == col(CLASS_NO)
            df = model.transform(df).withColumn(flag_col, is_correct).drop(PREDICTED_NO)
        return df.select(*map(count_if, flag_cols)).first()


class CrossValidation:
    """Fixed stratified folds over all labelled rows, reusable for scoring any number of recipes.

    Each fit uses at most ``bound`` rows from the other folds, with every class represented.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        n_folds: int = 5,
        bound: limits.Limit = limits.FIT_ROW_LIMIT,
    ):
        # Most passes need only keys and labels, or one fold; a table allows column/partition pruning.
        projected_df = df.select(*map(quoted, dict.fromkeys([key, label, *features])))
        assigned_df = stratified_folds(projected_df, key, label, n_folds)
        folds_df = write_table(
            assigned_df, resolve_output_folder(df.sparkSession, None), "folds", ["fold"]
        )
        fold_sizes = dict(folds_df.groupBy("fold").count().collect())
        if len(fold_sizes) < n_folds:
            raise EmptyDatasetError(
                f"{sum(fold_sizes.values())} rows cannot fill {n_folds} folds."
            )

        def build_fold(fold_id: int) -> Fold:
            is_held_out = col("fold") == fold_id
            examples = Examples.of(
                folds_df.filter(~is_held_out), key, features, label, bound
            )
            held_out_df = checkpoint(
                examples.encode(folds_df.filter(is_held_out), label)
            )
            return Fold(examples, held_out_df, fold_sizes[fold_id])

        self._run = partial(run_together, df.sparkSession)
        self.folds: list[Fold] = self._run(
            partial(build_fold, fold_id) for fold_id in range(n_folds)
        )
        self._run(partial(getattr, fold.examples, "rows") for fold in self.folds)
        self._prepared = {"none": self.folds}

    def score(self, recipes: Sequence[Recipe]) -> list[Trial]:
        """Return each recipe's accuracy on every fold, training on rows from the other folds."""
        tree_recipes = [recipe for recipe in recipes if supports_joint_training(recipe)]
        other_recipes = [recipe for recipe in recipes if recipe not in tree_recipes]
        self._prepare(
            {
                *map(_effective_tree_preprocessor, tree_recipes),
                *(recipe.preprocessor for recipe in other_recipes),
            }
        )
        scoring_jobs = partial(self._score_trees, tree_recipes), partial(
            self._score_others, other_recipes
        )
        accuracies = or_(*self._run(scoring_jobs))
        return [Trial(recipe, tuple(accuracies[recipe])) for recipe in recipes]

    def _prepare(self, preprocessors: set[str]) -> None:
        missing = preprocessors - self._prepared.keys()
        results = iter(
            self._run(partial(f.prepared, name) for name in missing for f in self.folds)
        )
        self._prepared |= {
            name: [next(results) for _ in self.folds] for name in missing
        }

    def _score_trees(self, recipes: Sequence[Recipe]) -> dict[Recipe, list[float]]:
        families: dict[Recipe, dict[Recipe, ForestSize]] = defaultdict(dict)
        for recipe in recipes:
            family, size = get_family_and_size(recipe)
            families[family][recipe] = size
        family_folds = [
            (f, fold) for f in families for fold in self._prepared[f.preprocessor]
        ]
        if not family_folds:
            return {}
        self._run(
            partial(getattr, fold, "binned")
            for fold in {fold for _, fold in family_folds}
        )

        sizes = {
            family: sorted(set(members.values()))
            for family, members in families.items()
        }
        forests = grow(
            [(fold.binned[0], fold.growth(f, sizes[f])) for f, fold in family_folds]
        )
        n_correct = count_correct(
            forests, [(fold.binned[1], sizes[f]) for f, fold in family_folds]
        )
        accuracies = defaultdict(list)
        for forest_id, (family, fold) in enumerate(family_folds):
            for recipe, size in families[family].items():
                accuracies[recipe].append(n_correct[forest_id, size] / fold.n_held_out)
        return accuracies

    def _score_others(self, recipes: Sequence[Recipe]) -> dict[Recipe, list[float]]:
        recipes_by_fold = defaultdict(list)
        for recipe in dict.fromkeys(recipes):
            for fold in self._prepared[recipe.preprocessor]:
                recipes_by_fold[fold].append(recipe)
        pairs = [
            (fold, recipe)
            for fold, fold_recipes in recipes_by_fold.items()
            for recipe in fold_recipes
        ]
        models = dict(
            zip(pairs, self._run(partial(fold.fit, recipe) for fold, recipe in pairs))
        )
        scoring_jobs = [
            partial(
                fold.count_correct, [models[fold, recipe] for recipe in fold_recipes]
            )
            for fold, fold_recipes in recipes_by_fold.items()
        ]
        accuracies = defaultdict(list)
        for (fold, fold_recipes), counts in zip(
            recipes_by_fold.items(), self._run(scoring_jobs)
        ):
            for recipe, n_correct in zip(fold_recipes, counts):
                accuracies[recipe].append(n_correct / fold.n_held_out)
        return accuracies


def _effective_tree_preprocessor(recipe: Recipe) -> str:
    return (
        "none"
        if recipe.preprocessor in MONOTONIC_PREPROCESSORS
        else recipe.preprocessor
    )


def supports_joint_training(recipe: Recipe) -> bool:
    """Check whether joint training supports the recipe's classifier and hyperparameters.

    Anything else falls back to Spark ML's classifier, which may accept or reject it.
    """
    defaults = JOINT_TRAINING_DEFAULTS.get(recipe.classifier, {})
    settings = defaults | dict(recipe.settings)
    return (
        0 < len(defaults) == len(settings)
        and 0 <= settings["maxDepth"] <= MAX_TREE_DEPTH
        and min(settings["numTrees"], settings["minInstancesPerNode"]) >= 1
        and settings["impurity"] in ("gini", "entropy")
        and bool(
            re.fullmatch(
                r"auto|all|sqrt|0\.0*[1-9]\d*", settings["featureSubsetStrategy"]
            )
        )
    )


def get_family_and_size(recipe: Recipe) -> tuple[Recipe, ForestSize]:
    """Split a tree recipe into its family (the size-independent settings) and its forest size."""
    settings = JOINT_TRAINING_DEFAULTS[recipe.classifier] | dict(recipe.settings)
    size = ForestSize(settings.pop("numTrees"), settings.pop("maxDepth"))
    if settings["featureSubsetStrategy"] == "auto":
        settings["featureSubsetStrategy"] = "sqrt" if size.n_trees > 1 else "all"
    return (
        Recipe.of("random_forest", _effective_tree_preprocessor(recipe), **settings),
        size,
    )


def build_forest_params(
    family: Recipe, sizes: Sequence[ForestSize], examples: Examples, n_features: int
) -> ForestParams:
    """Build the parameters of the smallest forest in a family that covers all the given sizes."""
    settings = dict(family.settings)
    depths = sorted({-1, *(size.max_depth for size in sizes)})
    strategy = settings["featureSubsetStrategy"]
    subset_sizes = {"all": n_features, "sqrt": math.sqrt(n_features)}
    return ForestParams(
        *map(max, zip(*sizes)),
        features_per_node=math.ceil(
            subset_sizes.get(strategy) or float(strategy) * n_features
        ),
        min_leaf=settings["minInstancesPerNode"],
        impurity=settings["impurity"],
        bootstrap=settings["bootstrap"],
        seed=settings["seed"],
        n_features=n_features,
        n_bins=examples.n_bins,
        n_classes=len(examples.classes),
        counted_depth=depths[-2],
    )
