"""Cross-validation with shared fits must give the same scores as fitting each candidate separately."""

import numpy as np
import pytest
from pytest import approx

from cardloom import limits
from cardloom.errors import EmptyDatasetError
from cardloom.learning import selection, tree_growth, tree_nodes
from cardloom.learning.recipes import RARITY_FOREST, Recipe
from cardloom.learning.selection import CrossValidation
from cardloom.learning.tree_nodes import RowBlock, ForestParams, Nodes
from cardloom.operators.splitting import stratified_sample
from cardloom.session import session_settings

FEATURES = ["wide", "narrow", "flag", "noise", "constant"]
TREE = Recipe.of("decision_tree", maxDepth=4, minInstancesPerNode=25)
FOREST = RARITY_FOREST.but(numTrees=12, maxDepth=6)


def make_noisy_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "pmod(hash(id, 1), 40) / 4 - 3 AS wide",
        "pmod(hash(id, 2), 5) AS narrow",
        "int(pmod(hash(id, 3), 4) = 0) AS flag",
        "pmod(hash(id, 4), 9) AS noise",
        "7 AS constant",
        "int(least(2, abs(wide + narrow * flag + pmod(hash(id, 5), 4)) / 3)) AS label",
    )


@pytest.fixture(scope="module")
def folds(spark):
    return CrossValidation(
        make_noisy_df(spark, 3000), "id", FEATURES, "label", n_folds=2
    )


def reference_fold_accuracies(cv, recipe):
    """Yield the accuracy of the Spark ML pipeline, fitted from scratch on each fold."""
    for fold in cv.folds:
        model = recipe.pipeline(fold.examples.n_bins).fit(fold.examples.rows)
        yield fold.count_correct([model])[0] / fold.n_held_out


def test_tree_and_other_classifier_scores_match_spark_ml_exactly(folds):
    recipes = [
        TREE,
        TREE.but(maxDepth=0),
        TREE.but(maxDepth=2, preprocessor="standard"),
        TREE.but(impurity="entropy", preprocessor="drop_near_constant"),
        Recipe.of("naive_bayes", "drop_near_constant"),
        Recipe.of("logistic_regression", "drop_near_constant", maxIter=3),
    ]
    for trial in folds.score(recipes):
        assert trial.fold_accuracies == tuple(
            reference_fold_accuracies(folds, trial.recipe)
        ), trial.recipe


def test_forest_scores_match_spark_ml_within_sampling_noise(folds):
    (trial,) = folds.score([FOREST.but(numTrees=40)])
    assert trial.fold_accuracies == approx(
        tuple(reference_fold_accuracies(folds, trial.recipe)), abs=0.02
    )


def test_smaller_forests_reuse_single_fit(folds, monkeypatch):
    grow_calls = []
    monkeypatch.setattr(
        selection,
        "grow",
        lambda specs: grow_calls.append(specs) or tree_growth.grow(specs),
    )
    small_forest = FOREST.but(numTrees=3, maxDepth=2, preprocessor="min_max")
    trials = folds.score([FOREST.but(maxDepth=3), FOREST.but(numTrees=5), small_forest])
    assert [params[:2] for _, params in grow_calls[0]] == [(12, 6)] * 2
    assert (
        trials[2:] == folds.score([small_forest])
        and len({t.accuracy for t in trials}) == 3
    )


def test_forest_is_independent_of_partitioning_and_block_sizes(
    spark, folds, monkeypatch
):
    expected = folds.score([FOREST])
    size_overrides = {"BLOCK_ROWS": 400, "SMALL_NODE_ROWS": 150, "BUNDLE_ROWS": 1_000}
    for name, size in (size_overrides | {"TESTED_ROWS_PER_GROUP": 300}).items():
        monkeypatch.setattr(tree_growth, name, size)
    df = make_noisy_df(spark, 3000).repartition(3)
    assert (
        CrossValidation(df, "id", FEATURES, "label", n_folds=2).score([FOREST])
        == expected
    )


def test_row_limit_applies_only_to_training_and_keeps_all_classes(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id < 2, 7, if(id = 2, 9, id % 2)) AS label"
    )
    with session_settings(spark, {limits.SEARCH_ROW_LIMIT.setting: "40"}):
        cv = CrossValidation(df, "id", ["label"], "label", 2, limits.SEARCH_ROW_LIMIT)
    for fold in cv.folds:
        assert (fold.examples.rows.count(), fold.held_out.count()) == (40, 1000)
        assert 7 in fold.examples.classes
    # The only row of class 9 is misclassified when held out, regardless of how the tree is fitted.
    tree = Recipe.of("decision_tree")
    for trial in cv.score([tree, tree.but(maxBins=8)]):
        assert sorted(trial.fold_accuracies) == [0.999, 1]


def test_stratified_sample_keeps_all_classes(spark):
    df = spark.range(1000).selectExpr("id", "least(id, 3) AS label")
    for row_limit, expected in [
        (10, {0: 1, 1: 1, 2: 1, 3: 7}),
        (2, {0: 1, 1: 1, 2: 1, 3: 1}),
    ]:
        sample_df, counts = stratified_sample(df, "id", "label", row_limit)
        assert counts == expected == dict(sample_df.groupBy("label").count().collect())


def test_cross_validation_requires_at_least_one_row_per_fold(spark):
    df = spark.range(2).selectExpr("id", "5 AS label")
    assert (
        CrossValidation(df, "id", ["id"], "label", 2).score([FOREST])[0].accuracy == 1
    )
    with pytest.raises(EmptyDatasetError, match="2 rows cannot fill 3 folds"):
        CrossValidation(df, "id", ["id"], "label", 3)


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
@pytest.mark.parametrize("seed", range(10))
def test_split_minimises_impurity_for_each_bootstrap_sample(impurity, seed):
    rng = np.random.default_rng(seed)
    params = ForestParams(6, 9, 4, 3, impurity, True, seed, 4, 5, 3)
    block = RowBlock(
        np.arange(40), rng.integers(0, 3, 40), rng.integers(0, 5, (40, 4), np.uint8)
    )
    roots = Nodes.roots(params)
    routed = tree_nodes.route_rows(block, params, roots, np.arange(6))
    split_nodes, _ = tree_nodes.split(
        roots, params, *tree_nodes.compute_histogram(block, params, roots, routed)
    )

    def split_cost(rows, feature, threshold):
        total = 0
        goes_right = block.bins[rows, feature] >= threshold
        for child_rows in (rows[goes_right], rows[~goes_right]):
            if len(child_rows) < params.min_leaf:
                return np.inf
            probs = np.unique(block.classes[child_rows], return_counts=True)[1] / len(
                child_rows
            )
            total += (
                len(child_rows)
                * probs
                @ (1 - probs if impurity == "gini" else -np.log(probs))
            )
        return total

    for tree in range(6):
        rows = routed.rows.repeat(routed.draws * (routed.places == tree))
        min_cost = min(
            split_cost(rows, feature, threshold)
            for feature in range(4)
            for threshold in range(5)
        )
        assert split_cost(
            rows, split_nodes.features[tree], split_nodes.cuts[tree]
        ) == approx(min_cost)
    assert (
        int(routed.draws.sum()) == approx(6 * 40, rel=0.25)
        and len(routed.rows) < 0.75 * 6 * 40
    )


def test_tree_traversal_stops_at_max_requested_depth(spark, folds, out_dir):
    # This synthetic tree has only a root with class counts; its child nodes are missing.
    nodes = np.array([0, 0, 0, len(FEATURES), 1, 5, 2], "<i4").tobytes()
    spark.createDataFrame(
        [(0, 0, 1, nodes, b"")], tree_growth.FOREST_PIECE_SCHEMA
    ).write.parquet(out_dir)
    fold = folds.folds[0]
    forest_size = tree_growth.ForestSize(1, 0)
    actual = tree_growth.count_correct(
        [tree_growth.TrainedForest(out_dir, 1, 3)], [(fold.binned[1], [forest_size])]
    )
    assert actual == {(0, forest_size): fold.held_out.filter("_class_no = 1").count()}


def test_cross_validation_prunes_unused_columns(spark, folds):
    df = make_noisy_df(spark, 3000).selectExpr(
        "*", "string(raise_error('Read.')) AS unused"
    )
    cv = CrossValidation(df, "id", FEATURES, "label", n_folds=2)
    assert cv.score([FOREST]) == folds.score([FOREST])
