"""Table-backed forests must train on every row and behave like any other model."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, when
from pytest import approx

from cardloom import limits
from cardloom.errors import ModelLoadError
from cardloom.learning import stored_forest, tree_growth
from cardloom.learning.examples import Examples
from cardloom.learning.model import Model
from cardloom.learning.recipes import RARITY_FOREST
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df
from tests.support import collect_sorted_rows
from tests.test_shared_fits import FEATURES, TREE, make_noisy_df

FOREST = RARITY_FOREST.but(numTrees=6)


@pytest.fixture
def as_table(spark):
    with session_settings(spark, {limits.IN_MEMORY_TREE_ROW_LIMIT.setting: "0"}):
        yield


@pytest.fixture
def no_forest_in_memory(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("The forest is fitted in one process.")

    monkeypatch.setattr(RandomForestClassifier, "_fit", fail_on_fit)


@pytest.fixture(scope="module")
def rows(spark):
    return make_noisy_df(spark, 1500)


@pytest.fixture(scope="module")
def examples(rows):
    return Examples.of(rows, "id", FEATURES, "label")


@pytest.mark.usefixtures("no_forest_in_memory")
def test_trains_on_all_rows_of_large_table(spark):
    large_df = spark.range(120_000).selectExpr(
        "id", "id / 7 AS x", "int(id >= 30000) AS label"
    )
    examples = Examples.of(large_df, "id", ["x"], "label")
    assert examples.rows.count() == 120_000
    assert (
        Model.fit(FOREST, examples)
        .predict(large_df)
        .filter("predicted != label")
        .count()
        < 10
    )


def test_stored_tree_predictions_match_spark_ml(spark, rows, examples):
    recipe = TREE.but(preprocessor="min_max")
    expected = Model.fit(recipe, examples)
    with session_settings(spark, {limits.IN_MEMORY_TREE_ROW_LIMIT.setting: "0"}):
        stored = Model.fit(recipe, examples)
    assert stored.forest and not expected.forest
    with_nulls_df = rows.withColumn("wide", when(col("id") > 0, col("wide")))
    assert collect_sorted_rows(stored.predict(with_nulls_df)) == collect_sorted_rows(
        expected.predict(with_nulls_df)
    )


def test_feature_importances_match_spark_ml(spark):
    # Give each leaf its own class: Spark prunes sibling leaves with the same prediction,
    # which would drop their split from the importances.
    df = spark.range(300).selectExpr(
        "id", "int(id % 3 = 0) AS x", "int(id % 5 = 0) AS y"
    )
    examples = Examples.of(
        df.selectExpr("*", "2 * x + y AS label"), "id", ["x", "y"], "label"
    )
    expected = Model.fit(TREE.but(minInstancesPerNode=1), examples)
    with session_settings(spark, {limits.IN_MEMORY_TREE_ROW_LIMIT.setting: "0"}):
        stored = Model.fit(expected.recipe, examples)
    assert stored.importances() == approx(expected.importances())
    assert all(stored.importances().values())


@pytest.mark.usefixtures("as_table")
def test_trees_are_independent_of_rows_per_task(rows, monkeypatch):
    # The extra features make a row's packed bin indices span more than one word.
    extra_features = {
        f"more_{n}": pmod(F.hash("id", lit(n + 9)), 500) for n in range(8)
    }
    wide_df = rows.withColumns(extra_features)
    examples = Examples.of(wide_df, "id", [*extra_features, *FEATURES], "label")
    baseline = Model.fit(FOREST, examples)
    monkeypatch.setattr(tree_growth, "SMALL_NODE_ROWS", 1_600)
    monkeypatch.setattr(stored_forest, "ROWS_PER_VOTE", 70)
    partitioned = Model.fit(FOREST, examples)
    assert partitioned.forest.n_pieces > 3 * baseline.forest.n_pieces
    assert partitioned.importances() == approx(baseline.importances())
    baseline_votes, partitioned_votes = (
        [
            vote
            for row in sorted(model.vote(wide_df, [0, 1, 2]).collect())
            for vote in row["_votes"]
        ]
        for model in (baseline, partitioned)
    )
    assert baseline_votes == approx(partitioned_votes, abs=1e-5) and sum(
        baseline_votes
    ) == approx(6 * 1500)


@pytest.mark.usefixtures("as_table")
def test_save_load_preserves_votes_and_detects_corruption(
    spark, rows, examples, out_dir
):
    model = Model.fit(FOREST, examples)
    model.save(spark, out_dir)
    loaded = Model.load(spark, out_dir)
    assert collect_sorted_rows(loaded.vote(rows, [0, 1, 2])) == collect_sorted_rows(
        model.vote(rows, [0, 1, 2])
    )
    # Simulate corruption by truncating one of the forest's part files.
    next(Path(loaded.forest.path).glob("part-*")).write_bytes(b"")
    with pytest.raises(ModelLoadError, match="damaged"):
        Model.load(spark, out_dir)


def test_traversal_skips_unreached_levels(spark, out_dir):
    # This hand-built tree splits at threshold index 1 into a class 1 leaf and a node with missing children.
    nodes = np.array([0, -1, 0, 1, -3, 2], "<i4").tobytes()
    create_literal_df(
        spark, [(0, 0, 1, nodes, b"")], tree_growth.FOREST_PIECE_SCHEMA
    ).write.parquet(out_dir)
    forest = stored_forest.StoredForest(out_dir, 1, 2, 1, 30, [[0.5, 1.5]])
    left_branch_df = spark.range(3).select(array_to_vector(array(lit(0.0))))
    assert [row[-1] for row in forest.transform(left_branch_df).collect()] == [1, 1, 1]


@pytest.mark.usefixtures("as_table")
def test_predict_prunes_unrequested_columns_before_transform(
    rows, examples, monkeypatch
):
    model = Model.fit(FOREST, examples)
    input_columns = []
    with_nulls_df = rows.withColumn("wide", when(col("id") > 0, col("wide")))
    expected = collect_sorted_rows(
        model.predict(with_nulls_df).select("id", "predicted")
    )
    original_transform = stored_forest.StoredForest.transform

    def spy_transform(forest, df):
        input_columns.extend(df.columns)
        return original_transform(forest, df)

    monkeypatch.setattr(stored_forest.StoredForest, "transform", spy_transform)
    assert collect_sorted_rows(model.predict(with_nulls_df, ["id"])) == expected
    assert set(input_columns) & set(rows.columns) == {"id"}


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_splits_on_jointly_aggregated_indicators_match_spark_ml(spark, impurity):
    flags = {f"flag_{n}": expr(f"int(pmod(hash(id, {n}), 3) = 0)") for n in range(70)}
    # Every leaf is pure, so Spark has no sibling leaves with the same prediction to prune.
    label_expr = "4 * int(wide > 2) + 2 * flag_2 + flag_62 * flag_66 AS label"
    df = (
        make_noisy_df(spark, 900)
        .drop("label")
        .withColumns(flags)
        .selectExpr("*", label_expr)
    )
    examples = Examples.of(df, "id", ["constant", "wide", *flags], "label")
    expected = Model.fit(TREE.but(impurity=impurity, minInstancesPerNode=1), examples)
    with session_settings(spark, {limits.IN_MEMORY_TREE_ROW_LIMIT.setting: "0"}):
        stored = Model.fit(expected.recipe, examples)
    assert stored.importances() == approx(expected.importances())
    assert stored.predict(df, ["label"]).filter("predicted = label").count() == 900


@pytest.mark.usefixtures("as_table")
def test_large_nodes_are_aggregated_in_jvm(rows, examples, monkeypatch):
    recipe = FOREST.but(numTrees=20)
    baseline = Model.fit(recipe, examples)
    size_overrides = {"SMALL_NODE_ROWS": 800, "BLOCK_ROWS": 200, "TALLIED_BYTES": 9_000}
    for name, size in size_overrides.items():
        monkeypatch.setattr(tree_growth, name, size)
    monkeypatch.setattr(
        type(rows), "mapInArrow", lambda *_: pytest.fail("Rows go to Python.")
    )
    partitioned = Model.fit(recipe, examples)
    assert partitioned.forest.n_pieces >= 3 * baseline.forest.n_pieces
    assert partitioned.importances() == approx(baseline.importances())


def test_stored_forest_training_skips_vector_assembly(spark, monkeypatch):
    large_df = make_noisy_df(spark, 7000)
    examples = Examples.of(large_df, "id", FEATURES, "label")
    expected = Model.fit(FOREST, examples.with_rows(examples.rows)).forest
    monkeypatch.setattr(
        "cardloom.learning.examples.array_to_vector",
        lambda _: pytest.fail("Vectors are made."),
    )
    actual = Model.fit(
        FOREST, Examples.of(large_df.repartition(3), "id", FEATURES, "label")
    ).forest
    assert (actual.edges, actual.checksum) == (expected.edges, expected.checksum)


def test_feature_values_are_deduplicated_beyond_task_cache_size(spark):
    signed_zero_expr = "if(id % 2 = 0, 0D, double('-0.0')) AS zero"
    large_df = spark.range(0, 180_000, 1, 1).selectExpr(
        "id", "id % 90000 AS x", signed_zero_expr, "0 AS label"
    )
    values_df = Examples.of(large_df, "id", ["x", "zero"], "label").values
    assert dict(values_df.groupBy("pos").count().collect()) == {0: 90_000, 1: 1}


@pytest.mark.usefixtures("as_table")
def test_save_copies_part_files_without_shuffle(spark, examples, out_dir):
    model = Model.fit(FOREST, examples)
    model.save(spark, f"{out_dir}/a folder")
    trained_files, saved_files = (
        {file.name: file.read_bytes() for file in Path(m.forest.path).glob("part-*")}
        for m in (model, Model.load(spark, f"{out_dir}/a folder"))
    )
    assert trained_files and saved_files == trained_files
