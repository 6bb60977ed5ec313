"""Model jobs must run end to end without loading a whole forest into a single process."""

import pytest
from pyspark.ml.functions import array_to_vector

from cardloom import limits
from cardloom.learning import stored_forest, tree_growth
from cardloom.learning.saved_models import load_model
from cardloom.learning.selection import CrossValidation
from cardloom.plans import end_to_end, model_search, monitoring, training
from cardloom.session import session_settings
from cardloom.sources.tables import read_table
from cardloom.streaming.jobs import stream_model_scoring
from tests.support import collect_sorted_rows

FOREST = training.RARITY_FOREST.but(numTrees=6)


@pytest.fixture(scope="module", autouse=True)
def forests_are_tables(spark):
    def fail_on_fit(*_):
        raise AssertionError("The forest is fitted in one process.")

    settings = {limits.IN_MEMORY_TREE_ROW_LIMIT.setting: "0"}
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(
            "pyspark.ml.classification.RandomForestClassifier._fit", fail_on_fit
        )
        yield


@pytest.fixture(scope="module")
def training_dir(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("training"))
    training.forest_train_evaluate(spark, medium_dir, output_dir)
    return output_dir


def test_training(spark, training_dir):
    metrics = read_table(spark, training_dir, "metrics").first()
    forest = load_model(spark, f"{training_dir}/model").forest
    assert metrics.accuracy >= 0.65 and metrics.mae <= 0.45
    assert (forest.n_trees, forest.max_depth) == (100, 30)


def test_cross_validation_trains_on_all_rows_of_other_folds(spark):
    df = spark.range(210_000).selectExpr(
        "id", "id % 5 AS x", "int(id % 5 = 0) AS label"
    )
    cv = CrossValidation(df, "id", ["x"], "label", n_folds=2)
    assert [fold.examples.n_rows for fold in cv.folds] == [105_000] * 2
    assert cv.score([FOREST])[0].fold_accuracies == (1, 1)


def test_monitoring(spark, medium_dir, training_dir):
    metrics = read_table(spark, training_dir, "metrics").first()
    run = monitoring.model_monitoring_run(
        spark, medium_dir, training_dir=training_dir
    ).first()
    assert run[:2] == (metrics.n_scored, metrics.n_correct)


def test_self_checks(spark, training_dir):
    n_test = read_table(spark, training_dir, "metrics").first().n_scored
    result = monitoring.model_self_checks(spark, training_dir).first()
    assert result[:4] == ("PASSED", None, 4, n_test)


def test_end_to_end_pipeline(spark, small_dir, out_dir):
    label_stats = end_to_end.records_to_model_run(
        spark, small_dir, out_dir, FOREST
    ).collect()
    run = monitoring.model_monitoring_run(
        spark, small_dir, training_dir=out_dir
    ).first()
    assert run.n_test == sum(row.n_predicted for row in label_stats)
    assert run.n_correct == sum(row.n_correct for row in label_stats)


def test_metadata_scoring(spark, medium_dir, training_dir):
    scored_df = training.saved_model_scoring(
        spark, medium_dir, model_path=f"{training_dir}/model"
    )
    assert scored_df.filter("predicted IS NULL").isEmpty()
    assert (
        scored_df.filter("predicted = label").count()
        >= 0.65 * scored_df.dropna().count()
    )


def test_sharded_training(spark, medium_dir):
    holdout_df = training.sharded_forest_train(spark, medium_dir).filter(
        "split = 'test'"
    )
    assert (
        holdout_df.filter("predicted = label").count() >= 0.65 * holdout_df.count() > 0
    )


def test_stream_scoring_matches_batch(spark, small_dir, out_dir):
    streamed_rows = collect_sorted_rows(stream_model_scoring(spark, small_dir, out_dir))
    recent_df = read_table(spark, small_dir, "card_features").filter("year >= 2020")
    model = load_model(spark, f"{out_dir}/model")
    assert streamed_rows and streamed_rows == collect_sorted_rows(
        training.predict_cards(model, recent_df)
    )


def test_feature_importances(spark, medium_dir):
    ranked = training.forest_feature_importance(spark, medium_dir).collect()
    assert "text_length" in [row.feature for row in ranked[:3]]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert not any(row.importance for row in ranked if row.is_constant)


def test_search_refits_best_model_as_stored_forest(
    spark, small_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(model_search.Search, "run", lambda _, score: score([FOREST]))
    (best,) = model_search.evolutionary_model_search(
        spark, small_dir, out_dir, n_folds=2
    ).collect()
    assert load_model(spark, f"{out_dir}/model").forest.n_trees == 6
    assert best.test_accuracy == read_table(spark, out_dir, "metrics").first().accuracy


def test_pipeline_aggregates_large_nodes_in_jvm(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr(tree_growth, "SMALL_NODE_ROWS", 150)
    monkeypatch.setattr(
        type(spark.range(0)), "mapInArrow", lambda *_: pytest.fail("In Python.")
    )
    label_stats = end_to_end.records_to_model_run(
        spark, small_dir, out_dir, FOREST
    ).collect()
    assert load_model(spark, f"{out_dir}/model").forest.n_pieces > 6
    assert (
        sum(row.n_predicted for row in label_stats)
        == sum(row.n_test for row in label_stats)
        > 0
    )


def test_stream_scoring_prunes_feature_columns_before_transform(
    spark, small_dir, out_dir, monkeypatch
):
    original_transform = stored_forest.StoredForest.transform
    input_columns = set()

    def spy_transform(forest, df):
        input_columns.update(df.columns)
        return original_transform(forest, df)

    with monkeypatch.context() as patch:
        patch.setattr(stored_forest.StoredForest, "transform", spy_transform)
        patch.setattr(stored_forest, "ROWS_PER_VOTE", 30)
        streamed_rows = collect_sorted_rows(
            stream_model_scoring(spark, small_dir, out_dir)
        )
    recent_df = read_table(spark, small_dir, "card_features").filter("year >= 2020")
    assert input_columns & set(recent_df.columns) == {"row_id", "rarity_numeric"}
    batch_df = load_model(spark, f"{out_dir}/model").predict(recent_df)
    assert streamed_rows == collect_sorted_rows(
        batch_df.selectExpr("row_id", "rarity_numeric AS label", "predicted")
    )


def test_self_checks_prune_all_source_columns_before_transform(
    spark, training_dir, monkeypatch
):
    original_transform = stored_forest.StoredForest.transform
    columns_per_call = []

    def spy_transform(forest, df):
        columns_per_call.append(df.columns)
        return original_transform(forest, df)

    monkeypatch.setattr(stored_forest.StoredForest, "transform", spy_transform)
    assert (
        monitoring.model_self_checks(spark, training_dir).first().test_status
        == "PASSED"
    )
    assert columns_per_call == [["_is_scorable", "_vector"]]


def test_stream_scoring_skips_vector_assembly(
    spark, small_dir, training_dir, monkeypatch
):
    model_path = f"{training_dir}/model"
    recent_df = read_table(spark, small_dir, "card_features").filter("year >= 2020")
    model = load_model(spark, model_path)
    valid_df = recent_df.filter(training.is_usable(recent_df))
    vectors_df = valid_df.select(
        "row_id", array_to_vector(training.feature_array(model.features))
    )
    predictions = model.forest.transform(vectors_df).collect()
    expected = {row.row_id: model.classes[int(row[-1])] for row in predictions}
    monkeypatch.setattr(
        "cardloom.learning.model.array_to_vector",
        lambda _: pytest.fail("Vectors are made."),
    )
    streamed_rows = (
        stream_model_scoring(spark, small_dir, model_path=model_path).dropna().collect()
    )
    assert expected and {row.row_id: row.predicted for row in streamed_rows} == expected
