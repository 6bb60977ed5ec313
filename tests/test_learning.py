import shutil
import subprocess
import sys
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, when
from pytest import approx

from cardloom import limits
from cardloom.cards.features import clean_metadata, encode_for_model
from cardloom.errors import (
    EmptyDatasetError,
    MissingColumnError,
    MissingInputError,
    ModelLoadError,
)
from cardloom.learning.examples import Examples
from cardloom.learning.model import Model
from cardloom.learning.recipes import (
    PREPROCESSORS,
    RARITY_FOREST,
    SCALED_FOREST,
    Recipe,
)
from cardloom.learning.saved_models import get_latest_release_path
from cardloom.learning.selection import CrossValidation
from cardloom.plans import end_to_end, model_search, monitoring, processing, training
from cardloom.schemas import TABLE_SCHEMAS
from cardloom.session import session_settings
from cardloom.sources import storage
from cardloom.sources.tables import create_literal_df, read_table, write_table
from tests.support import collect_by_key, collect_sorted_rows

SMALL_FOREST = RARITY_FOREST.but(numTrees=5, maxDepth=4)
TREE = Recipe.of("decision_tree", maxDepth=4)


def accuracy(rows):
    return fmean(row.label == row.predicted for row in rows)


@pytest.fixture(scope="module")
def training_dir(spark, medium_dir, tmp_path_factory):
    """Run the training job with the full rarity forest and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("training"))
    training.forest_train_evaluate(spark, medium_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def cards(spark, odd_dir):
    return read_table(spark, odd_dir, "card_features")


class TestRarityForest:
    def test_holdout_metrics_meet_thresholds_and_match_report(
        self, spark, medium_dir, training_dir
    ):
        rows = read_table(spark, training_dir, "predictions").collect()
        test_rows = [row for row in rows if row.split == "test"]
        mae = fmean(abs(row.label - row.predicted) for row in test_rows)
        assert len(test_rows) == (3 * len(rows) + 9) // 10
        assert accuracy(test_rows) >= 0.65 and mae <= 0.45

        metrics = read_table(spark, training_dir, "metrics").first()
        assert (metrics.accuracy, metrics.mae) == approx((accuracy(test_rows), mae))
        report = collect_by_key(read_table(spark, training_dir, "class_report"))
        assert report["weighted avg"].recall_score == approx(metrics.accuracy)
        n_unusable = read_table(spark, medium_dir, "card_features").count() - len(rows)
        assert read_table(spark, training_dir, "unusable_rows").count() == n_unusable
        assert collect_sorted_rows(read_table(spark, training_dir, "row_counts")) == [
            (len(rows), n_unusable)
        ]

    def test_trees_are_fully_grown_and_bins_cover_all_values(
        self, spark, medium_dir, training_dir
    ):
        forest = Model.load(spark, f"{training_dir}/model").pipeline.stages[-1]
        lengths_df = read_table(spark, medium_dir, "card_features").select(
            "row_id", "text_length"
        )
        train_df = read_table(spark, training_dir, "predictions").filter(
            "split = 'train'"
        )
        assert (forest.getNumTrees, forest.getMaxDepth()) == (100, 30)
        assert min(tree.depth for tree in forest.trees) > 12
        distinct_lengths = {
            row.text_length for row in lengths_df.join(train_df, "row_id").collect()
        }
        assert forest.getMaxBins() >= len(distinct_lengths) > 32

    def test_saved_model_scores_new_metadata(self, spark, medium_dir, training_dir):
        scored_df = training.saved_model_scoring(
            spark, medium_dir, model_path=f"{training_dir}/model"
        )
        assert scored_df.filter("predicted IS NULL").isEmpty()
        assert accuracy(scored_df.filter("label IS NOT NULL").collect()) >= 0.65


class TestModel:
    def test_loaded_model_predictions_match_in_any_column_order(
        self, spark, cards, out_dir
    ):
        training.fit_cards(TREE, cards).save(spark, out_dir)
        model = training.fit_cards(SMALL_FOREST.but(preprocessor="min_max"), cards)
        model.save(spark, out_dir)
        loaded = Model.load(spark, out_dir)
        reordered_df = cards.select(*reversed(cards.columns))
        assert loaded.recipe == model.recipe
        expected = collect_sorted_rows(training.predict_cards(model, cards))
        assert (
            collect_sorted_rows(training.predict_cards(loaded, reordered_df))
            == expected
        )
        with pytest.raises(MissingColumnError, match="year"):
            loaded.predict(cards.drop("year"))

    @pytest.mark.parametrize("stop_at", ["model.json", ".commit"])
    def test_interrupted_save_preserves_previous_model(
        self, spark, cards, out_dir, stop_at
    ):
        def failing_write_text(spark, path, text):
            if path.endswith(stop_at):
                raise OSError("stopped")
            storage.write_bytes(spark, path, text.encode())

        def save_with_failure(model):
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                OSError, match="stopped"
            ):
                patch.setattr(storage, "write_text", failing_write_text)
                model.save(spark, out_dir)

        old_model, new_model = (
            training.fit_cards(TREE.but(maxDepth=depth), cards) for depth in (1, 2)
        )
        save_with_failure(old_model)
        assert get_latest_release_path(spark, out_dir) is None
        old_model.save(spark, out_dir)
        save_with_failure(new_model)
        assert Model.load(spark, out_dir).pipeline.stages[-1].getMaxDepth() == 1
        new_model.save(spark, out_dir)
        assert Model.load(spark, out_dir).recipe == new_model.recipe

    def test_fit_is_independent_of_row_order(self, cards):
        shuffled_df = cards.orderBy(desc("row_id")).repartition(3)
        first, second = (
            training.fit_cards(SMALL_FOREST, df) for df in (cards, shuffled_df)
        )
        assert first.importances() == second.importances()

    def test_fit_is_independent_of_core_count(self, spark, medium_dir):
        script = (
            "from cardloom.learning import examples, recipes; from cardloom.plans import training\n"
            "from cardloom.session import build_session; examples.PARTITION_ROWS = 1000\n"
            f"table = training.read_training_table(build_session('local[1]'), {medium_dir!r})\n"
            f"print(training.fit_cards(recipes.{SMALL_FOREST!r}, table).importances())"
        )
        single_core_output = subprocess.check_output(
            [sys.executable, "-c", script],
            cwd=Path(__file__).parent.parent,
            text=True,
            timeout=600,
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("cardloom.learning.examples.PARTITION_ROWS", 1000)
            model = training.fit_cards(
                SMALL_FOREST, training.read_training_table(spark, medium_dir)
            )
        assert single_core_output.splitlines()[-1] == str(model.importances())

    def test_fit_row_limit_preserves_class_ratios_and_scores_all_rows(self, spark):
        df = spark.range(1000).selectExpr(
            "id", "id % 4 AS x", "int(id % 4 = 0) AS label"
        )
        with session_settings(spark, {limits.FIT_ROW_LIMIT.setting: "101"}):
            examples = Examples.of(df, "id", ["x"], "label")
        assert (
            sorted(row.id % 4 == 0 for row in examples.rows.collect())
            == [0] * 76 + [1] * 25
        )
        assert (
            Model.fit(TREE, examples).predict(df).filter("predicted = label").count()
            == 1000
        )

    def test_case_variants_are_encoded_consistently_in_training_and_scoring(
        self, spark, out_dir
    ):
        rows = [
            (n, "p", 1.0, None, 0, None, 2020, 0, 5, None, "rare", None, types, None)
            for n, types in enumerate(
                ["Unit", "unit", "unit,Unit", "Relic", "UNIT", "RELIC"]
            )
        ]
        metadata_df = create_literal_df(spark, rows, TABLE_SCHEMAS["card_metadata"])
        processing.write_feature_table(
            clean_metadata(metadata_df.filter("row_id < 4")), out_dir
        )
        features_df = read_table(spark, out_dir, "card_features")
        training.fit_cards(TREE, features_df).save(spark, f"{out_dir}/model")
        model = Model.load(spark, f"{out_dir}/model")
        columns = ["row_id", "type_Relic", "type_Unit", "type_unit__2"]
        encoded = collect_sorted_rows(
            encode_for_model(metadata_df, model.features, model.origins).select(columns)
        )
        assert encoded[:4] == collect_sorted_rows(features_df.select(columns))
        assert encoded[1] == (1, 0, 0, 1) and encoded[4:] == [
            (4, 0, 1, 1),
            (5, 1, 0, 0),
        ]

    def test_predicts_only_seen_labels_and_null_for_missing_values(self, spark):
        schema = "id INT, `a.b` DOUBLE, label INT"
        train_df = create_literal_df(spark, [(1, 1.0, 4)], schema)
        model = Model.fit(SMALL_FOREST, Examples.of(train_df, "id", ["a.b"], "label"))
        test_df = create_literal_df(
            spark, [(1, 9.0, 0), (2, None, 0), (3, float("nan"), 0)], schema
        )
        assert [row.predicted for row in model.predict(test_df).collect()] == [
            4,
            None,
            None,
        ]

    def test_min_max_scales_constant_features_to_zero(self, spark):
        df = create_literal_df(
            spark, [(1, 7, 0), (3, 7, 1), (5, 7, 1)], "x INT, fixed INT, y INT"
        )
        examples = Examples.of(df, "x", ["x", "fixed"], "y")
        scaler = Model.fit(TREE.but(preprocessor="min_max"), examples).pipeline.stages[
            0
        ]
        scaled = [
            row[-1].toArray().tolist()
            for row in scaler.transform(examples.rows).collect()
        ]
        assert scaled == [[0, 0], [0.5, 0], [1, 0]]

    def test_monitoring_raises_on_missing_or_corrupt_inputs(
        self, spark, cards, odd_dir, out_dir
    ):
        def run_monitoring():
            return monitoring.model_monitoring_run(spark, odd_dir, training_dir=out_dir)

        with pytest.raises(ModelLoadError, match="no saved model"):
            run_monitoring()
        training.fit_cards(TREE, cards).save(spark, f"{out_dir}/model")
        with pytest.raises(MissingInputError, match="test"):
            run_monitoring()
        write_table(cards.limit(0), out_dir, "test")
        with pytest.raises(EmptyDatasetError):
            run_monitoring()
        # Deliberately corrupt the saved model's Parquet files.
        for path in Path(out_dir, "model").rglob("part-*.parquet"):
            path.write_text("junk")
        with pytest.raises(ModelLoadError, match="damaged"):
            run_monitoring()


def test_training_requires_label_column(spark, cards, out_dir):
    write_table(cards.drop("rarity_numeric"), out_dir, "card_features")
    with pytest.raises(MissingColumnError, match="rarity_numeric"):
        training.forest_train_evaluate(spark, out_dir)


def test_holdout_rows_do_not_leak_into_scaler_or_forest(spark, cards, odd_dir, out_dir):
    recipe = SCALED_FOREST.but(numTrees=5, maxDepth=4)
    before = training.scaled_forest_predict(spark, odd_dir, recipe).collect()
    test_ids = [row.row_id for row in before if row.split == "test"]
    assert len(test_ids) == (len(before) + 3) // 4

    perturbed_cmc = when(col("row_id").isin(test_ids), 1e6).otherwise(col("cmc"))
    write_table(cards.withColumn("cmc", perturbed_cmc), out_dir, "card_features")
    after_df = training.scaled_forest_predict(spark, out_dir, recipe).filter(
        "split = 'train'"
    )
    assert set(after_df.collect()) == {row for row in before if row.split == "train"}


def test_importances_sum_to_one_and_rank_predictive_feature_first(spark, odd_dir):
    ranked = training.forest_feature_importance(spark, odd_dir, SMALL_FOREST).collect()
    assert [row.importance_rank for row in ranked] == list(range(1, 41))
    assert ranked[0].feature == "text_length"
    assert sum(row.importance for row in ranked) == approx(1)
    constant_features = {
        row.feature: row.importance for row in ranked if row.is_constant
    }
    assert {"type_unit", "type_maze"} <= constant_features.keys() and not any(
        constant_features.values()
    )


class TestModelSearch:
    def test_folds_are_scored_on_unseen_rows(self, spark):
        noise_df = spark.range(300).withColumn("label", pmod(F.hash("id"), 2))
        cv = CrossValidation(noise_df, "id", ["id"], "label", n_folds=3)
        for overfit_score in cv.score(
            [TREE.but(maxDepth=20, maxBins=300), TREE.but(maxDepth=20)]
        ):
            assert (
                len(overfit_score.fold_accuracies) == 3
                and overfit_score.accuracy < 0.62
            )

    def test_ranking_saves_best_model_and_all_scores(self, spark, odd_dir, out_dir):
        candidates = [TREE.but(preprocessor=name) for name in PREPROCESSORS]
        candidates += [
            Recipe.of("naive_bayes"),
            Recipe.of("logistic_regression", maxIter=3),
        ]
        best_df = model_search.cross_validated_model_ranking(
            spark, odd_dir, out_dir, candidates, 2
        )
        scores = (
            read_table(spark, out_dir, "candidate_scores")
            .orderBy("model_rank")
            .collect()
        )
        assert len(scores) == len(candidates) and sorted(collect_by_key(best_df)) == [
            1,
            2,
            3,
        ]
        assert scores == sorted(
            scores, key=lambda row: (-row.cv_accuracy, row.candidate)
        )
        assert all(
            row.cv_accuracy == approx(fmean(row.fold_accuracies)) for row in scores
        )
        assert scores[0].test_accuracy > 0.7 and scores[1].test_accuracy is None
        assert (
            Model.load(spark, f"{out_dir}/model").recipe.describe()
            == scores[0].candidate
        )
        weighted_avg = collect_by_key(read_table(spark, out_dir, "class_report"))[
            "weighted avg"
        ]
        assert weighted_avg.recall_score == approx(scores[0].test_accuracy)
        metrics = monitoring.model_monitoring_run(
            spark, odd_dir, training_dir=out_dir
        ).first()
        assert metrics.accuracy == approx(scores[0].test_accuracy)

    def test_search_ranks_and_saves_without_holdout_leakage(
        self, spark, cards, tmp_path
    ):
        def run_search(df, folder):
            write_table(df, folder, "card_features")
            best = model_search.evolutionary_model_search(
                spark, folder, folder, 3, 1, 2
            ).collect()
            scores = (
                read_table(spark, folder, "candidate_scores")
                .orderBy("model_rank")
                .collect()
            )
            assert (
                best == scores[:3]
                and sorted(s.generation for s in scores) == [0] * 3 + [1] * 3
            )
            assert scores == sorted(
                scores, key=lambda row: (-row.cv_accuracy, row.candidate)
            )
            assert (
                Model.load(spark, f"{folder}/model").recipe.describe()
                == best[0].candidate
            )
            return scores

        test_ids = list(
            collect_by_key(training.split_train_test(cards).filter("split = 'test'"))
        )
        perturbed_length = when(col("row_id").isin(test_ids), 0).otherwise(
            col("text_length")
        )
        before = run_search(cards, str(tmp_path / "before"))
        after = run_search(
            cards.withColumn("text_length", perturbed_length), str(tmp_path / "after")
        )
        assert [row[:5] for row in after] == [row[:5] for row in before]
        assert after[0].test_accuracy < before[0].test_accuracy


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, small_dir, tmp_path, out_dir
):
    data_dir = tmp_path / "in"
    data_dir.mkdir()
    for name in ("card_records", "catalog_responses", "image_files"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", data_dir / f"{name}.parquet")

    def run_pipeline(recipe=TREE):
        return end_to_end.records_to_model_run(
            spark, str(data_dir), out_dir, recipe
        ).collect()

    def list_part_files():
        tables = ("card_metadata", "sets", "predictions")
        return [set(Path(out_dir).glob(f"{name}.parquet/**/part-*")) for name in tables]

    with pytest.raises(Exception, match="maxDepth"):
        run_pipeline(TREE.but(maxDepth=-1))
    partial_files = list_part_files()
    label_stats = run_pipeline()
    final_files = list_part_files()
    assert (
        final_files[:2] == partial_files[:2] and final_files[2] and not partial_files[2]
    )
    n_test = (3 * sum(row.n_rows for row in label_stats) + 9) // 10
    assert (
        sum(row.n_test for row in label_stats)
        == sum(row.n_predicted for row in label_stats)
        == n_test
    )
    assert all(
        row.n_correct <= row.n_test == row.n_rows - row.n_train for row in label_stats
    )
    metrics = monitoring.model_monitoring_run(
        spark, small_dir, training_dir=out_dir
    ).first()
    assert metrics[:2] == (n_test, sum(row.n_correct for row in label_stats))

    assert (
        sorted(run_pipeline()) == sorted(label_stats)
        and list_part_files() == final_files
    )
    (data_dir / "card_records.parquet").touch()
    run_pipeline()
    assert all(after != before for after, before in zip(list_part_files(), final_files))
