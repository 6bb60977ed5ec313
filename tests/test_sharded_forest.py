from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors

from cardloom import limits
from cardloom.errors import EmptyDatasetError, ModelLoadError
from cardloom.learning.model import Model
from cardloom.learning.recipes import RARITY_FOREST
from cardloom.learning.sharded_forest import ShardedForest, assign_stratified_shards
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df

FOREST = RARITY_FOREST.but(numTrees=7, maxDepth=4)
FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(500).selectExpr(
        "id",
        "id % 10 AS x",
        "pmod(hash(id), 7) AS y",
        "if(id = 0, 9, int(x + y > 7) + 3) AS label",
    )


@pytest.mark.usefixtures("as_if_large")
def test_shards_are_balanced_stratified_and_independent_of_row_order(rows):
    assigned = assign_stratified_shards(rows, "id", "label", 6).collect()
    for labels in ({3}, {4}, {3, 4, 9}):
        sizes = Counter(row["_shard"] for row in assigned if row.label in labels)
        assert (
            sorted(sizes) == list(range(6))
            and max(sizes.values()) - min(sizes.values()) <= 1
        )
    assert sorted(
        assign_stratified_shards(rows.repartition(3), "id", "label", 6).collect()
    ) == sorted(assigned)


def test_fit_uses_each_row_once_and_predict_uses_all_trees(
    spark, rows, out_dir, monkeypatch
):
    shard_dfs, original_fit = [], Model.fit
    monkeypatch.setattr(
        Model,
        "fit",
        lambda *args: shard_dfs.append(args[1].rows) or original_fit(*args),
    )
    with session_settings(spark, {limits.FIT_ROW_LIMIT.setting: "200"}):
        ShardedForest.fit(FOREST, rows, "id", FEATURES, "label", out_dir)
    assert sorted(
        row.id for shard_df in shard_dfs for row in shard_df.collect()
    ) == list(range(500))
    assert sorted(shard_df.count() for shard_df in shard_dfs) == [166, 167, 167]

    with pytest.raises(Exception, match="maxDepth"):
        ShardedForest.fit(
            FOREST.but(maxDepth=-1), rows, "id", FEATURES, "label", out_dir
        )
    forest = ShardedForest.load(spark, out_dir)
    shard_models = [
        forest.member(spark, shard_index) for shard_index in range(forest.n_shards)
    ]
    assert [model.pipeline.stages[-1].getNumTrees for model in shard_models] == [
        3,
        2,
        2,
    ]

    points = [(x, y) for x in range(10) for y in range(7)]
    points_df = create_literal_df(spark, [*points, (None, 1)], "x INT, y INT")
    predictions = {
        row[:2]: row.predicted for row in forest.predict(points_df).collect()
    }
    assert predictions.pop((None, 1)) is None
    for point, label in predictions.items():
        votes = Counter()
        for model in shard_models:
            raw_scores = model.pipeline.stages[-1].predictRaw(Vectors.dense(point))
            votes.update(dict(zip(model.classes, raw_scores)))
        assert votes[label] == pytest.approx(max(votes.values()))
    assert sum(label == (x + y > 7) + 3 for (x, y), label in predictions.items()) >= 63


def test_empty_dataset_and_missing_model_raise(spark, rows, out_dir):
    with pytest.raises(EmptyDatasetError):
        ShardedForest.fit(FOREST, rows.limit(0), "id", FEATURES, "label", out_dir)
    with pytest.raises(ModelLoadError, match="no saved forest"):
        ShardedForest.load(spark, out_dir)
