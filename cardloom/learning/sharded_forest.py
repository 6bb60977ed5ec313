"""A forest trained on all rows as sub-forests on disjoint shards, whose votes are summed.

Fully grown trees scale with their training data, so training each tree on one shard is faster and
gives a smaller model. Like any large forest, a large sub-forest is stored as a table, so the shard
count only has to grow with the row count if ``spark.cardloom.maxFitRows`` caps the shard size.
Sub-forests are saved as they are fitted, and loaded in small batches for prediction.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    get,
    lit,
    xxhash64,
    zip_with,
)

from cardloom import limits
from cardloom.errors import (
    ConfigurationError,
    EmptyDatasetError,
    MissingInputError,
    ModelLoadError,
)
from cardloom.functions.values import column, quoted
from cardloom.learning.examples import Examples
from cardloom.learning.model import Model
from cardloom.learning.recipes import Recipe
from cardloom.operators.encoding import IndicatorFeature, get_feature_metadata
from cardloom.operators.ranking import add_row_numbers
from cardloom.operators.splitting import SEED, TEST, count_classes
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.releases import get_latest_release, new_release
from cardloom.sources.tables import write_table
from cardloom.workspace import checkpoint, resolve_output_folder

FOREST_METADATA_FILE = "forest.json"
MAX_CONCURRENT_MEMBERS = 2


def assign_stratified_shards(
    df: DataFrame, key: str, label: str, n_shards: int
) -> DataFrame:
    """Add a random ``_shard`` ID. Shard sizes differ by at most one row, per class and overall."""
    hashed_df = df.withColumn("_lot", xxhash64(lit(f"shard:{SEED}"), column(key)))
    numbered_df = add_row_numbers(hashed_df, [], [label, "_lot", key], "_shard").drop(
        "_lot"
    )
    return numbered_df.withColumn("_shard", col("_shard") % n_shards)


@dataclass(frozen=True)
class ShardedForest:
    """Sub-forests that share the same ``features``, saved under ``path`` and numbered from 0."""

    path: str
    n_shards: int
    classes: Sequence[int]
    features: Sequence[str]
    origins: Mapping[str, IndicatorFeature]

    @classmethod
    def fit(
        cls,
        recipe: Recipe,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        path: str,
        min_shards: int = 1,
        test_set: DataFrame | None = None,
    ) -> "ShardedForest":
        """Fit a forest and save it at ``path``. Every row must have a label and finite features.

        The recipe's trees are distributed across the shards, with at least one per shard. Until all
        sub-forests and the ``test_set`` are saved, :meth:`load` returns the previous forest.
        """
        spark = df.sparkSession
        class_counts = count_classes(df, label)
        if not (n_rows := sum(class_counts.values())):
            raise EmptyDatasetError("There are no usable rows to train on.")
        n_shards = max(
            math.ceil(n_rows / limits.FIT_ROW_LIMIT.of(spark)), min(min_shards, n_rows)
        )
        assigned_df = assign_stratified_shards(
            df.select(*map(quoted, [key, *features, label])), key, label, n_shards
        )
        scratch_folder = resolve_output_folder(spark, None)
        shards_df = write_table(
            assigned_df.repartition("_shard"), scratch_folder, "shards", ["_shard"]
        )
        settings = recipe.as_dict()

        def fit_member(folder: str, shard_id: int) -> None:
            n_trees = max(len(range(shard_id, settings["numTrees"], n_shards)), 1)
            shard_recipe = recipe.but(
                numTrees=n_trees, seed=settings.get("seed", SEED) + shard_id
            )
            examples = Examples.of(
                shards_df.filter(col("_shard") == shard_id), key, features, label
            )
            Model.fit(shard_recipe, examples).save(spark, f"{folder}/{shard_id}")

        metadata = {
            "n_shards": n_shards,
            "classes": list(class_counts),
            "features": list(features),
            "origins": get_feature_metadata(df),
        }
        with new_release(spark, path) as folder:
            forest = cls(folder, **metadata)
            for shard_ids in forest._teams():
                run_together(
                    spark,
                    [partial(fit_member, folder, shard_id) for shard_id in shard_ids],
                )
            if test_set is not None:
                write_table(test_set, folder, TEST)
            storage.write_text(
                spark, f"{folder}/{FOREST_METADATA_FILE}", json.dumps(metadata)
            )
        return forest

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShardedForest":
        """Load the latest release under ``path``, or the release it points to; trees load lazily."""
        folder = get_latest_release(spark, path, FOREST_METADATA_FILE) or path
        try:
            metadata = json.loads(
                storage.read_text(spark, f"{folder}/{FOREST_METADATA_FILE}")
            )
            origins = {
                name: IndicatorFeature(*origin)
                for name, origin in metadata["origins"].items()
            }
            return cls(folder, **metadata | {"origins": origins})
        except MissingInputError as error:
            raise ModelLoadError(f"There is no saved forest at {path}.") from error
        except (KeyError, TypeError, ValueError) as error:
            raise ModelLoadError(
                f"The saved forest at {path} is incomplete or damaged."
            ) from error

    def member(self, spark: SparkSession, shard_id: int) -> Model:
        """Load one shard's sub-forest."""
        return Model.load(spark, f"{self.path}/{shard_id}")

    def check_members(self, spark: SparkSession) -> None:
        """Raise an error if any sub-forest cannot be loaded."""
        for _ in self._loaded_teams(spark):
            pass

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` from the combined votes of all trees; null where a feature is missing.

        No shuffle is needed. Rows and vote totals are checkpointed after each batch of sub-forests.
        """
        if df.isStreaming:
            raise ConfigurationError(
                "A sharded forest cannot score a stream; score its batches."
            )
        total_votes = col("_total")
        scored_df = df.withColumn("_total", array_repeat(lit(0.0), len(self.classes)))
        for batch in self._loaded_teams(df.sparkSession):
            for member in batch:
                new_total = zip_with(total_votes, "_votes", lambda acc, x: acc + x)
                scored_df = (
                    member.vote(scored_df, self.classes)
                    .withColumn("_total", new_total)
                    .drop("_votes")
                )
            scored_df = checkpoint(scored_df)
        argmax = array_position(total_votes, array_max(total_votes)).cast("int") - 1
        return scored_df.withColumn(
            "predicted", get(lit(list(self.classes)), argmax)
        ).drop(total_votes)

    def _loaded_teams(self, spark: SparkSession) -> Iterator[list[Model]]:
        for shard_ids in self._teams():
            yield run_together(
                spark, [partial(self.member, spark, shard_id) for shard_id in shard_ids]
            )

    def _teams(self) -> list[range]:
        shard_ids = range(self.n_shards)
        return [
            shard_ids[start : start + MAX_CONCURRENT_MEMBERS]
            for start in shard_ids[::MAX_CONCURRENT_MEMBERS]
        ]
