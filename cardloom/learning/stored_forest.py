"""A forest stored as a table, because fully grown trees are as large as their training data.

Training, saving, validation and scoring all run on the executors. No process holds more than one
piece of one tree, so neither the row count nor the tree depth needs a limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardloom.functions.java_udfs import (
    map_partitions,
    new_java_object,
    get_serializable_hadoop_conf,
)
from cardloom.learning.examples import Examples
from cardloom.learning.recipes import PREDICTED_NO, Recipe
from cardloom.learning.selection import get_family_and_size, build_forest_params
from cardloom.learning.tree_growth import (
    FOREST_PIECE_SCHEMA,
    Binned,
    FeatureBins,
    ForestSize,
    TrainedForest,
    grow,
)
from cardloom.learning.tree_nodes import PATH_BITS
from cardloom.sources import storage
from cardloom.sources.tables import create_literal_df

CLASS_PROBABILITIES = "_shares"
# Maximum values (columns, packed words and votes) a task buffers before reading the trees to score.
MAX_VALUES_PER_VOTE_BATCH = 8_000_000
ROWS_PER_VOTE = 1_000_000


@dataclass(frozen=True)
class StoredForest:
    """The tree pieces stored under ``path``, and the metadata needed to score with them."""

    path: str
    n_pieces: int
    n_classes: int
    n_trees: int
    max_depth: int
    edges: Sequence[Sequence[float]]
    checksum: int = 0

    @classmethod
    def fit(cls, recipe: Recipe, examples: Examples) -> "StoredForest":
        """Train a recipe's trees on all examples, which must already be preprocessed."""
        (family, size), binned = get_family_and_size(recipe), Binned.of(examples)
        edges = [feature_edges.tolist() for feature_edges in binned.bins.edges]
        (trained,) = grow(
            [(binned, build_forest_params(family, [size], examples, len(edges)))]
        )
        forest = cls(*trained, *size, edges)
        return replace(forest, checksum=forest._checksum(examples.table.sparkSession))

    @classmethod
    def load(cls, spark: SparkSession, path: str, description: dict) -> "StoredForest":
        """Load a forest written by :meth:`save`, reading every piece to verify the checksum."""
        forest = cls(path, **description)
        if forest._checksum(spark) != forest.checksum:
            raise ValueError(f"The trees at {path} are not those that were saved.")
        return forest

    def save(self, spark: SparkSession, path: str) -> dict:
        """Copy the pieces to a new folder, and return the metadata that :meth:`load` needs."""
        # Votes are summed in file order, so preserve file names to keep floating-point rounding stable.
        files = [
            [n]
            for n in storage.list_child_names(spark, self.path)
            if n.startswith("part-")
        ]
        folders = (storage.qualify_path(spark, folder) for folder in (self.path, path))
        copy_fn = new_java_object(spark, "Trees").copying(
            *folders, get_serializable_hadoop_conf(spark)
        )
        map_partitions(
            create_literal_df(spark, files, "name STRING"), copy_fn, "name STRING"
        ).collect()
        return {name: value for name, value in vars(self).items() if name != "path"}

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the last column (the features) with ``CLASS_PROBABILITIES`` and ``PREDICTED_NO``.

        Rows are scored within their partitions, without a shuffle.
        """
        bins = FeatureBins(df.sparkSession, self.edges)
        trained = TrainedForest(self.path, self.n_pieces, self.n_classes)
        passthrough_schema = StructType(df.schema.fields[:-1])
        values_per_row = len(passthrough_schema) + bins.n_words + self.n_classes
        vote_fn = bins.trees.voting(
            bins.binning(
                min(ROWS_PER_VOTE, MAX_VALUES_PER_VOTE_BATCH // values_per_row)
            ),
            bins.forest(trained, [ForestSize(self.n_trees, self.max_depth)]),
        )
        return map_partitions(
            df,
            vote_fn,
            passthrough_schema.add(CLASS_PROBABILITIES, VectorUDT()).add(
                PREDICTED_NO, "double"
            ),
        )

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over trees that split."""
        gains = np.zeros((self.n_trees, len(self.edges)))
        for root, piece_gains in sorted(
            self._pieces(spark).select("root", "gains").collect()
        ):
            gains[root >> PATH_BITS] += np.frombuffer(piece_gains, "<f8")
        nonzero_gains = gains[gains.any(axis=1)]
        normalized_gains = nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)
        return normalized_gains.sum(axis=0) / max(len(normalized_gains), 1)

    def _pieces(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FOREST_PIECE_SCHEMA).parquet(self.path).drop("forest")

    def _checksum(self, spark: SparkSession) -> int:
        return (
            self._pieces(spark)
            .select(F.sum(F.hash("root", "nodes", "gains")))
            .first()[0]
        )
