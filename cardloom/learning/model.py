"""Train, score, save and load a classifier together with its feature order."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit, when

from cardloom import limits
from cardloom.errors import MissingInputError, ModelLoadError
from cardloom.functions.values import quoted
from cardloom.learning.examples import Examples, feature_array
from cardloom.learning.recipes import PREDICTED_NO, VECTOR, Recipe
from cardloom.learning.selection import supports_joint_training
from cardloom.learning.stored_forest import CLASS_PROBABILITIES, StoredForest
from cardloom.operators.cleaning import all_finite
from cardloom.operators.encoding import IndicatorFeature
from cardloom.operators.quality import require_columns
from cardloom.operators.splitting import TEST
from cardloom.sources import storage
from cardloom.sources.releases import get_latest_release, new_release
from cardloom.sources.tables import write_table

PIPELINE_FOLDER = "pipeline"
TREES_FOLDER = "trees"
MODEL_METADATA_FILE = "model.json"
IS_SCORABLE = "_is_scorable"


@dataclass(frozen=True)
class Model:
    """A fitted preprocessor and classifier; ``origins`` holds the indicator feature metadata.

    Trees trained on large datasets are held in a stored ``forest``, in which case ``pipeline``
    contains only the preprocessing stages.
    """

    pipeline: PipelineModel
    recipe: Recipe
    features: Sequence[str]
    classes: Sequence[int]
    origins: Mapping[str, IndicatorFeature]
    forest: StoredForest | None = None

    @classmethod
    def fit(cls, recipe: Recipe, examples: Examples) -> "Model":
        """Fit a recipe on the full training set."""
        pipeline = recipe.pipeline(examples.n_bins)
        model_args = recipe, examples.features, examples.classes, examples.origins
        fits_in_memory = examples.n_rows <= limits.IN_MEMORY_TREE_ROW_LIMIT.of(
            examples.table.sparkSession
        )
        if fits_in_memory or not supports_joint_training(recipe):
            return cls(pipeline.fit(examples.rows), *model_args)
        preprocessor = PipelineModel([])
        if preprocessing_stages := pipeline.getStages()[:-1]:
            preprocessor = Pipeline(stages=preprocessing_stages).fit(examples.rows)
            examples = examples.with_rows(_prepared(preprocessor, examples.rows))
        return cls(preprocessor, *model_args, StoredForest.fit(recipe, examples))

    def predict(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add a ``predicted`` column, null where a feature is missing. Supports streaming input.

        Features are selected by name, so column order does not matter. If ``keep`` is given, only
        those input columns are retained, so each read of a stored forest can score more rows.
        """
        predicted = lit(list(self.classes))[col(PREDICTED_NO).cast("int")]
        return self._applied(self.pipeline, df, predicted, "predicted", keep)

    def vote(self, df: DataFrame, classes: Sequence[int]) -> DataFrame:
        """Add ``_votes``: the per-tree class probabilities, summed for each of ``classes``."""
        pipeline = self.pipeline
        if not self.forest:
            pipeline = pipeline.copy(
                {pipeline.stages[-1].rawPredictionCol: CLASS_PROBABILITIES}
            )
        class_votes = {
            label: vector_to_array(CLASS_PROBABILITIES)[i]
            for i, label in enumerate(self.classes)
        }
        votes = array(*(class_votes.get(label, lit(0.0)) for label in classes))
        return self._applied(pipeline, df, votes, "_votes")

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based feature importances; for trees and forests only."""
        if self.forest:
            importances = self.forest.importances(SparkSession.active())
        else:
            importances = self.pipeline.stages[-1].featureImportances.toArray()
        return dict(zip(self.features, importances.tolist()))

    def save(
        self, spark: SparkSession, path: str, test_set: DataFrame | None = None
    ) -> None:
        """Replace the model at ``path``. Readers load the previous one until the save completes.

        ``test_set`` is written to the same release, so it is always replaced along with the model.
        """
        metadata = {
            "recipe": self.recipe.as_dict(),
            "features": self.features,
            "classes": self.classes,
            "origins": self.origins,
        }
        with new_release(spark, path) as release_dir:
            self.pipeline.save(f"{release_dir}/{PIPELINE_FOLDER}")
            if self.forest:
                metadata["forest"] = self.forest.save(
                    spark, f"{release_dir}/{TREES_FOLDER}"
                )
            if test_set is not None:
                write_table(test_set, release_dir, TEST)
            metadata_json = json.dumps(metadata, indent=2)
            storage.write_text(
                spark, f"{release_dir}/{MODEL_METADATA_FILE}", metadata_json
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest model at ``path``, or raise a ``ModelLoadError`` that names the path.

        ``path`` may also point to a specific release, to roll back to an earlier model.
        """
        release_dir = get_latest_release(spark, path, MODEL_METADATA_FILE) or path
        try:
            metadata = json.loads(
                storage.read_text(spark, f"{release_dir}/{MODEL_METADATA_FILE}")
            )
            pipeline = PipelineModel.load(f"{release_dir}/{PIPELINE_FOLDER}")
            recipe = Recipe.of(**metadata["recipe"])
            origins = {
                name: IndicatorFeature(*origin)
                for name, origin in metadata.get("origins", {}).items()
            }
            if forest := metadata.get("forest"):
                forest = StoredForest.load(
                    spark, f"{release_dir}/{TREES_FOLDER}", forest
                )
            features = metadata["features"]
            classes = metadata["classes"]
            return cls(pipeline, recipe, features, classes, origins, forest)
        except MissingInputError as error:
            raise ModelLoadError(f"There is no saved model at {path}.") from error
        except (
            KeyError,
            TypeError,
            ValueError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise ModelLoadError(
                f"The saved model at {path} is incomplete or damaged."
            ) from error

    def _applied(
        self,
        pipeline: PipelineModel,
        df: DataFrame,
        output_expr: Column,
        output_col: str,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        require_columns(df, *self.features)
        is_scorable = all_finite(df, self.features)
        zeros = array_repeat(lit(0.0), len(self.features))
        feature_values = when(is_scorable, feature_array(self.features)).otherwise(
            zeros
        )
        # Only Spark ML stages need vectors; a stored forest reads the array directly.
        vector = array_to_vector(feature_values) if pipeline.stages else feature_values
        features_df = df.withColumns({IS_SCORABLE: is_scorable, VECTOR: vector})
        passthrough_cols = list(map(quoted, df.columns if keep is None else keep))
        if self.forest:
            scored_df = self.forest.transform(
                _prepared(pipeline, features_df).select(
                    *passthrough_cols, IS_SCORABLE, VECTOR
                )
            )
        else:
            scored_df = pipeline.transform(features_df)
        return scored_df.select(
            *passthrough_cols, when(col(IS_SCORABLE), output_expr).alias(output_col)
        )


def _prepared(preprocessor: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the preprocessing stages, if any, and replace ``VECTOR`` with their output."""
    if not preprocessor.stages:
        return df
    return preprocessor.transform(df).withColumn(VECTOR, col("_prepared"))
