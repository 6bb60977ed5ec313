"""Model recipes: comparable value objects for a preprocessor, classifier and hyperparameters."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    ElementwiseProduct,
    MaxAbsScaler,
    MinMaxScaler,
    Normalizer,
    StandardScaler,
    VarianceThresholdSelector,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from cardloom.operators.splitting import SEED

# Input and output columns of a recipe's pipeline.
VECTOR = "_vector"
CLASS_NO = "_class_no"
PREDICTED_NO = "_predicted_no"
# Higher than Spark's default, so each level of a deep forest needs fewer passes over the data.
SPLIT_STATISTICS_MB = 384


class UnitRangeScaler(Estimator):
    """Min-max scaler that maps constant features to 0, whereas Spark's maps them to 0.5."""

    def __init__(self, inputCol: str, outputCol: str):
        super().__init__()
        self._scaler = MinMaxScaler(
            inputCol=inputCol, outputCol=f"{outputCol}_unmasked"
        )
        self._output = outputCol

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        scaler = self._scaler.fit(dataset)
        is_non_constant = scaler.originalMax.toArray() > scaler.originalMin.toArray()
        mask = ElementwiseProduct(
            scalingVec=Vectors.dense(is_non_constant),
            inputCol=scaler.getOutputCol(),
            outputCol=self._output,
        )
        return PipelineModel([scaler, mask])


PREPROCESSORS = {
    "none": None,
    "min_max": UnitRangeScaler,
    "standard": partial(StandardScaler, withMean=True),
    "max_abs": MaxAbsScaler,
    "unit_length": Normalizer,
    "drop_near_constant": lambda inputCol, outputCol: VarianceThresholdSelector(
        featuresCol=inputCol, outputCol=outputCol, varianceThreshold=0.01
    ),
}

CLASSIFIERS = {
    # With cached node IDs, tasks serialize only the nodes being split, not all trees built so far.
    "random_forest": partial(RandomForestClassifier, seed=SEED, cacheNodeIds=True),
    "decision_tree": partial(DecisionTreeClassifier, seed=SEED),
    "logistic_regression": LogisticRegression,
    "naive_bayes": partial(NaiveBayes, modelType="gaussian"),
}


@dataclass(frozen=True)
class Recipe:
    """A training configuration. ``settings`` holds the Spark classifier's hyperparameters."""

    classifier: str
    preprocessor: str
    settings: tuple[tuple[str, object], ...]

    @classmethod
    def of(
        cls, classifier: str, preprocessor: str = "none", **params: object
    ) -> "Recipe":
        """Build a recipe from a ``CLASSIFIERS`` key, a ``PREPROCESSORS`` key and hyperparameters."""
        return cls(classifier, preprocessor, tuple(sorted(params.items())))

    def as_dict(self) -> dict[str, object]:
        """Return the keyword arguments that recreate this recipe via :meth:`of`."""
        stages = {"classifier": self.classifier, "preprocessor": self.preprocessor}
        return stages | dict(self.settings)

    def but(self, **overrides: object) -> "Recipe":
        """Return a copy with the given preprocessor or hyperparameter overrides."""
        return Recipe.of(**(self.as_dict() | overrides))

    def describe(self) -> str:
        """Return a one-line description that uniquely identifies this recipe."""
        params = ", ".join(f"{name}={value}" for name, value in self.settings)
        prefix = "" if self.preprocessor == "none" else f"{self.preprocessor} > "
        return f"{prefix}{self.classifier}({params})"

    def pipeline(self, n_bins: int, concurrent_fits: int = 1) -> Pipeline:
        """Build an unfitted pipeline from ``VECTOR`` and ``CLASS_NO`` to ``PREDICTED_NO``.

        Trees discretize each feature into up to ``n_bins`` bins, unless the recipe sets
        ``maxBins``. Concurrent fits share the memory budget for split statistics.
        """
        make_preprocessor = PREPROCESSORS[self.preprocessor]
        features_col = "_prepared" if make_preprocessor else VECTOR
        classifier = CLASSIFIERS[self.classifier](
            featuresCol=features_col,
            labelCol=CLASS_NO,
            predictionCol=PREDICTED_NO,
            rawPredictionCol="",
            probabilityCol="",
            **dict(self.settings),
        )
        if classifier.hasParam("maxBins") and not classifier.isSet("maxBins"):
            classifier.setMaxBins(n_bins)
        if classifier.hasParam("maxMemoryInMB") and not classifier.isSet(
            "maxMemoryInMB"
        ):
            classifier.setMaxMemoryInMB(SPLIT_STATISTICS_MB // concurrent_fits)
        preprocessing_stages = (
            [make_preprocessor(inputCol=VECTOR, outputCol=features_col)]
            if make_preprocessor
            else []
        )
        return Pipeline(stages=[*preprocessing_stages, classifier])


# Maximum tree depth supported by Spark.
MAX_TREE_DEPTH = 30

RARITY_FOREST = Recipe.of(
    "random_forest",
    numTrees=100,
    bootstrap=True,
    impurity="gini",
    featureSubsetStrategy="0.5",
    minInstancesPerNode=1,
    maxDepth=MAX_TREE_DEPTH,
)

# Pipeline exported by an earlier model search.
SCALED_FOREST = RARITY_FOREST.but(preprocessor="min_max", featureSubsetStrategy="0.2")
