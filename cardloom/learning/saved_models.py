"""Load the output of a training job, either a single model or a sharded forest."""

from pyspark.sql import SparkSession

from cardloom.learning import model, sharded_forest
from cardloom.learning.model import Model
from cardloom.learning.sharded_forest import ShardedForest
from cardloom.sources import storage
from cardloom.sources.releases import get_latest_release


def get_latest_release_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest completed release directory at ``path``. Later saves do not modify it."""
    return get_latest_release(
        spark, path, model.MODEL_METADATA_FILE, sharded_forest.FOREST_METADATA_FILE
    )


def load_model(spark: SparkSession, path: str) -> Model | ShardedForest:
    """Load the latest model or sharded forest at ``path``, which may also be a specific release."""
    release_dir = get_latest_release_path(spark, path) or path
    is_sharded = storage.exists(
        spark, f"{release_dir}/{sharded_forest.FOREST_METADATA_FILE}"
    )
    return (ShardedForest if is_sharded else Model).load(spark, release_dir)
