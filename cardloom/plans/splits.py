"""Train/test splits and cross-validation folds for the feature table."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from cardloom.cards.features import KEY_COLUMN, LABEL_COLUMN
from cardloom.errors import EmptyDatasetError
from cardloom.operators import splitting
from cardloom.operators.splitting import TEST, TRAIN
from cardloom.registry import job
from cardloom.sources.tables import create_literal_df, read_table, write_table
from cardloom.workspace import resolve_output_folder

UNLABELLED = "unlabelled"
SPLIT_NAMES = (TRAIN, TEST, UNLABELLED)


@job
def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the labelled cards 70/30 with exact class proportions, and write both sets."""
    features_df = read_table(spark, data_dir, "card_features")
    split_expr = write_split(features_df, resolve_output_folder(spark, out_dir))
    return features_df.filter(col(LABEL_COLUMN).isNotNull()).select(
        KEY_COLUMN, LABEL_COLUMN, split_expr.alias("split")
    )


@job
def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled cards to five folds that are balanced in size and class."""
    labelled_df = read_table(spark, data_dir, "card_features").filter(
        col(LABEL_COLUMN).isNotNull()
    )
    return splitting.stratified_folds(
        labelled_df.select(KEY_COLUMN, LABEL_COLUMN), KEY_COLUMN, LABEL_COLUMN
    )


@job
def split_sizes_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test cards per rarity in the 70/30 split."""
    split_df = splitting.stratified_split(
        read_table(spark, data_dir, "card_features"), KEY_COLUMN, LABEL_COLUMN
    )
    return splitting.split_sizes(split_df, by=[LABEL_COLUMN])


def write_split(features_df: DataFrame, out_dir: str) -> Column:
    """Write the ``sets`` and ``split_sizes`` tables in one pass and return the split expression.

    ``sets`` is partitioned into ``split=train``, ``split=test`` and ``split=unlabelled``, each with
    all columns. Use :func:`read_split` to read one partition.
    """
    split_expr = splitting.build_stratified_split_expr(
        features_df, KEY_COLUMN, LABEL_COLUMN
    )
    observation = Observation()
    count_exprs = (count_if(col("split") == name).alias(name) for name in SPLIT_NAMES)
    split_df = features_df.withColumn(
        "split", coalesce(split_expr, lit(UNLABELLED))
    ).observe(observation, *count_exprs)
    write_table(split_df, out_dir, "sets", partition_by=["split"])
    ddl = ", ".join(f"n_{name} BIGINT" for name in SPLIT_NAMES)
    sizes_df = create_literal_df(
        features_df.sparkSession, [[observation.get[name] for name in SPLIT_NAMES]], ddl
    )
    write_table(sizes_df, out_dir, "split_sizes")
    return split_expr


def read_split(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the train, test or unlabelled split written by :func:`write_split`; raise if empty."""
    if not read_table(spark, folder, "split_sizes").first()[f"n_{name}"]:
        raise EmptyDatasetError(f"The set '{name}' is empty.")
    return read_table(spark, folder, "sets").filter(col("split") == name).drop("split")
