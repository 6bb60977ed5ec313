"""Data profiling jobs for the raw records, the raw metadata and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.cards.charts import correlations
from cardloom.cards.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    get_indicator_columns,
)
from cardloom.operators import profiling, sketches
from cardloom.operators.cleaning import (
    deduplicate_by_content,
    is_complete,
    text_columns,
)
from cardloom.operators.distribution import Distribution
from cardloom.operators.splitting import sample_rows
from cardloom.registry import job
from cardloom.schemas import METADATA_COLUMNS
from cardloom.session import run_together
from cardloom.sources.tables import read_table, write_table
from cardloom.workspace import resolve_output_folder

SAMPLE_FIELDS = (
    KEY_COLUMN,
    "image_paths",
    "collector_number",
    "year",
    "rarity",
    "types",
)
HIGH_CARDINALITY_FIELDS = ("name", "set_code", "collector_number", "type_line")


@job
def metadata_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return a reproducible random sample of metadata rows as a preview."""
    return sample_rows(
        read_table(spark, data_dir, "card_metadata").select(*SAMPLE_FIELDS),
        KEY_COLUMN,
        n,
    )


@job
def metadata_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each metadata column."""
    return profiling.missing_profile(
        read_table(spark, data_dir, "card_metadata"), METADATA_COLUMNS
    )


@job
def metadata_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric metadata column."""
    summary_df = Distribution(
        read_table(spark, data_dir, "card_metadata"), RAW_NUMERIC_COLUMNS
    ).summary()
    return summary_df.select("column_name", "n_values", *profiling.REPORT_STATISTICS)


@job
def metadata_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each metadata column."""
    metadata_df = read_table(spark, data_dir, "card_metadata")
    n_values = col("n_values")
    n_distinct = col("n_distinct")
    is_unique = (n_distinct == n_values) & (n_values > 0)
    return profiling.distinct_profile(metadata_df, METADATA_COLUMNS).select(
        "column_name", n_values, n_distinct, is_unique.alias("is_unique")
    )


@job
def metadata_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct metadata row and flag whether it is complete."""
    deduplicated_df = deduplicate_by_content(
        read_table(spark, data_dir, "card_metadata"), KEY_COLUMN
    )
    return deduplicated_df.select(
        KEY_COLUMN, "n_copies", is_complete(METADATA_COLUMNS).alias("is_complete")
    )


@job
def feature_zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zeros in each numeric feature and in the label."""
    return profiling.zero_profile(
        read_table(spark, data_dir, "card_features"), [*NUMERIC_COLUMNS, LABEL_COLUMN]
    )


@job
def indicator_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the indicator columns by ascending frequency, flagging those too rare for training."""
    features_df = read_table(spark, data_dir, "card_features")
    return profiling.imbalance_profile(features_df, get_indicator_columns(features_df))


@job
def feature_profile_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every column of the feature table and write ``columns`` and ``overview``."""
    out_dir = resolve_output_folder(spark, out_dir)
    features_df = read_table(spark, data_dir, "card_features").drop(KEY_COLUMN)

    def write_report() -> DataFrame:
        report_df = profiling.profile_report(
            features_df, get_indicator_columns(features_df)
        )
        return write_table(report_df, out_dir, "columns")

    def write_overview() -> DataFrame:
        return write_table(profiling.profile_overview(features_df), out_dir, "overview")

    return run_together(spark, [write_report, write_overview])[0]


@job
def feature_profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature table's rows, columns, missing cells and duplicate rows."""
    return profiling.profile_overview(
        read_table(spark, data_dir, "card_features").drop(KEY_COLUMN)
    )


@job
def feature_profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant, imbalanced or highly correlated columns, and missing values or many zeros."""
    features_df = read_table(spark, data_dir, "card_features").drop(KEY_COLUMN)
    return profiling.profile_alerts(
        features_df, correlations(features_df), get_indicator_columns(features_df)
    )


@job
def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric metadata column in a single pass."""
    return sketches.estimate_quartiles(
        read_table(spark, data_dir, "card_metadata"), RAW_NUMERIC_COLUMNS
    )


@job
def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each string column of the records."""
    records_df = read_table(spark, data_dir, "card_records")
    return sketches.estimate_distinct(records_df, text_columns(records_df))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, set codes, collector numbers and type lines in at least 1% of records."""
    records_df = read_table(spark, data_dir, "card_records")
    return sketches.estimate_frequent_items(records_df, HIGH_CARDINALITY_FIELDS)
