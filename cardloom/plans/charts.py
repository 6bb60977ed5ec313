"""Chart data and correlation reports on the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.cards import charts
from cardloom.cards.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    get_feature_columns,
    get_indicator_columns,
)
from cardloom.operators import correlation
from cardloom.operators.distribution import Distribution, find_outliers
from cardloom.registry import job
from cardloom.sources.tables import read_table


@job
def cmc_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by mana cost in bins of width 1, for both binning schemes used by the charts."""
    return charts.compute_cost_histograms(
        Distribution(_read_features(spark, data_dir), ["cmc"])
    )


@job
def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for colour count, type count, supertype count and rarity."""
    return charts.compute_bar_counts(
        Distribution(_read_features(spark, data_dir), charts.BAR_CHART_COLUMNS)
    )


@job
def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per colour, colour identity, type and supertype."""
    return charts.count_cards_by_attribute(_read_features(spark, data_dir))


@job
def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for mana cost, colour count and text length."""
    distribution = Distribution(
        _read_features(spark, data_dir), charts.BOX_PLOT_COLUMNS
    )
    return distribution.boxplots(charts.BOX_PLOT_COLUMNS)


@job
def boxplot_outliers_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cards whose mana cost or text length is an outlier for their rarity."""
    labelled_df = _read_features(spark, data_dir).filter(col(LABEL_COLUMN).isNotNull())
    return find_outliers(
        labelled_df, KEY_COLUMN, ["cmc", "text_length"], by=[LABEL_COLUMN]
    )


@job
def yearly_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rarity distribution, mana cost and text length by release year."""
    return charts.compute_yearly_trends(_read_features(spark, data_dir))


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of all numeric features, indicators and the label."""
    return charts.correlations(_read_features(spark, data_dir))


@job
def strong_correlation_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """List highly correlated column pairs, in which one column may be redundant."""
    return correlation.strong_pairs(correlation_matrix(spark, data_dir), threshold)


@job
def correlated_feature_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.4
) -> DataFrame:
    """Find connected components of correlated features, to show which feature families overlap."""
    features_df = _read_features(spark, data_dir)
    feature_columns = get_feature_columns(features_df)
    return correlation.find_correlated_groups(
        correlation.pearson_matrix(features_df, feature_columns),
        feature_columns,
        threshold,
    )


@job
def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations (robust to long tails) of the numeric features and the label."""
    return correlation.spearman_matrix(
        _read_features(spark, data_dir), [*NUMERIC_COLUMNS, LABEL_COLUMN]
    )


@job
def rarity_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each indicator and the rarity class."""
    features_df = _read_features(spark, data_dir)
    return correlation.indicator_association(
        features_df, get_indicator_columns(features_df), LABEL_COLUMN
    )


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_features")
