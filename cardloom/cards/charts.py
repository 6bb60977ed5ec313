"""Aggregate the feature table into chart data."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardloom.cards.features import KEY_COLUMN, LABEL_COLUMN, INDICATOR_PREFIXES
from cardloom.functions.values import truncate_toward_zero
from cardloom.operators.cleaning import numeric_columns
from cardloom.operators.correlation import pearson_matrix
from cardloom.operators.distribution import Distribution, build_histogram
from cardloom.operators.profiling import indicator_totals_by_prefix

BAR_CHART_COLUMNS = ("num_colors", "num_types", "num_supertypes", LABEL_COLUMN)
BOX_PLOT_COLUMNS = ("cmc", "num_colors", "text_length")


def build_chart_tables(
    features: DataFrame, distribution: Distribution
) -> dict[str, DataFrame]:
    """Return all chart tables by name. ``distribution`` must cover the numeric features and label."""
    return {
        "cost_histogram": compute_cost_histograms(distribution),
        "value_counts": compute_bar_counts(distribution),
        "indicator_totals": count_cards_by_attribute(features),
        "boxplots": distribution.boxplots(BOX_PLOT_COLUMNS),
        "correlations": correlations(features),
    }


def compute_cost_histograms(distribution: Distribution) -> DataFrame:
    """Compute two cost histograms with bins of width 1.

    'from_minimum' bins start at the lowest cost; 'centered' bins are centered on integer costs.
    """
    counts_df = distribution.value_counts(["cmc"])
    cost = col("column_value")
    min_cost, max_cost = counts_df.agg(F.min(cost), F.max(cost)).first()
    if min_cost is None:
        return build_histogram(counts_df, 0.0, 0).select(lit("").alias("binning"), "*")
    from_minimum_df = build_histogram(
        counts_df, min_cost, math.ceil(max_cost - min_cost) + 1
    )
    truncated_df = counts_df.withColumn("column_value", truncate_toward_zero(cost))
    centered_df = build_histogram(
        truncated_df, int(min_cost) - 0.5, int(max_cost) - int(min_cost) + 1
    )
    return from_minimum_df.select(lit("from_minimum").alias("binning"), "*").union(
        centered_df.select(lit("centered"), "*")
    )


def compute_bar_counts(distribution: Distribution) -> DataFrame:
    """Count cards by number of colors, types and supertypes, and by rarity."""
    counts_df = distribution.value_counts(BAR_CHART_COLUMNS)
    return counts_df.withColumn("column_value", col("column_value").cast("int"))


def count_cards_by_attribute(features: DataFrame) -> DataFrame:
    """Count the cards with each color, color identity, type and supertype."""
    return indicator_totals_by_prefix(
        features, INDICATOR_PREFIXES.values()
    ).withColumnRenamed("n_rows", "n_cards")


def correlations(features: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features, indicators and label."""
    return pearson_matrix(features, numeric_columns(features, exclude=[KEY_COLUMN]))


def compute_yearly_trends(features: DataFrame) -> DataFrame:
    """Compute each rarity's share, mean cost, mean color count and median text length by year."""
    labeled_df = features.filter(col(LABEL_COLUMN).isNotNull())
    summary_df = Distribution(
        labeled_df, BOX_PLOT_COLUMNS, by=["year", LABEL_COLUMN]
    ).summary()

    def pivot_statistic(statistic: str, column: str) -> Column:
        return F.max(when(col("column_name") == column, col(statistic))).alias(
            f"{statistic}_{column}"
        )

    n_cards = F.max("n_rows")
    return summary_df.groupBy("year", LABEL_COLUMN).agg(
        n_cards.alias("n_cards"),
        (n_cards / F.sum(n_cards).over(Window.partitionBy("year"))).alias("year_share"),
        pivot_statistic("mean", column="cmc"),
        pivot_statistic("mean", column="num_colors"),
        pivot_statistic("median", column="text_length"),
    )
