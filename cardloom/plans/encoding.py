"""Feature engineering jobs: vocabulary building, encoding, feature selection and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cardloom import limits
from cardloom.cards import features
from cardloom.cards.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    INDICATOR_PREFIXES,
    NUMERIC_COLUMNS,
    NEW_CARD_MIN_YEAR,
    SUBTYPE_PREFIXES,
)
from cardloom.functions.lists import split_list
from cardloom.functions.values import column
from cardloom.operators.encoding import (
    IndicatorFeature,
    MultiHotEncoder,
    multi_hot_encode,
    feature_names,
    build_list_vocabulary,
    sparse_encode,
)
from cardloom.operators.feature_selection import (
    KEPT,
    MAX_CORRELATION,
    MIN_SHARE,
    evaluate_features,
)
from cardloom.operators.scaling import MinMaxScaler, StandardScaler, clean_and_scale
from cardloom.registry import job
from cardloom.sources.tables import (
    create_literal_df,
    publish_tables,
    read_table,
    write_table,
)
from cardloom.workspace import checkpoint, resolve_output_folder


@job
def multi_hot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save the vocabulary that defines the names and order of the indicator columns."""
    parsed_df = features.parse_list_columns(
        read_table(spark, data_dir, "card_metadata")
    )
    vocabulary_df = build_list_vocabulary(parsed_df, INDICATOR_PREFIXES)
    return write_table(
        vocabulary_df, resolve_output_folder(spark, out_dir), "vocabulary"
    )


@job
def multi_hot_saved_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: int = NEW_CARD_MIN_YEAR,
) -> DataFrame:
    """Multi-hot encode new and undated cards using a saved vocabulary built from older cards.

    The layout of ``flags`` stays fixed, and ``unseen`` reports out-of-vocabulary values.
    """
    parsed_df = features.parse_list_columns(
        read_table(spark, data_dir, "card_metadata")
    )
    year = col("year")
    vocabulary_df = build_list_vocabulary(
        parsed_df.filter(year < new_from), INDICATOR_PREFIXES
    )
    saved_vocabulary_df = write_table(
        vocabulary_df, resolve_output_folder(spark, out_dir), "vocabulary"
    )
    return multi_hot_encode(
        parsed_df.filter(year.isNull() | (year >= new_from)),
        KEY_COLUMN,
        saved_vocabulary_df,
        INDICATOR_PREFIXES,
    )


@job
def subtype_sparse_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the high-cardinality subtypes as index arrays, and save their vocabulary."""
    metadata_df = read_table(spark, data_dir, "card_metadata")
    subtypes_df = metadata_df.select(
        KEY_COLUMN, split_list(col("subtypes")).alias("subtypes")
    )
    vocabulary_df = build_list_vocabulary(subtypes_df, SUBTYPE_PREFIXES)
    saved_vocabulary_df = write_table(
        vocabulary_df, resolve_output_folder(spark, out_dir), "subtype_vocabulary"
    )
    return sparse_encode(subtypes_df, KEY_COLUMN, "subtypes", saved_vocabulary_df)


@job
def feature_selection_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = MIN_SHARE,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Add subtype indicators, drop constant, rare and redundant features, and report the reasons.

    Publishes three tables together to the ``selected`` directory: ``decisions``, the ordered
    ``kept_features``, and ``card_features`` restricted to those features. The training jobs take
    that directory as their input.
    """
    features_df = read_table(spark, data_dir, "card_features")
    prefix = SUBTYPE_PREFIXES["subtypes"]
    parsed_df = features_df.withColumn("subtypes", split_list(col("subtypes")))
    indicators = features.get_indicator_columns(features_df)
    subtypes = feature_names({prefix: parsed_df.subtypes})
    decisions_df = checkpoint(
        evaluate_features(
            parsed_df, NUMERIC_COLUMNS, indicators, subtypes, min_share, max_correlation
        )
    )

    selected_df = decisions_df.filter(col("decision") == KEPT).select(
        "place", "feature"
    )
    selected_names = [
        name
        for _, name in sorted(
            limits.INDICATOR_COLUMN_LIMIT.collect(selected_df, "kept features")
        )
    ]
    columns = {
        name: column(name) for name in selected_names if name in features_df.columns
    }
    subtype_features = [
        IndicatorFeature("subtypes", name.removeprefix(prefix))
        for name in selected_names[len(columns) :]
    ]
    columns |= MultiHotEncoder(SUBTYPE_PREFIXES, subtype_features).columns()
    feature_order = zip(range(1, len(selected_names) + 1), selected_names, columns)
    outputs = {
        "decisions": decisions_df.drop("place"),
        "kept_features": create_literal_df(
            spark, feature_order, "place INT, feature STRING, column STRING"
        ),
        "card_features": parsed_df.select(KEY_COLUMN, *columns.values(), LABEL_COLUMN),
    }
    return publish_tables(outputs, f"{resolve_output_folder(spark, out_dir)}/selected")[
        "decisions"
    ]


@job
def feature_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six numeric features to mean 0 and standard deviation 1."""
    numeric_df = read_table(spark, data_dir, "card_features").select(
        KEY_COLUMN, *NUMERIC_COLUMNS
    )
    return (
        StandardScaler.fit(numeric_df, NUMERIC_COLUMNS)
        .apply(numeric_df, "_z")
        .drop(*NUMERIC_COLUMNS)
    )


@job
def minmax_fit_apply(
    spark: SparkSession, data_dir: str, new_from: int = NEW_CARD_MIN_YEAR
) -> DataFrame:
    """Fit a min-max scaler on cards released before ``new_from`` and apply it to all cards."""
    is_fit_row = coalesce(col("year") < new_from, lit(False))
    features_df = read_table(spark, data_dir, "card_features")
    scaler = MinMaxScaler.fit(
        features_df.filter(col("year") < new_from), NUMERIC_COLUMNS
    )
    numeric_df = features_df.select(
        KEY_COLUMN, is_fit_row.alias("is_fit_row"), *NUMERIC_COLUMNS
    )
    return scaler.apply(numeric_df, "_scaled").drop(*NUMERIC_COLUMNS)


@job
def metadata_clean_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate metadata rows, and scale the numeric columns to [0, 1]."""
    return clean_and_scale(read_table(spark, data_dir, "card_metadata"), KEY_COLUMN)
