"""Jobs that transform metadata into the feature table and its splits, charts and profiles."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, length, lit, zeroifnull
from pyspark.sql.types import StringType, StructField

from cardloom.cards import charts, features
from cardloom.cards.features import (
    KEY_COLUMN,
    LABEL_COLUMN,
    INDICATOR_PREFIXES,
    NUMERIC_COLUMNS,
)
from cardloom.functions.values import column, make_unique_names, truncate_toward_zero
from cardloom.operators import profiling
from cardloom.operators.cleaning import missing_to_null, numeric_columns
from cardloom.operators.distribution import Distribution
from cardloom.operators.encoding import (
    MultiHotEncoder,
    build_list_vocabulary,
    get_feature_metadata,
)
from cardloom.operators.splitting import TEST, TRAIN, stratified_split
from cardloom.plans import profiles
from cardloom.plans.splits import write_split
from cardloom.registry import job
from cardloom.session import run_together, session_settings
from cardloom.sources.csv_files import read_csv, write_csv
from cardloom.sources.releases import new_release
from cardloom.sources.tables import (
    create_literal_df,
    read_table,
    write_table,
    write_tables,
)
from cardloom.workspace import checkpoint, resolve_output_folder

EXPORT_TOTALS_SCHEMA = (
    "column_no INT, column_name STRING, n_rows BIGINT, n_missing BIGINT, total DOUBLE, "
    "n_train BIGINT, n_test BIGINT, train_total DOUBLE, test_total DOUBLE"
)


@job
def feature_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and encode the metadata, split it 70/30 stratified by rarity, and save the chart data.

    Writes ``card_features``, its ``sets``, ``split_sizes`` and ``charts``. The result collapses the
    indicator columns into one array, so that its schema does not depend on the data.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    cleaned_df = checkpoint(
        features.clean_metadata(read_table(spark, data_dir, "card_metadata"))
    )
    features_df = write_feature_table(cleaned_df, out_dir)

    def write_charts() -> None:
        distribution = Distribution(features_df, [*NUMERIC_COLUMNS, LABEL_COLUMN])
        write_tables(
            charts.build_chart_tables(features_df, distribution), f"{out_dir}/charts"
        )

    split_col, _ = run_together(
        spark, [lambda: write_split(features_df, out_dir), write_charts]
    )
    indicators_col = features.active_indicators().alias("indicators")
    return cleaned_df.select(
        *features.LEADING_COLUMNS,
        indicators_col,
        LABEL_COLUMN,
        split_col.alias("split"),
    )


@job
def exploration_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analysis: clean, encode, split and profile the metadata.

    Unlike :func:`feature_table_build`, it also drops rows with no stored image and truncates ``cmc``
    to whole numbers. Writes the same outputs, plus raw and processed data profiles in ``profile``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    profile_dir = f"{out_dir}/profile"
    cleaned_df = features.clean_metadata(
        read_table(spark, data_dir, "card_metadata"),
        read_table(spark, data_dir, "image_files"),
    )
    cleaned_df = checkpoint(
        cleaned_df.withColumn("cmc", truncate_toward_zero(col("cmc")))
    )
    features_df = write_feature_table(cleaned_df, out_dir)

    def profile_raw_data() -> None:
        report_jobs = {
            "raw_sample": profiles.metadata_sample,
            "raw_missing": profiles.metadata_null_profile,
            "raw_summary": profiles.metadata_describe,
        }
        write_tables(
            {name: run_job(spark, data_dir) for name, run_job in report_jobs.items()},
            profile_dir,
        )

    def profile_processed_data() -> DataFrame:
        values_df = features_df.drop(KEY_COLUMN)
        indicator_columns = features.get_indicator_columns(values_df)
        distribution = Distribution(values_df, numeric_columns(values_df))
        chart_tables = write_tables(
            charts.build_chart_tables(values_df, distribution), f"{out_dir}/charts"
        )
        reports = {
            "columns": profiling.profile_report(
                values_df, indicator_columns, distribution
            ),
            "overview": profiling.profile_overview(values_df),
            "alerts": profiling.profile_alerts(
                values_df, chart_tables["correlations"], indicator_columns
            ),
        }
        return write_tables(reports, profile_dir)["columns"]

    report_df, _, _ = run_together(
        spark,
        [
            profile_processed_data,
            profile_raw_data,
            lambda: write_split(features_df, out_dir),
        ],
    )
    return report_df.filter(
        col("column_name").isin(*NUMERIC_COLUMNS, LABEL_COLUMN)
    ).select(
        "column_name",
        "n_rows",
        "n_missing",
        "n_distinct",
        "n_zeros",
        "mean",
        "std",
        "min_value",
        "median",
        "max_value",
    )


@job
def processed_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feature table and its splits as CSV, and return the exported column totals.

    Writes ``processed.csv``, ``train.csv`` and ``test.csv`` as one release, without row IDs and in
    the column order that training expects. A string column's total is the sum of its value lengths.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    cleaned_df = features.clean_metadata(read_table(spark, data_dir, "card_metadata"))
    features_df = write_feature_table(cleaned_df, out_dir)
    split_df = missing_to_null(stratified_split(features_df, KEY_COLUMN, LABEL_COLUMN))
    export_names = {
        name: INDICATOR_PREFIXES[source] + value
        for name, (source, value) in get_feature_metadata(features_df).items()
    }
    header = make_unique_names(
        (export_names.get(name, name) for name in features_df.drop(KEY_COLUMN).columns),
        fold=str,
    )

    def export_and_summarize(folder: str, name: str, condition: Column) -> Row:
        export_df = split_df.filter(condition).drop(KEY_COLUMN, "split").toDF(*header)
        path = write_csv(export_df, folder, name)
        schema = export_df.schema
        return (
            read_csv(spark, path, schema, missing_words=())
            .select(
                count("*").alias("n"),
                array(
                    *(count_if(column(field.name).isNull()) for field in schema)
                ).alias("missing"),
                array(*map(_total, schema)).alias("totals"),
            )
            .first()
        )

    export_filters = {"processed": lit(True)} | {
        name: col("split") == name for name in (TRAIN, TEST)
    }
    with (
        new_release(
            spark, out_dir, *(f"{name}.csv" for name in export_filters)
        ) as folder,
        # The header can contain column names that differ only in case.
        session_settings(spark, {"spark.sql.caseSensitive": "true"}),
    ):
        tasks = [
            partial(export_and_summarize, folder, *item)
            for item in export_filters.items()
        ]
        overall_stats, train_stats, test_stats = run_together(spark, tasks)
    summary_rows = [
        (
            i + 1,
            name,
            overall_stats.n,
            overall_stats.missing[i],
            overall_stats.totals[i],
        )
        + (train_stats.n, test_stats.n, train_stats.totals[i], test_stats.totals[i])
        for i, name in enumerate(header)
    ]
    return create_literal_df(spark, summary_rows, EXPORT_TOTALS_SCHEMA)


@job
def metadata_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metadata rows removed by each cleaning rule of the exploratory analysis."""
    return features.compute_cleaning_funnel(
        read_table(spark, data_dir, "card_metadata"),
        read_table(spark, data_dir, "image_files"),
    )


def write_feature_table(cleaned_df: DataFrame, out_dir: str) -> DataFrame:
    """Multi-hot encode the list columns of the cleaned metadata and write ``card_features``."""
    vocabulary = build_list_vocabulary(cleaned_df, INDICATOR_PREFIXES)
    encoder = MultiHotEncoder.from_vocabulary(vocabulary, INDICATOR_PREFIXES)
    return write_table(
        features.build_feature_table(cleaned_df, encoder), out_dir, "card_features"
    )


def _total(field: StructField) -> Column:
    value = column(field.name)
    numeric_value = length(value) if isinstance(field.dataType, StringType) else value
    return zeroifnull(F.sum(numeric_value.cast("double")))
