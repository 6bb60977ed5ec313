from pathlib import Path

from pytest import approx

from cardloom.cards.features import get_indicator_columns
from cardloom.plans import processing
from cardloom.plans.splits import read_split
from cardloom.schemas import TABLE_SCHEMAS
from cardloom.sources.releases import resolve_release_folder
from cardloom.sources.tables import create_literal_df, read_table, write_table
from cardloom.sql_text import load_sql
from tests.support import (
    assert_matches_sql,
    assert_matches_statement,
    collect_by_key,
    read_csv_rows,
)

CHART_SQL = {
    "cost_histogram": "cmc_histogram",
    "value_counts": "feature_value_counts",
    "indicator_totals": "indicator_totals",
    "boxplots": "boxplot_stats",
    "correlations": "correlation_matrix",
}


def test_feature_table_build_writes_features_splits_and_charts(spark, odd_dir, out_dir):
    result_df = processing.feature_table_build(spark, odd_dir, out_dir)
    assert_matches_sql(result_df.drop("split"), "cleaned_metadata", odd_dir)

    rows_by_id = collect_by_key(result_df)
    features_df = read_table(spark, out_dir, "card_features")
    indicator_cols = get_indicator_columns(features_df)
    for row_id, row in collect_by_key(features_df).items():
        active_indicators = {
            name.removesuffix("__2") for name in indicator_cols if row[name]
        }
        assert sorted(active_indicators) == rows_by_id[row_id].indicators
    for table, split in [("train", "train"), ("test", "test"), ("unlabelled", None)]:
        expected = {key for key, row in rows_by_id.items() if row.split == split}
        assert collect_by_key(read_split(spark, out_dir, table)).keys() == expected

    quotas_sql = f"SELECT rarity_numeric, n_test AS count FROM ({load_sql('split_sizes_by_rarity')})"
    test_counts_df = (
        result_df.filter("split = 'test'").groupBy("rarity_numeric").count()
    )
    assert_matches_statement(test_counts_df, f"{quotas_sql} WHERE n_test > 0", out_dir)
    for table, query_name in CHART_SQL.items():
        assert_matches_sql(
            read_table(spark, f"{out_dir}/charts", table), query_name, out_dir
        )


def test_exploration_rerun_overwrites_all_outputs(spark, small_dir, odd_dir, out_dir):
    processing.exploration_run(spark, odd_dir, out_dir)
    first_run_files = set(Path(out_dir).rglob("part-*"))
    processing.exploration_run(spark, small_dir, out_dir)
    assert not first_run_files & set(Path(out_dir).rglob("part-*"))

    for table, query_name, source_dir in [
        ("raw_missing", "metadata_null_profile", small_dir),
        ("raw_summary", "metadata_describe", small_dir),
        ("columns", "feature_profile_report", out_dir),
        ("alerts", "feature_profile_alerts", out_dir),
    ]:
        assert_matches_sql(
            read_table(spark, f"{out_dir}/profile", table), query_name, source_dir
        )
    for table, query_name in CHART_SQL.items():
        assert_matches_sql(
            read_table(spark, f"{out_dir}/charts", table), query_name, out_dir
        )


def test_csv_export_report_reconciles_with_written_files(
    spark, small_dir, odd_dir, out_dir
):
    processing.processed_csv_export(spark, small_dir, out_dir)
    report = processing.processed_csv_export(spark, odd_dir, out_dir).collect()
    features_df = read_table(spark, out_dir, "card_features")
    release_dir = resolve_release_folder(spark, out_dir, "processed.csv")
    processed, train, test = (
        read_csv_rows(f"{release_dir}/{n}.csv") for n in ("processed", "train", "test")
    )
    base_names = {name: name.removesuffix("__2") for name in features_df.columns[1:]}
    header = [
        name if base_name in base_names else base_name
        for name, base_name in base_names.items()
    ]
    assert [entry.column_name for entry in report] == list(processed[0]) == header
    subtypes = sorted(row.subtypes or "" for row in features_df.collect())
    assert sorted(row["subtypes"] for row in processed) == subtypes
    labelled = [tuple(row.values()) for row in processed if row["rarity_numeric"]]
    assert sorted(tuple(row.values()) for row in train + test) == sorted(labelled)
    assert len(test) == (3 * len(labelled) + 9) // 10

    for position, entry in enumerate(report, start=1):
        name = entry.column_name
        to_number = (
            len if name in ("collector_number", "subtypes", "image_path") else float
        )
        totals = [
            sum(to_number(r[name]) for r in rows if r[name])
            for rows in (processed, train, test)
        ]
        assert (entry.total, entry.train_total, entry.test_total) == approx(totals)
        assert (entry.n_rows, entry.n_train, entry.n_test) == (
            len(processed),
            len(train),
            len(test),
        )
        assert (entry.column_no, entry.n_missing) == (
            position,
            sum(not row[name] for row in processed),
        )


def test_csv_header_preserves_names_differing_only_by_case(spark, out_dir):
    rows = [
        (n, "p", 1.0, None, 0, None, 2020, 0, 5, None, "rare", None, types, None)
        for n, types in enumerate(["Unit", "unit", "unit,UNIT", "unit"])
    ]
    write_table(
        create_literal_df(spark, rows, TABLE_SCHEMAS["card_metadata"]),
        out_dir,
        "card_metadata",
    )
    report = processing.processed_csv_export(spark, out_dir, out_dir).collect()
    totals = [(entry.column_name, entry.total) for entry in report[-4:-1]]
    assert totals == [("type_UNIT", 1), ("type_Unit", 1), ("type_unit", 3)]
    train_rows = read_csv_rows(
        f"{resolve_release_folder(spark, out_dir, 'train.csv')}/train.csv"
    )
    assert list(train_rows[0]) == [entry.column_name for entry in report]
