"""Compare the statistical operators with pandas on continuous, skewed and incomplete columns."""

from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from pytest import approx

from cardloom.errors import HighCardinalityError
from cardloom.operators import correlation, ranking, scaling, sketches
from cardloom.operators.distribution import Distribution, build_histogram
from cardloom.plans import profiles
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df, write_table
from tests.support import assert_rows_equal, collect_by_key, collect_sorted_rows

N_ROWS = 6_000


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(3)
    base = rng.normal(size=N_ROWS)
    missing_mask = rng.random(N_ROWS) < 0.3
    return pd.DataFrame(
        {
            "smooth": base,
            "far.off": 1e9 + np.round(10 * base + rng.normal(size=N_ROWS)),
            "hot": np.where(
                rng.random(N_ROWS) < 0.4, 7.0, rng.exponential(size=N_ROWS)
            ),
            "gappy": np.where(missing_mask, rng.choice([np.nan, inf], N_ROWS), base**3),
            "late": np.where(np.arange(N_ROWS) < N_ROWS / 2, np.nan, -base),
            "wild_in_gaps": np.where(missing_mask, 1e12 * base, 0.1),
            "constant": 0.1,
            "nothing": np.nan,
        }
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    return spark.createDataFrame(pa.Table.from_pandas(frame))


@pytest.fixture(scope="module")
def finite(frame):
    return frame.replace(inf, np.nan)


def to_square_matrix(matrix_df, columns):
    pivoted = matrix_df.toPandas().pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    return pivoted.loc[columns, columns].astype(float)


def test_summary_is_exact_for_large_table(table, finite, as_if_large):
    actual = (
        Distribution(table, table.columns).summary().toPandas().set_index("column_name")
    )
    stat_cols = [
        "n_values",
        "mean",
        "std",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    ]
    np.testing.assert_allclose(
        actual.loc[table.columns, stat_cols].astype(float),
        finite.describe().T,
        rtol=1e-9,
        atol=1e-12,
    )


def test_running_totals_spread_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(3_000).select("id", when(col("id") % 10 == 0, 1).alias("g"))
    totals_df = ranking.add_running_totals(df, ["g"], ["id"], sum=col("id"))
    actual = (
        totals_df.withColumn("task", spark_partition_id()).toPandas().sort_values("id")
    )
    groups = actual.groupby("g", dropna=False)["id"]
    assert actual["id"].tolist() == list(range(3_000))
    assert actual["sum_so_far"].tolist() == groups.cumsum().tolist()
    assert actual["sum_total"].tolist() == groups.transform("sum").tolist()
    assert actual[actual["g"].isna()]["task"].nunique() > 2


def test_pearson_is_pairwise_complete_and_numerically_stable(spark, table, finite):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "400"}
    ):
        matrix_df = correlation.pearson_matrix(table.coalesce(3), table.columns)
        actual = to_square_matrix(matrix_df, table.columns)
    np.testing.assert_allclose(actual, (finite - finite.median()).corr(), atol=1e-9)
    assert actual.equals(actual.T)
    assert np.isnan(actual.loc["wild_in_gaps", "gappy"])


def test_tiled_pearson_returns_each_pair_once(table, finite):
    matrix_df = correlation.pearson_matrix(
        table.coalesce(2), table.columns, tile_columns=3
    )
    actual = matrix_df.toPandas().pivot(index="column_a", columns="column_b")
    columns = table.columns
    not_null = finite.notna().astype(int)
    expected = (finite - finite.median()).corr()
    np.testing.assert_allclose(
        actual["correlation"].loc[columns, columns], expected, atol=1e-9
    )
    np.testing.assert_array_equal(
        actual["n_pairs"].loc[columns, columns], not_null.T @ not_null
    )


def test_wide_correlation_reads_at_most_two_tiles_per_scan(spark, out_dir):
    columns = [f"c{n}" for n in range(30)]
    wide_df = spark.range(0, 500, 1, 1).selectExpr(
        *(f"hash(id, '{n}') & 1 AS {n}" for n in columns)
    )
    wide_df = write_table(wide_df, out_dir, "wide")
    matrix_df = correlation.pearson_matrix(wide_df, columns, tile_columns=8)
    scans = matrix_df._jdf.queryExecution().sparkPlan().collectLeaves()
    scan_widths = [scans.apply(i).output().size() for i in range(scans.size())]
    assert max(scan_widths) == 16
    np.testing.assert_allclose(
        to_square_matrix(matrix_df, columns), wide_df.toPandas().corr(), atol=1e-9
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_spearman_uses_average_ranks_for_ties(table, finite, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    columns = ["far.off", "hot", "gappy", "constant"]
    actual = to_square_matrix(correlation.spearman_matrix(table, columns), columns)
    np.testing.assert_allclose(
        actual, finite[columns].dropna().corr("spearman"), atol=1e-9
    )


def test_correlated_groups_are_connected_components(spark):
    pairs = [
        ("c", "d", -0.4),
        ("a", "b", 0.9),
        ("b", "c", 0.5),
        ("a", "e", 0.39),
        ("e", "f", None),
    ]
    matrix_df = create_literal_df(
        spark, pairs, "column_a STRING, column_b STRING, correlation DOUBLE"
    )
    assert collect_sorted_rows(
        correlation.find_correlated_groups(matrix_df, list("abcdef"), 0.4)
    ) == [
        ("a", "a", 4, 1),
        ("b", "a", 4, 2),
        ("c", "a", 4, 2),
        ("d", "a", 4, 1),
        ("e", "e", 1, 0),
        ("f", "f", 1, 0),
    ]


def test_histogram_assigns_boundary_value_to_upper_bin(spark):
    counts_df = create_literal_df(
        spark, [(0.1, 1), (4.1, 2)], "column_value DOUBLE, n_rows BIGINT"
    )
    assert [
        row[-1] for row in collect_sorted_rows(build_histogram(counts_df, 0.1, 5))
    ] == [1, 0, 0, 0, 2]


def test_histogram_with_over_a_million_bins_keeps_empty_bins(spark):
    value_counts = [(-1_000_001.0, 1), (3.0, 2)]
    counts_df = create_literal_df(
        spark, value_counts, "column_value DOUBLE, n_rows BIGINT"
    )
    histogram_df = build_histogram(counts_df, -1_000_001.0, 1_000_005)
    assert histogram_df.selectExpr("count(DISTINCT bin_no)", "sum(n_rows)").first() == (
        1_000_005,
        3,
    )
    with pytest.raises(HighCardinalityError):
        build_histogram(counts_df, -1e12, 10**12)


def test_standard_scaler_uses_population_stddev(table, finite):
    actual = (
        scaling.StandardScaler.fit(table, table.columns)
        .apply(table)
        .toPandas()
        .astype(float)
    )
    centred = finite - finite.median()
    expected = ((centred - centred.mean()) / centred.std(ddof=0)).assign(constant=0.0)
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_min_max_scaler_handles_range_that_overflows_double(spark):
    df = create_literal_df(spark, [(-1.5e308,), (0.0,), (1.5e308,)], "x DOUBLE")
    assert_rows_equal(
        scaling.MinMaxScaler.fit(df, ["x"]).apply(df), [(0.0,), (0.5,), (1.0,)]
    )


def test_estimated_quartiles_are_within_rank_error(table, finite):
    estimates = collect_by_key(sketches.estimate_quartiles(table, table.columns))
    assert estimates.pop("nothing")[1:] == (0, None, None, None, None, None)
    for name, row in estimates.items():
        sorted_values = np.sort(finite[name].dropna())
        n = len(sorted_values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        for p, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                sorted_values[int((p - 0.001) * n) - 1]
                <= estimate
                <= sorted_values[int((p + 0.001) * n)]
            )


def test_sketches_handle_high_cardinality_strings(spark):
    id_col = col("id")
    text_col = (
        when(id_col % 100 == 0, "one percent")
        .when(id_col % 201 == 1, "under half a percent")
        .otherwise(id_col.cast("string"))
    )
    null_or_empty_df = spark.range(900_000).select(when(id_col % 2 == 0, ""))
    df = spark.range(300_000).select(text_col.alias("text")).union(null_or_empty_df)
    (frequent_item,) = sketches.estimate_frequent_items(df, ["text"]).collect()
    assert frequent_item == ("text", "one percent", approx(3_000, abs=300), 300_000)
    (distinct_estimate,) = sketches.estimate_distinct(df, ["text"]).collect()
    assert distinct_estimate == (
        "text",
        300_000,
        approx(df.distinct().count() - 2, rel=0.03),
    )


def test_approximate_profiles_handle_edge_case_records(spark, odd_dir):
    records = pd.read_parquet(f"{odd_dir}/card_records.parquet")
    for name, n_values, estimate in profiles.approx_distinct_profile(
        spark, odd_dir
    ).collect():
        values = [value for value in records[name] if value]
        assert (n_values, estimate) == (len(values), len(set(values)))
    frequent_df = profiles.approx_frequent_values(spark, odd_dir).where(
        "column_name = 'name'"
    )
    actual = {row.column_value: row.approx_count for row in frequent_df.collect()}
    assert actual == records["name"].value_counts().drop("").to_dict()
    assert (
        collect_by_key(profiles.approx_quartiles(spark, odd_dir))["cmc"].max_value
        == 1e9
    )
