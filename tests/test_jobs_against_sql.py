"""Compare job results with their reference SQL queries, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from cardloom.cli import get_all_jobs
from cardloom.errors import EmptyDatasetError
from cardloom.sql_text import SQL_FILES
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & SQL_FILES.keys())

# Jobs that switch to a different code path when an intermediate table is large.
SIZE_DEPENDENT_JOBS = [
    "boxplot_outliers_by_rarity",
    "boxplot_stats",
    "card_metadata_build",
    "image_download_run",
    "metadata_describe",
    "pending_image_downloads",
    "rank_correlation_matrix",
    "record_rejections",
    "sheet_clean_scale",
    "sheet_header_promotion",
    "subtype_sparse_encoding",
]

# Expected (row count, column values) on empty input. These are listed explicitly because
# some reports still emit rows for an empty table, which their reference SQL does not cover.
EXPECTED_ROWS_ON_EMPTY_INPUT = {
    "boxplot_stats": (3, {"n_values": 0, "median": None, "n_low_outliers": 0}),
    "correlated_feature_groups": (40, {"group_size": 1, "n_links": 0}),
    "correlation_matrix": (1681, {"n_pairs": 0, "correlation": None}),
    "feature_profile_report": (
        44,
        {"n_rows": 0, "n_distinct": 0, "top_count": 0, "mean": None},
    ),
    "rank_correlation_matrix": (49, {"n_rows": 0, "correlation": None}),
    "rarity_association": (34, {"n_rows": 0, "chi_square": 0, "cramers_v": None}),
    "approx_quartiles": (5, {"n_values": 0, "median": None}),
    "approx_distinct_profile": (9, {"n_values": 0, "approx_distinct": 0}),
    "forest_feature_importance": (40, {"importance": 0, "is_constant": True}),
    "approx_frequent_values": (0, {}),
    "feature_table_build": (0, {}),
    "image_download_live": (0, {}),
    "image_thumbnail_resize": (0, {}),
    "processed_csv_export": (10, {"n_rows": 0, "total": 0, "n_test": 0}),
    "metadata_sample": (0, {}),
    "raw_split_publish": (0, {}),
    "stratified_folds": (0, {}),
    "stratified_split": (0, {}),
}
JOBS_FAILING_ON_EMPTY_INPUT = [
    "cross_validated_model_ranking",
    "evolutionary_model_search",
    "forest_train_evaluate",
    "model_monitoring_run",
    "records_to_model_run",
    "saved_model_scoring",
    "scaled_forest_predict",
    "stream_model_scoring",
]


@pytest.fixture(scope="module")
def compared(spark, request):
    """Run a test's selected SQL comparisons concurrently, since a single job leaves cores idle."""
    futures = {}

    def compare_with_sql(name, data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)

    def submit_and_wait(test_func, name, data_dir):
        for item in request.session.items:
            if (
                item.function is test_func
                and (test_func, item.callspec.params["name"]) not in futures
            ):
                job_name = item.callspec.params["name"]
                futures[test_func, job_name] = executor.submit(
                    with_session(compare_with_sql), job_name, data_dir
                )
        return futures[test_func, name].result()

    with_session = inheritable_thread_target(spark)
    executor = ThreadPoolExecutor(4)
    yield submit_and_wait
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(compared, small_dir, name):
    compared(test_sample_tables, name, small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_awkward_rows(compared, odd_dir, name):
    compared(test_awkward_rows, name, odd_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_code_path(spark, odd_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name",
    sorted(
        {*JOBS_WITH_SQL} - {*EXPECTED_ROWS_ON_EMPTY_INPUT, *JOBS_FAILING_ON_EMPTY_INPUT}
    ),
)
def test_empty_tables(compared, empty_dir, name):
    compared(test_empty_tables, name, empty_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS_ON_EMPTY_INPUT)
def test_returns_expected_rows_on_empty_input(spark, empty_dir, name):
    expected_count, expected_values = EXPECTED_ROWS_ON_EMPTY_INPUT[name]
    rows = JOBS[name](spark, empty_dir).collect()
    assert [{column: row[column] for column in expected_values} for row in rows] == [
        expected_values
    ] * expected_count


@pytest.mark.parametrize("name", JOBS_FAILING_ON_EMPTY_INPUT)
def test_raises_on_empty_input(spark, empty_dir, name):
    with pytest.raises(EmptyDatasetError, match="is empty"):
        JOBS[name](spark, empty_dir)
