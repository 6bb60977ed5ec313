"""Comparing results, and running the jobs' SQL statements."""

import csv
import math
from pathlib import Path

import duckdb

from cardloom.sql_text import load_sql


def run_sql(statement, data_dir):
    """Column names and rows of a statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        cursor = connection.execute(statement)
        return [field[0] for field in cursor.description], cursor.fetchall()


def read_csv_rows(folder):
    """The rows of a CSV folder as another CSV reader sees them."""
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_by_key(df):
    """The rows by the value of their first column."""
    rows = df.collect()
    keyed = {row[0]: row for row in rows}
    assert len(keyed) == len(rows)
    return keyed


def assert_rows_equal(df, expected):
    """The same rows in any order; doubles may differ by 1e-9."""
    found = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, wanted in zip(found, expected):
        assert _values_equal(row, wanted), f"{row} != {wanted}"
    assert len(found) == len(expected)


def assert_matches_statement(df, statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_matches_sql(df, name, data_dir):
    assert_matches_statement(df, load_sql(name), data_dir)


def get_final_plan(df):
    """Run the query and return the plan that adaptive execution ended with."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b


def _sort_key(row):
    exact = [
        repr(v) for v in row if isinstance(v, (str, int)) or hasattr(v, "isoformat")
    ]
    return (
        exact,
        [v is None for v in row],
        [v for v in row if isinstance(v, float) and v == v],
    )
