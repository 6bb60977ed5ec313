from datetime import date, datetime, timezone
from math import inf, nan

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from cardloom.functions import lists, paths, text, times, values
from cardloom.functions.type_line import head_word_count
from cardloom.sources.tables import create_literal_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def assert_cases(column_fn, cases, input_type="STRING"):
        input_df = create_literal_df(
            spark, [(value,) for value, _ in cases], f"x {input_type}"
        )
        actual = [row[0] for row in input_df.select(column_fn(col("x"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_word_count_splits_on_unicode_whitespace(check):
    check(
        text.word_count, [(None, 0), ("", 0), (" \t", 0), (" a\xa0b\u3000c\r\nd-e ", 4)]
    )


def test_long_strings_are_not_truncated(check):
    check(text.word_count, [("word " * 200_000, 200_000)])
    check(text.strip, [(" " * 50_000 + "a b" + " " * 50_000, "a b")])


def test_extract_year_requires_four_ascii_digits(check):
    cases = [
        ("2019-05-03", 2019),
        (None, 2000),
        ("", None),
        ("+201", None),
        ("٢٠١٩", None),
    ]
    check(lambda x: text.extract_year(x, 2000), cases)


def test_numeric_parsing_returns_null_for_invalid_strings(check):
    check(text.as_integer, [("+4", 4), ("007", 7), ("4\n", None), (str(2**63), None)])
    invalid_cases = [
        (value, None) for value in ("12d", " 1", "NaN", "1e999", ".", "1e", "0x10")
    ]
    check(text.as_decimal, [(".5", 0.5), ("3.", 3.0), ("2.5E1", 25.0), *invalid_cases])


def test_head_word_count_uses_raw_type_line(check):
    check(
        head_word_count,
        [(None, 1), ("", 1), ("A  B — C", 3), ("A - B", 3), ("\xa0 A\tB —", 1)],
    )


def test_list_parsing_treats_null_and_empty_strings_as_empty(check):
    check(
        lists.split_list, [(None, []), ("", []), (",", ["", ""]), ("a, b", ["a", " b"])]
    )
    check(lambda x: lists.split_list(x, "|"), [("a|b", ["a", "b"])])
    check(
        lambda x: lists.substring_before(x, ";"), [(None, ""), (";a", ""), ("a;b", "a")]
    )


def test_merge_in_order_keeps_duplicates_within_a_list(check):
    cases = [([["A", "A"], ["A", "B", "B"]], ["A", "A", "B", "B"]), ([], [])]
    check(lists.merge_in_order, cases, "ARRAY<ARRAY<STRING>>")


def test_safe_name_removes_disallowed_characters(check):
    check(
        paths.safe_name,
        [(" O'x_é-½ ★ ", " Ox_é-½"), ("e\u0301🃏/.", "e"), (None, None)],
    )
    check(lambda x: paths.safe_name(x, also_keep="★]"), [("a★]^ ", "a★]")])


def test_url_extensions(check):
    cases = [
        ("h://a.b/c.tar.gz?1", ".gz"),
        ("h://a.b/c", ""),
        ("c.jpg?a/b", ""),
        (None, None),
    ]
    check(paths.url_extension, cases)


def test_to_cell_text_maps_null_and_non_finite_values_to_empty_string(check):
    cases = [(0.1, "0.1"), (inf, ""), (-inf, ""), (nan, ""), (None, "")]
    check(lambda x: values.to_cell_text(x, DoubleType()), cases, "DOUBLE")


def test_unmapped_values_return_null(check):
    check(
        lambda x: values.map_values(x, {"rare": 2}),
        [("rare", 2), ("Rare", None), (None, None)],
    )


def test_date_and_hour_are_extracted_in_utc(check):
    end_of_day = datetime(2024, 2, 29, 23, 59, 59, 999_999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    date_cases = [(end_of_day, date(2024, 2, 29)), (before_epoch, date(1969, 12, 31))]
    check(times.utc_date, date_cases, "TIMESTAMP")
    check(
        times.utc_hour,
        [(end_of_day, 23), (before_epoch, 23), (None, None)],
        "TIMESTAMP",
    )
