from collections import defaultdict

import pytest

from cardloom.llm import jobs, row_notes
from cardloom.llm.repeated_lines import (
    LINES_PER_WORD,
    drop_repeated_lines,
    build_duplicate_bloom_filter,
)
from cardloom.sources.tables import write_table
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan

ROWS = [
    (5, "Menu\nown five\n\n menu\t"),
    (2, "own two\nMENU\r\nmenu\n"),
    (9, "menu"),
    (3, "twice\ntwice\ntwice\nÉté"),
    (4, "twice\n \nété"),
    (4, "twice\n \nété"),
    (6, "été\n\nmenu\xa0"),
    (None, "menu\nnameless"),
    (7, None),
    (8, ""),
]


def reference_line_dedup(rows, min_docs, keep_first):
    def get_line_keys(text):
        return [line.strip().lower() for line in (text or "").encode().split(b"\n")]

    docs_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in filter(None, get_line_keys(text)):
            docs_by_key[key].add((doc_id is None, doc_id))
    for doc_id, text in rows:
        kept_lines, seen_keys = [], set()
        for line, key in zip((text or "").split("\n"), get_line_keys(text)):
            is_first = (
                key not in seen_keys and key and min(docs_by_key[key])[1] == doc_id
            )
            if len(docs_by_key[key]) < min_docs or (keep_first and is_first):
                kept_lines.append(line)
            seen_keys.add(key)
        yield doc_id, text and "\n".join(kept_lines), len(get_line_keys(text)), len(
            get_line_keys(text)
        ) - len(kept_lines)


def test_keeps_first_occurrence(spark):
    assert_rows_equal(
        drop_repeated_lines(documents(spark, ROWS), min_docs=3),
        [
            (5, "own five\n", 4, 2),
            (2, "own two\nMENU\r\n", 4, 1),
            (9, "", 1, 1),
            (3, ROWS[3][1], 4, 0),
            *[(4, ROWS[4][1], 3, 0)] * 2,
            (6, ROWS[6][1], 3, 0),
            (None, "nameless", 2, 1),
            (7, None, 1, 0),
            (8, "", 1, 0),
        ],
    )


@pytest.mark.parametrize(
    "min_docs, keep_first", [(1, True), (2, False), (10, True), (10, False)]
)
def test_handles_many_partitions_and_long_document(
    spark, as_if_large, min_docs, keep_first
):
    rows = ROWS + [
        (100 + n, f"hot\nline {n % 40}\nown {n}\npair {n // 2}") for n in range(390)
    ]
    rows.append((1000, "\n".join(f"line {n}" for n in range(120_000))))
    cleaned_df = drop_repeated_lines(
        documents(spark, rows).repartition(7), min_docs, keep_first
    )
    assert_rows_equal(cleaned_df, reference_line_dedup(rows, min_docs, keep_first))


def test_duplicate_bloom_filter_has_few_false_positives(spark):
    hashes_df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        "array(xxhash64(id)) AS hashes"
    )
    assert (
        build_duplicate_bloom_filter(hashes_df, 200_000 // LINES_PER_WORD).count()
        < 2_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_file_backed_documents_are_not_shuffled(spark, out_dir, monkeypatch):
    monkeypatch.setattr(row_notes, "ROWS_PER_STRETCH", 16)
    rows = ROWS + [(100 + n, f"own {n}" + "\nmenu" * (n < 30)) for n in range(200)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "address", "places", "_metadata"
    )
    stored_df = write_table(docs_df.coalesce(3), f"{out_dir}/a b", "docs")
    cleaned_df = drop_repeated_lines(
        stored_df.filter("doc_id IS DISTINCT FROM 299"), min_docs=3
    )
    assert (
        "Exchange" not in get_final_plan(cleaned_df)
        and cleaned_df.columns[:-2] == docs_df.columns
    )
    actual_df = cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert_rows_equal(
        actual_df.union(actual_df).coalesce(1),
        [*reference_line_dedup(rows[:-1], 3, True)] * 2,
    )
    assert drop_repeated_lines(stored_df.filter("false")).collect() == []


def test_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ROWS[:3]), "doc", "row", "a.b", "n_lines"
    )
    cleaned_df = drop_repeated_lines(docs_df, min_docs=3, keep_first=False)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "doc",
        "row",
        "a.b",
        "n_lines",
        "n_dropped",
    ]
    assert tuple(cleaned_df.filter("doc_id = 9").first()) == (
        9,
        "",
        "extra",
        "extra",
        "extra",
        1,
        1,
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, medium_dir):
    cleaned_df = jobs.boilerplate_line_removal(spark, medium_dir)
    assert_matches_sql(cleaned_df, "boilerplate_line_removal", medium_dir)
