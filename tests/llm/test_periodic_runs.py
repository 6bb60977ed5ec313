import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardloom.llm import jobs, periodic_runs
from cardloom.llm.periodic_runs import collapse_runs
from cardloom.llm.run_tiles import RepetitionRule, z_function
from cardloom.sources.tables import read_table
from tests.llm.support import (
    documents,
    generate_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, rule=RepetitionRule()):
    """Find periodic runs by brute force, reporting each span with its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.pad(word_ids[:-period] == word_ids[period:], 1))
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )


def reference_collapsed_text(words, runs):
    dropped_indices = {
        i
        for start, period, length in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_report(doc_id, words):
    runs = reference_runs(words)
    most_repeated_run = [None] * 4
    if runs:
        start, period, length = max(runs, key=lambda run: run[2] / run[1])
        most_repeated_run = start, length, period, 1000 * length // period
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, period, length in runs
    )
    texts = serialized_runs, reference_collapsed_text(words, runs)
    return (
        doc_id,
        len(runs),
        *most_repeated_run,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def nested_repeats(rng, depth):
    """Generate nested repetitions over a three-word vocabulary, each truncated at a random length."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    block = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, depth - 1)
    ]
    return (block * 6)[: rng.randint(len(block), 6 * len(block))]


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_z_function_matches_common_prefix_lengths(items):
    expected = [
        len(commonprefix([items, items[shift:]])) for shift in range(1, len(items) + 1)
    ]
    assert z_function(items, len(items))[1:] == expected


@pytest.mark.parametrize(
    "rule", [RepetitionRule(), RepetitionRule(2, 2), RepetitionRule(25, 3)]
)
def test_nested_and_overlapping_runs_match_brute_force(spark, rule):
    rng = random.Random(0)
    word_lists = [
        nested_repeats(rng, n % 4) + nested_repeats(rng, n % 3) for n in range(500)
    ]
    word_lists += [rng.choices("ab", k=n) for n in range(200)]
    expected = [
        (n, reference_runs(words, rule), words) for n, words in enumerate(word_lists)
    ]
    assert_rows_equal(
        collapse_runs(documents(spark, enumerate(map(" ".join, word_lists))), rule),
        [
            (n, runs, reference_collapsed_text(words, runs))
            for n, runs, words in expected
        ],
    )


def test_detects_minimum_length_runs_at_every_offset_and_ignores_shorter_runs(spark):
    rows, expected = [], []
    for period in (1, 2, 3, 4, 7, 8, 15, 16, 33):
        min_length = max(6, 4 * period)
        for start, length in (
            (s, n) for s in range(3 * period + 3) for n in (min_length - 1, min_length)
        ):
            words = [f"x{n}" for n in range(start)] + [
                str(n % period) for n in range(length)
            ]
            expected.append(
                (len(rows), [(start, period, length)] * (length == min_length))
            )
            rows.append((len(rows), " ".join(words + ["end"] * (start % 2))))
    assert_rows_equal(collapse_runs(documents(spark, rows)).drop("text"), expected)


def test_report_on_sample_documents_matches_brute_force(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    expected = [
        reference_report(row.doc_id, split_words(row.text)) for row in docs_df.collect()
    ]
    assert any(row[1] for row in expected)
    assert_rows_equal(jobs.run_report(docs_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_documents(spark):
    tied_runs_text = "a b a b a b a b a b a b . c c c c c c"
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "x " * 6), (None, "y " * 7)]
    rows += [(4, tied_runs_text), (4, tied_runs_text), (4, "z\x0bz\x0cz\rz\n\nz  z")]
    rows += [(5, "a A a a a a"), (6, "é\xa0é \x1c \0 " * 4)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc_no", "words", "runs", "start"
    )
    report_df = jobs.run_report(docs_df)
    assert_rows_equal(
        report_df,
        [reference_report(doc_id, split_words(text)) for doc_id, text in rows],
    )
    assert report_df.filter("n_runs = 2").first()[2:6] == (0, 12, 2, 6000)
    assert jobs.run_report(docs_df.limit(0)).collect() == []


def test_splits_long_repetitive_text_into_tiles_and_skips_non_repetitive_text(
    spark, monkeypatch
):
    checkpointed_dfs = []
    original_checkpoint = periodic_runs.checkpoint
    monkeypatch.setattr(
        periodic_runs,
        "checkpoint",
        lambda df: checkpointed_dfs.append(original_checkpoint(df))
        or checkpointed_dfs[0],
    )
    block = generate_words(1, 40_000)
    rows = [
        (1, " ".join(["start", *block * 4, *["o"] * 30_000])),
        (2, generate_text(2, 50_000)),
    ]
    assert_rows_equal(
        collapse_runs(documents(spark, rows)),
        [
            (
                1,
                [(1, 40_000, 160_000), (160_001, 1, 30_000)],
                " ".join(["start", *block, "o"]),
            ),
            (2, [], rows[1][1]),
        ],
    )
    assert (
        checkpointed_dfs[0].count() > 10_000
        and checkpointed_dfs[0].select("doc_no").distinct().count() == 1
    )
