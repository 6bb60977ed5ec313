import random
from datetime import date, datetime, timedelta, timezone

from cardloom.llm.url_lists import (
    ACTIONS,
    ENTRY_SCHEMA,
    flag_blocked_captures,
    build_validity_intervals,
)
from cardloom.sources.tables import create_literal_df
from tests.llm.support import uses_python_worker, with_conflicting_columns
from tests.support import assert_rows_equal

CAPTURE_SCHEMA = "capture_id BIGINT, url STRING, fetched_at TIMESTAMP"


def day(day_of_month):
    return date(2024, 1, day_of_month)


def at(day_of_month, seconds=0):
    return datetime(2024, 1, day_of_month, tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


# Synthetic blocklist and allowlist entries.
URL_LIST_ENTRIES = [
    ("spam", "bad.example", "block", day(5)),
    ("spam", "HTTP://Bad.Example./", "block", day(7)),
    ("spam", "bad.example", "remove", day(10)),
    ("spam", "bad.example", "remove", day(20)),
    ("spam", "bad.example", "block", day(20)),
    ("spam", "bad.example", "block", day(20)),
    ("fine", "bad.example/docs", "allow", day(8)),
    (None, "old.example", "block", None),
    ("fine", "old.example", "allow", day(1)),
    ("spam", "never.example", "remove", day(1)),
    ("spam", None, "block", day(1)),
    ("spam", "", "block", day(1)),
    ("spam", "odd.example", None, day(1)),
]


def classify_test_captures(spark, captures, entries):
    captures_df = create_literal_df(spark, captures, CAPTURE_SCHEMA)
    return flag_blocked_captures(
        captures_df, create_literal_df(spark, entries, ENTRY_SCHEMA)
    )


def test_builds_validity_intervals_from_entries(spark):
    assert_rows_equal(
        build_validity_intervals(
            create_literal_df(spark, URL_LIST_ENTRIES, ENTRY_SCHEMA)
        ),
        [
            ("spam", "bad.example", "block", day(5), day(10)),
            ("spam", "bad.example", "block", day(20), None),
            ("fine", "bad.example/docs", "allow", day(8), None),
            (None, "old.example", "block", date(1970, 1, 1), None),
            ("fine", "old.example", "allow", day(1), None),
        ],
    )


def test_matches_captures_against_lists_as_of_fetch_date(spark):
    cases = [
        ("http://bad.example/", at(5, -1), False, None),
        ("http://bad.example/", at(5), True, "bad.example"),
        ("http://bad.example/", at(10, -1), True, "bad.example"),
        ("http://bad.example/", at(10), False, None),
        ("https://me@WWW.Bad.example.:8080?x", at(21), True, "bad.example"),
        ("http://bad.example@good.example/bad.example", at(21), False, None),
        ("http://notbad.example/", at(21), False, None),
        ("http://bad.example/docs/a", at(7), True, "bad.example"),
        ("http://a.bad.example//docs#a", at(8), False, "bad.example/docs"),
        ("http://bad.example/docs2", at(8), True, "bad.example"),
        ("old.example", at(2), True, "old.example"),
        (
            "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000,
            at(6),
            True,
            "bad.example",
        ),
        ("http://bad.example/", None, True, "bad.example"),
        ("", at(6), False, None),
        (None, None, False, None),
    ]
    rows = [(None, *case) for case in cases * 2]
    flagged_df = classify_test_captures(
        spark, [row[:3] for row in rows], URL_LIST_ENTRIES
    )
    assert not uses_python_worker(flagged_df)
    expected = [
        (url, fetched_at and int(fetched_at.timestamp()), *result)
        for _, url, fetched_at, *result in rows
    ]
    actual_df = flagged_df.selectExpr(
        "url", "unix_seconds(fetched_at)", "blocked", "list_pattern"
    )
    assert_rows_equal(actual_df, expected)


def test_random_changelog_matches_sequential_replay(spark, as_if_large):
    rng = random.Random(0)
    hosts = ["x.org", "a.x.org", "b.a.x.org", "y.org"]
    paths = ["", "/p", "/p/q"]
    choices = ("AB", hosts, paths, ACTIONS, range(1, 29))
    changelog = [tuple(map(rng.choice, choices)) for _ in range(120)]
    captures = [
        tuple(map(rng.choice, (hosts, paths, range(1, 29)))) for _ in range(400)
    ]
    changelog.sort(key=lambda entry: (entry[4], ACTIONS.index(entry[3])))
    expected = []
    for capture_id, (host, path, fetch_day) in enumerate(captures):
        state = {}
        for name, domain, prefix, action, entry_day in changelog:
            if (
                entry_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                state[len(domain), len(prefix), name] = action
        active_rules = [
            (*key[:2], action) for key, action in state.items() if action != "remove"
        ]
        expected.append(
            (
                capture_id,
                bool(active_rules) and max(active_rules)[2] == "block",
                len(active_rules),
            )
        )
    flagged_df = classify_test_captures(
        spark,
        [
            (n, f"http://{host}{path}", at(fetch_day, 7))
            for n, (host, path, fetch_day) in enumerate(captures)
        ],
        [
            (name, domain + prefix, action, day(entry_day))
            for name, domain, prefix, action, entry_day in changelog
        ],
    )
    assert_rows_equal(flagged_df.select("capture_id", "blocked", "n_matches"), expected)


def test_preserves_extra_columns(spark):
    captures_df = create_literal_df(spark, [(1, "bad.example", at(6))], CAPTURE_SCHEMA)
    captures_df = with_conflicting_columns(
        captures_df, "day", "row", "pattern", "blocked"
    )
    entries_df = with_conflicting_columns(
        create_literal_df(spark, URL_LIST_ENTRIES, ENTRY_SCHEMA),
        "valid_from",
        "is_news",
    )
    row = flag_blocked_captures(captures_df, entries_df).first()
    assert (row.day, row.row, row.pattern, row.blocked) == (
        "extra",
        "extra",
        "extra",
        True,
    )


def test_handles_empty_entries_or_captures(spark):
    assert (
        not classify_test_captures(spark, [(1, "http://bad.example", at(6))], [])
        .first()
        .blocked
    )
    assert classify_test_captures(spark, [], URL_LIST_ENTRIES).count() == 0


def test_handles_deeply_nested_hosts_and_paths_in_lists_and_captures(spark):
    deep_pattern = "a." * 50_000 + "bad.example" + "/b" * 50_000
    captures = [
        (1, f"http://x.{deep_pattern}/c", at(6)),
        (2, f"http://{deep_pattern[2:]}", at(6)),
    ]
    flagged_df = classify_test_captures(
        spark, captures, [*URL_LIST_ENTRIES, ("fine", deep_pattern, "allow", day(1))]
    )
    assert_rows_equal(
        flagged_df.select("capture_id", "blocked", "n_matches"),
        [(1, False, 2), (2, True, 1)],
    )
