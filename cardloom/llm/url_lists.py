"""Point-in-time matching of URLs against blocklists and allowlists, as of each fetch date.

A list is a change log of dated ``ENTRY_SCHEMA`` rows. A pattern is a domain with an optional path
prefix, such as ``example.org`` or ``example.org/forum``, and also matches subdomains and subpaths.
This module uses only built-in Spark functions.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    from_json,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    transform,
    zeroifnull,
)

from cardloom.functions.times import utc_date
from cardloom.llm.columns import unpack_row, pack_row
from cardloom.operators.joins import join_lookup
from cardloom.workspace import stage

ENTRY_SCHEMA = "category STRING, pattern STRING, action STRING, effective_on DATE"
# Actions in ascending precedence, used to resolve conflicting entries on the same day.
ACTIONS = ("remove", "allow", "block")
# Skips the scheme and user info. Group 1 is the host without its port; group 2 is the path.
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\\\s]*+)[^/?#\\]*+([^?#\s]*+)"
)
MATCH_FIELDS = ("category", "pattern", "valid_from", "valid_to")
FIRST_DAY, LAST_DAY = "1970-01-01", "9999-12-31"


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals for each ``category``, ``pattern`` and ``action``.

    'block' and 'allow' are valid from their effective date until the action changes for the same
    category and pattern; 'remove' only closes an interval. ``valid_to`` is null for open intervals.
    Entries are first deduplicated to one per day, which bounds the window size for skewed patterns.

    A null date defaults to 1970-01-01. Entries with no host or an unknown action are ignored, and
    a null category is treated as a regular category.
    """
    action_rank = array_position(lit(list(ACTIONS)), col("action"))
    effective_date = coalesce(
        col("effective_on").cast("date"), lit(FIRST_DAY).cast("date")
    )
    pattern = _format_pattern(_host_labels("pattern"), _path_segments("pattern"))
    daily_df = (
        entries_df.filter((action_rank > 0) & (size(_host_labels("pattern")) > 0))
        .select(
            "category",
            pattern.alias("pattern"),
            effective_date.alias("valid_from"),
            "action",
        )
        .groupBy("category", "pattern", "valid_from")
        .agg(max_by("action", action_rank).alias("action"))
    )
    history_window = Window.partitionBy("category", "pattern").orderBy("valid_from")
    return (
        daily_df.withColumn(
            "is_news", ~lag("action").over(history_window).eqNullSafe(col("action"))
        )
        .filter("is_news")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .filter("action != 'remove'")
        .select("category", "pattern", "action", "valid_from", "valid_to")
    )


def flag_blocked_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Flag each ``url`` that was blocked as of the UTC date of its ``fetched_at``.

    Adds ``blocked``, ``n_matches`` and the winning entry's ``list_category``, ``list_pattern``,
    ``list_valid_from`` and ``list_valid_to``, overwriting existing columns with those names. Active
    entries are ranked by longest domain, then longest path, then 'block' before 'allow', then
    category in ascending order. Host matching is case-insensitive; path matching is case-sensitive.

    All rows are returned, including duplicates. A null, empty or hostless URL matches nothing. URLs
    can be any length and are looked up only at depths that occur in some pattern. Captures with a
    null timestamp use the latest state of the lists. Empty input gives empty output.
    """
    intervals = stage(build_validity_intervals(entries_df))
    depth_cols = (
        size(split_fn("pattern")) for split_fn in (_host_labels, _path_segments)
    )
    depths = sorted(intervals.rows.select(*depth_cols).distinct().collect())
    max_labels, max_segments = map(max, zip((0, 0), *depths))

    # Truncate URLs to the maximum pattern depth, so a hot site reduces to a few join keys per day.
    keyed_df = captures_df.select(
        F.slice(reverse(_host_labels("url")), 1, max_labels).alias("labels"),
        F.slice(_path_segments("url"), 1, max_segments).alias("segments"),
        coalesce(utc_date(col("fetched_at")), lit(LAST_DAY).cast("date")).alias("day"),
        pack_row(),
    )
    join_keys = ["labels", "segments", "day"]
    candidates_df = (
        keyed_df.select(join_keys)
        .distinct()
        .select("*", inline(_candidate_patterns(depths)))
    )
    active_matches_df = candidates_df.join(intervals.for_join(), "pattern").filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    precedence = struct(
        -col("n_labels"),
        -col("n_segments"),
        expr("action = 'allow' AS allowed"),
        *MATCH_FIELDS,
    )
    best_match_df = active_matches_df.groupBy(join_keys).agg(
        F.min(precedence).alias("entry"), count("*").alias("n")
    )
    return unpack_row(
        join_lookup(keyed_df, best_match_df, join_keys),
        {
            "blocked": col("entry.allowed").eqNullSafe(False),
            "n_matches": zeroifnull("n"),
            **{f"list_{name}": col(f"entry.{name}") for name in MATCH_FIELDS},
        },
    )


def _host_labels(name: str) -> Column:
    return array_remove(split(lower(regexp_extract(name, URL_PATTERN, 1)), r"\."), "")


def _path_segments(name: str) -> Column:
    return array_remove(split(regexp_extract(name, URL_PATTERN, 2), r"[/\\]"), "")


def _format_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_patterns(depths: list[tuple[int, int]]) -> Column:
    """Build a candidate ``pattern`` for each (``n_labels``, ``n_segments``) depth within a URL."""

    def is_within_url(depth: Column) -> Column:
        return (depth[0] <= size("labels")) & (depth[1] <= size("segments"))

    def build_candidate(depth: Column) -> Column:
        domain = reverse(F.slice("labels", 1, depth[0]))
        path = F.slice("segments", 1, depth[1])
        depth_cols = depth[0].alias("n_labels"), depth[1].alias("n_segments")
        return struct(_format_pattern(domain, path).alias("pattern"), *depth_cols)

    depths_array = from_json(lit(json.dumps(depths)), "ARRAY<ARRAY<INT>>")
    return transform(F.filter(depths_array, is_within_url), build_candidate)
