"""Parse type lines such as ``Fabled Unit — Elder Scout // Charm``.

A line has one part per card face. A part's head contains supertypes and types; its tail, after the
first dash, contains one- or two-word subtypes. :func:`label_terms` labels every term in a line
once, and :func:`terms_of_kind` and :func:`unknown_terms` filter that result.
"""

from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from cardloom.functions.lists import merge_in_order, empty_string_array
from cardloom.functions.text import strip, words
from cardloom.functions.values import default_if_null

# Hyphens and en dashes are normalized to em dashes; a double slash separates the parts.
DASH = "—"
DASH_PATTERN = "[-–—]"
PART_SEPARATOR = "//"

SUPERTYPE = "supertype"
TYPE = "type"
SUBTYPE = "subtype"
# Words missing from the catalogue are labelled with the section they appear in.
HEAD, TAIL = "head", "tail"


class TypeLookup(Protocol):
    """Membership tests against the catalogue of type words."""

    def has_word(self, kind: str, word: Column) -> Column:
        """Check whether a word is listed under ``kind`` (supertype, type or subtype)."""

    def has_phrase(self, phrase: Column) -> Column:
        """Check whether a space-separated two-word phrase is listed as a subtype."""


def label_terms(line: Column, lookup: TypeLookup) -> Column:
    """Return an ordered array of ``struct<kind, term>`` for each part of the line."""

    def label_head(word: Column) -> Column:
        kind = when(lookup.has_word(SUPERTYPE, word), SUPERTYPE)
        return _term_struct(
            kind.when(lookup.has_word(TYPE, word), TYPE).otherwise(HEAD), word
        )

    def label_tail(term: Column) -> Column:
        is_subtype = term.contains(" ") | lookup.has_word(SUBTYPE, term)
        return _term_struct(when(is_subtype, SUBTYPE).otherwise(TAIL), term)

    def label_part(sections: Column) -> Column:
        head = words(get(sections, 0))
        tail = words(get(sections, 1))
        return concat(
            transform(head, label_head),
            transform(_merge_subtype_phrases(tail, lookup), label_tail),
        )

    parts = split(_normalize_dashes(line), PART_SEPARATOR)
    return transform(transform(parts, lambda part: split(part, DASH, 2)), label_part)


def terms_of_kind(parts: Column, kind: str) -> Column:
    """Return the terms of the given kind, dropping those already seen in an earlier part."""
    matches = transform(
        parts, lambda terms: F.filter(terms, lambda t: t["kind"] == kind)["term"]
    )
    return merge_in_order(matches)


def unknown_terms(parts: Column) -> Column:
    """Return every occurrence of a word that is not in the catalogue."""
    return F.filter(flatten(parts), lambda term: term["kind"].isin(HEAD, TAIL))


def candidate_terms(line: Column) -> Column:
    """Return the distinct words and bigrams that labelling may look up for this line."""

    def add_bigrams(part_words: Column) -> Column:
        bigrams = transform(
            part_words, lambda w, i: concat_ws(" ", w, get(part_words, i + 1))
        )
        return concat(part_words, bigrams)

    parts = transform(split(_normalize_dashes(line), PART_SEPARATOR), words)
    return array_distinct(flatten(transform(parts, add_bigrams)))


def head_word_count(line: Column) -> Column:
    """Count the words before the raw line's first em dash, as ASCII spaces + 1 after trimming."""
    head = strip(substring_index(default_if_null(line, ""), DASH, 1))
    return size(split(head, " "))


def _normalize_dashes(line: Column) -> Column:
    return regexp_replace(default_if_null(line, ""), DASH_PATTERN, f" {DASH} ")


def _term_struct(kind: Column, term: Column) -> Column:
    return struct(kind.alias("kind"), term.alias("term"))


def _merge_subtype_phrases(tail: Column, lookup: TypeLookup) -> Column:
    """Greedily merge adjacent words, left to right, when they form a known two-word subtype."""

    def add_word(terms: Column, word: Column) -> Column:
        previous = try_element_at(terms, lit(-1))
        phrase = concat(previous, lit(" "), word)
        merged_terms = concat(F.slice(terms, 1, size(terms) - 1), array(phrase))
        completes_phrase = ~previous.contains(" ") & lookup.has_phrase(phrase)
        return when(completes_phrase, merged_terms).otherwise(
            concat(terms, array(word))
        )

    return aggregate(tail, empty_string_array(), add_word)
