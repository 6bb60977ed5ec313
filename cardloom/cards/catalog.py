"""Build the card type catalog and parse type lines against it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from cardloom.functions.lists import empty_string_array
from cardloom.functions.text import capitalize
from cardloom.functions.type_line import (
    SUBTYPE,
    SUPERTYPE,
    TYPE,
    label_terms,
    candidate_terms,
    terms_of_kind,
    unknown_terms,
)
from cardloom.functions.values import map_values, default_if_null
from cardloom.operators.joins import join_lookup
from cardloom.sources.web import HTTP_OK
from cardloom.workspace import stage

# The non-subtype endpoints, and the categories that share the spell subtype list.
TOP_LEVEL_TYPE_ENDPOINTS = {"supertypes": SUPERTYPE, "types": TYPE}
SPELL_CATEGORY = "Spell"
SPELL_TYPES = ["Instant", "Sorcery"]

CATALOG_ENDPOINTS = {**TOP_LEVEL_TYPE_ENDPOINTS, "subtypes": SUBTYPE}
MAX_INLINE_ENTRIES = 5_000


def get_failed_endpoints(responses: DataFrame) -> DataFrame:
    """Return the endpoints whose request failed, with their HTTP status."""
    return responses.filter(~col("status").eqNullSafe(HTTP_OK)).select(
        "endpoint", "status"
    )


def parse_catalog_responses(responses: DataFrame) -> DataFrame:
    """Return ``endpoint``, ``kind`` and ``entries`` for each successful response."""
    kind = default_if_null(
        map_values(col("endpoint"), TOP_LEVEL_TYPE_ENDPOINTS), SUBTYPE
    )
    entries = array_compact(coalesce("entries", empty_string_array()))
    successful_df = responses.filter(col("status") == HTTP_OK)
    return successful_df.select(
        "endpoint", kind.alias("kind"), entries.alias("entries")
    )


def to_catalog_document(type_lists: DataFrame) -> DataFrame:
    """Aggregate the lists into one row: ``supertypes``, ``types``, and ``subtypes`` by category."""
    category = capitalize(replace("endpoint", lit("-types")))
    categories = when(category == SPELL_CATEGORY, lit(SPELL_TYPES)).otherwise(
        array(category)
    )

    def collect_by_kind(kind: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("kind") == kind, value)))

    return type_lists.withColumn("category", explode(categories)).agg(
        *(
            flatten(collect_by_kind(k, col("entries"))).alias(n)
            for n, k in TOP_LEVEL_TYPE_ENDPOINTS.items()
        ),
        map_from_entries(collect_by_kind(SUBTYPE, struct("category", "entries"))).alias(
            "subtypes"
        ),
    )


def from_catalog_document(document: DataFrame) -> DataFrame:
    """Return ``kind``, ``category`` and ``entries`` for each list in a saved catalog."""
    lists_by_kind = create_map(
        lit(SUPERTYPE),
        create_map(lit(""), "supertypes"),
        lit(TYPE),
        create_map(lit(""), "types"),
        lit(SUBTYPE),
        col("subtypes"),
    )
    kinds_df = document.select(explode(lists_by_kind).alias("kind", "lists"))
    return kinds_df.select("kind", explode("lists").alias("category", "entries"))


def explode_catalog_entries(type_lists: DataFrame) -> DataFrame:
    """Explode each type list into one row per entry, numbered from 1."""
    entries_df = type_lists.select(
        "kind", "category", posexplode("entries").alias("entry_no", "entry")
    )
    return entries_df.withColumn("entry_no", col("entry_no") + 1)


class TypeCatalog:
    """Parses the ``type_line`` column of card records against the catalog's type lists.

    ``type_lists`` comes from :func:`parse_catalog_responses` or :func:`from_catalog_document`.
    Catalogs with up to ``max_inline`` entries are inlined in the query plan as hash sets; larger
    ones are joined to the terms of the type lines.
    """

    def __init__(self, type_lists: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self._entries = type_lists.select("kind", explode("entries").alias("entry"))
        rows = self._entries.limit(max_inline + 1).collect()
        self._inline = None
        if len(rows) <= max_inline:
            kinds = CATALOG_ENDPOINTS.values()
            self._inline = _InlineLookup(
                {k: [r.entry for r in rows if r.kind == k] for k in kinds}
            )

    def parse(self, records: DataFrame) -> DataFrame:
        """Add the array columns ``supertypes``, ``types`` and ``subtypes``.

        Type lines have low cardinality, so each distinct line is parsed once and broadcast. If
        there are too many to broadcast, parsing every row is cheaper than shuffling the records.
        """
        distinct_lines = stage(records.select("type_line").distinct())
        if self._inline and not distinct_lines.is_small:
            return self._with_lists(records)
        return join_lookup(
            records, self._with_lists(distinct_lines.rows), ["type_line"]
        )

    def unknown_words(self, records: DataFrame) -> DataFrame:
        """Count occurrences and cards for each word not in the catalog, by section (head or tail)."""
        line_counts_df = records.groupBy("type_line").agg(count("*").alias("n_cards"))
        unknown_df = self._labelled(line_counts_df).withColumn(
            "all", unknown_terms(col("_parts"))
        )

        def flag_first_occurrence(term: Column, position: Column) -> Column:
            is_first = array_position("all", term) == position + 1
            return term.withField("is_first", is_first)

        return (
            unknown_df.select(
                "n_cards", inline(transform("all", flag_first_occurrence))
            )
            .groupBy(col("kind").alias("section"), col("term").alias("word"))
            .agg(
                F.sum("n_cards").alias("n_occurrences"),
                F.sum(when(col("is_first"), col("n_cards"))).alias("n_cards"),
            )
        )

    def _with_lists(self, records: DataFrame) -> DataFrame:
        type_columns = {
            name: terms_of_kind(col("_parts"), kind)
            for name, kind in CATALOG_ENDPOINTS.items()
        }
        return self._labelled(records).withColumns(type_columns).drop("_parts")

    def _labelled(self, records: DataFrame) -> DataFrame:
        type_line = col("type_line")
        if self._inline:
            return records.withColumn("_parts", label_terms(type_line, self._inline))
        matches_df = (
            records.select(type_line)
            .distinct()
            .select(type_line, explode(candidate_terms(type_line)).alias("entry"))
            .join(self._entries, "entry")
            .groupBy(type_line)
            .agg(collect_set(struct("kind", "entry")).alias("_listed"))
        )
        parts = label_terms(type_line, _JoinLookup(col("_listed")))
        return (
            join_lookup(records, matches_df, ["type_line"])
            .withColumn("_parts", parts)
            .drop("_listed")
        )


@dataclass(frozen=True)
class _InlineLookup:
    entries: Mapping[str, Sequence[str]]

    def has_word(self, kind: str, word: Column) -> Column:
        return word.isin(
            sorted({entry for entry in self.entries[kind] if " " not in entry})
        )

    def has_phrase(self, phrase: Column) -> Column:
        return phrase.isin(
            sorted({entry for entry in self.entries[SUBTYPE] if " " in entry})
        )


@dataclass(frozen=True)
class _JoinLookup:
    entries_in_line: Column

    def has_word(self, kind: str, word: Column) -> Column:
        lookup_key = struct(lit(kind).alias("kind"), word.alias("entry"))
        return array_contains(self.entries_in_line, lookup_key)

    def has_phrase(self, phrase: Column) -> Column:
        return self.has_word(SUBTYPE, phrase)
