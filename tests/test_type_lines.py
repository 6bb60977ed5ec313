from random import Random

import pytest

from cardloom.cards.catalog import (
    CATALOG_ENDPOINTS,
    TypeCatalog,
    parse_catalog_responses,
)
from cardloom.sources.tables import create_literal_df, read_table
from tests.odd_tables import write_rows
from tests.support import assert_matches_sql, assert_rows_equal, get_final_plan

TYPE_LINE_CASES = [
    ("Fabled Unit — Elf", ["Fabled"], ["Unit"], ["Elf"]),
    ("Unit - Elf", [], ["Unit"], ["Elf"]),
    ("Relic", [], ["Relic"], []),
    ("Proxy", ["Proxy"], [], []),
    ("", [], [], []),
    (None, [], [], []),
    ("Unit — Sea King Foo Crab King", [], ["Unit"], ["Sea King", "Crab", "King"]),
    ("Unit — Sea King Crab", [], ["Unit"], ["Sea King", "Crab"]),
    ("Unit — Elf Elf", [], ["Unit"], ["Elf", "Elf"]),
    ("Unit — Elf // Terrain — Elf Marsh", [], ["Unit", "Terrain"], ["Elf", "Marsh"]),
    ("Terrain — Salt-Marsh", [], ["Terrain"], ["Marsh"]),
]


@pytest.fixture
def lists(spark, odd_dir):
    return parse_catalog_responses(read_table(spark, odd_dir, "catalog_responses"))


@pytest.mark.parametrize("max_inline", [0, 1000])
def test_parses_known_type_lines(spark, lists, max_inline):
    lines_df = create_literal_df(
        spark, [case[:1] for case in TYPE_LINE_CASES], "type_line STRING"
    )
    assert_rows_equal(TypeCatalog(lists, max_inline).parse(lines_df), TYPE_LINE_CASES)


def test_catalog_too_large_to_inline_matches_sql(spark, lists, odd_dir):
    catalog = TypeCatalog(lists, max_inline=3)
    records_df = read_table(spark, odd_dir, "card_records")
    parsed_df = catalog.parse(records_df).select("card_id", *CATALOG_ENDPOINTS)
    assert_matches_sql(parsed_df, "type_line_parse", odd_dir)
    assert_matches_sql(catalog.unknown_words(records_df), "unknown_type_words", odd_dir)


def test_low_cardinality_type_lines_are_broadcast(spark, lists, odd_dir):
    plan = get_final_plan(
        TypeCatalog(lists).parse(read_table(spark, odd_dir, "card_records"))
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_high_cardinality_type_lines_are_parsed_without_shuffle_or_udf(
    spark, lists, odd_dir, as_if_large
):
    parsed_df = TypeCatalog(lists).parse(read_table(spark, odd_dir, "card_records"))
    assert_matches_sql(
        parsed_df.select("card_id", *CATALOG_ENDPOINTS), "type_line_parse", odd_dir
    )
    plan = get_final_plan(parsed_df)
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("max_inline", [0, 1000])
def test_random_type_lines_match_sql(spark, lists, odd_dir, tmp_path, max_inline):
    rng = Random(11)
    words = [
        "Sea",
        "King",
        "King",
        "Crab",
        "Egg",
        "Elf",
        "Foo",
        "Unit",
        "Proxy",
        "Marsh",
        "",
    ]
    separators = [" "] * 12 + [
        "  ",
        "\xa0",
        "\n",
        "-",
        "–",
        " — ",
        " — ",
        "//",
        " // ",
        "/",
    ]
    lines = (
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 14))
        )
        for _ in range(3_000)
    )
    rows = [
        {"card_id": card_id, "type_line": line} for card_id, line in enumerate(lines)
    ]
    write_rows(tmp_path / "card_records.parquet", "card_records", rows, like=odd_dir)
    (tmp_path / "catalog_responses.parquet").symlink_to(
        f"{odd_dir}/catalog_responses.parquet"
    )

    catalog = TypeCatalog(lists, max_inline)
    records_df = read_table(spark, str(tmp_path), "card_records")
    parsed_df = catalog.parse(records_df).select("card_id", *CATALOG_ENDPOINTS)
    assert_matches_sql(parsed_df, "type_line_parse", tmp_path)
    assert_matches_sql(
        catalog.unknown_words(records_df), "unknown_type_words", tmp_path
    )
