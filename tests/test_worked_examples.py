"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import timedelta
from math import nan, sqrt

import pytest
from pyspark.sql.types import StructType

from cardloom.cards.features import get_indicator_columns
from cardloom.plans import (
    charts,
    images,
    metadata,
    monitoring,
    profiles,
    sheets,
    training,
)
from cardloom.schemas import TABLE_SCHEMAS
from cardloom.sources.tables import read_table
from tests.odd_tables import START, write_rows
from tests.support import assert_rows_equal

LATER = START + timedelta(hours=1)


@pytest.fixture
def tables(tmp_path, small_dir):
    """Return a function that writes tables and returns their directory.

    Rows may be dicts or tuples in schema order.
    """

    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            if rows and isinstance(rows[0], tuple):
                rows = [
                    dict(zip(StructType.fromDDL(TABLE_SCHEMAS[name]).names, row))
                    for row in rows
                ]
            write_rows(tmp_path / f"{name}.parquet", name, rows, like=small_dir)
        return str(tmp_path)

    return write_tables


@pytest.fixture
def features(spark, tables, small_dir):
    """Return a function that writes a feature table, using constant defaults for omitted columns."""
    defaults = dict.fromkeys(
        get_indicator_columns(read_table(spark, small_dir, "card_features")), 0
    )
    defaults |= dict.fromkeys(
        ["cmc", "num_colors", "num_types", "num_supertypes", "text_length"], 1
    )
    defaults |= dict.fromkeys(["collector_number", "subtypes", "image_path"], "x")
    defaults |= {"year": 2020, "rarity_numeric": 1}

    def write_features(**columns):
        rows = [
            defaults | {"row_id": row_id} | dict(zip(columns, values))
            for row_id, values in enumerate(zip(*columns.values(), strict=True))
        ]
        return tables(card_features=rows)

    return write_features


def make_card(card_id, collector_number="1", **fields):
    defaults = {
        "name": "Ox",
        "lang": "en",
        "set_code": "s",
        "collector_number": collector_number,
    }
    image_uris = [
        (size, fields.pop(size))
        for size in ("small", "normal", "large")
        if size in fields
    ]
    return defaults | {"card_id": card_id, "image_uris": image_uris or None} | fields


def test_confusion_matrix(spark, tables):
    runs = [(1, "m", START), (2, "m", START), (3, None, START), (4, "M", START)]
    predictions = [
        (1, 1, 0, 0),
        (1, 1, 0, 0),
        (2, 2, 0, 0),
        (3, 1, 0, 2),
        (4, 1, None, 5),
    ]
    predictions += [(5, 1, 4, None), (6, 3, 1, 1), (7, 9, 1, 1), (8, 4, 3, 3)]
    log_rows = [
        (prediction_id, run_id, None, None, *labels)
        for prediction_id, run_id, *labels in predictions
    ]
    assert_rows_equal(
        monitoring.confusion_matrix(
            spark, tables(monitor_runs=runs, prediction_log=log_rows)
        ),
        [
            ("m", 0, 0, 2, 2 / 3),
            ("m", 0, 2, 1, 1 / 3),
            ("m", 2, 0, 0, 0.0),
            ("m", 2, 2, 0, 0.0),
            ("M", 3, 3, 1, 1.0),
        ],
    )


def test_error_analysis_by_name(spark, tables):
    records = [
        make_card(1),
        make_card(2),
        make_card(3, name="ox"),
        make_card(4, name=None),
        make_card(5, name="Unscored"),
    ]
    predictions = [
        (1, 1, 0, 3),
        (1, 1, 0, 3),
        (2, 1, 2, 1),
        (3, 2, 2, 2),
        (4, 2, 2, 2),
        (5, 3, 1, 0),
    ]
    predictions += [(6, 4, 0, 0), (7, None, 0, 0), (8, 99, 0, 0), (9, 5, None, 0)]
    log_rows = [
        (prediction_id, 1, card_id, None, *labels)
        for prediction_id, card_id, *labels in predictions
    ]
    assert_rows_equal(
        monitoring.error_analysis_by_name(
            spark, tables(card_records=records, prediction_log=log_rows)
        ),
        [("Ox", 4, 2, 1, 1, 0.5, 1.0), ("ox", 1, 1, 0, 1, 0.0, 1.0)],
    )


def test_rarity_association(spark, features):
    data_dir = features(
        rarity_numeric=[0, 0, 1, 1, 5, 5, None],
        color_b=[1, 1, 0, 0, 0, 0, 0],
        color_g=[1, 0, 1, 0, 1, 0, 1],
        color_r=[1, 1, 1, 0, 0, 0, 0],
        color_u=[0, 0, 0, 0, 0, 0, 1],
    )
    result_df = charts.rarity_association(spark, data_dir)
    assert result_df.count() == 34
    assert_rows_equal(
        result_df.filter("column_name RLIKE '^color_[bgru]$'"),
        [
            ("color_b", 6, 6.0, 2, 1.0),
            ("color_g", 6, 0.0, 2, 0.0),
            ("color_r", 6, 4.0, 2, sqrt(4 / 6)),
            ("color_u", 6, 0.0, 0, None),
        ],
    )


def test_yearly_feature_trends(spark, features):
    data_dir = features(
        year=[2000, 2000, 2000, 2000, 2000, 2001, 2002],
        rarity_numeric=[0, 0, 0, 3, None, 0, None],
        cmc=[1.0, 4.0, nan, 2.5, 9.0, 0.0, 9.0],
        num_colors=[0, 1, 1, 2, 5, 3, 5],
        text_length=[10, 15, None, None, 99, 7, 99],
    )
    assert_rows_equal(
        charts.yearly_feature_trends(spark, data_dir),
        [
            (2000, 0, 3, 0.75, 2.5, 2 / 3, 12.5),
            (2000, 3, 1, 0.25, 2.5, 2.0, None),
            (2001, 0, 1, 1.0, 0.0, 3.0, 7.0),
        ],
    )


def test_boxplot_stats(spark, features):
    data_dir = features(
        cmc=[0.5, 4.0, 5.0, 6.0, 9.0, nan],
        num_colors=[0, 1, 1, 1, 1, 2],
        text_length=[0, 10, 20, 100, None, None],
    )
    assert_rows_equal(
        charts.boxplot_stats(spark, data_dir),
        [
            ("cmc", 5, 4.0, 5.0, 6.0, 4.0, 9.0, 1, 0),
            ("num_colors", 6, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1),
            ("text_length", 4, 7.5, 15.0, 40.0, 0.0, 20.0, 0, 1),
        ],
    )


def test_boxplot_outliers_by_rarity(spark, features):
    data_dir = features(
        rarity_numeric=[0, 0, 0, 0, 0, 2, None],
        cmc=[0.5, 4.0, 5.0, 6.0, 9.0, 20.0, 20.0],
        text_length=[0, 10, 20, 100, None, 5000, 5000],
    )
    assert_rows_equal(
        charts.boxplot_outliers_by_rarity(spark, data_dir),
        [(0, "cmc", 0, 0.5, 1.0, 9.0), (3, "text_length", 0, 100.0, -41.25, 88.75)],
    )


def test_indicator_imbalance(spark, features):
    data_dir = features(
        color_b=[1] * 2 + [0] * 38, color_g=[1] + [0] * 39, type_unit=[0] * 39 + [1]
    )
    assert_rows_equal(
        profiles.indicator_imbalance(spark, data_dir).filter(
            "sort_no = 1 OR sort_no > 30"
        ),
        [
            ("color_identity_b", 0, 0.0, True, 1),
            ("type_wanderer", 0, 0.0, True, 31),
            ("color_g", 1, 2.5, True, 32),
            ("type_unit", 1, 2.5, True, 33),
            ("color_b", 2, 5.0, False, 34),
        ],
    )


def test_feature_profile_alerts(spark, features):
    def make_column(row_ids, value, default):
        return [value if row_id in row_ids else default for row_id in range(100)]

    columns = {
        "subtypes": [None, "", *["a", "b"] * 49],
        "collector_number": make_column([0], None, "7"),
        "cmc": make_column([0], 0.0, 3.0),
        "num_colors": make_column([1, 2], 0, 1),
        "color_b": make_column(range(10, 15), 1, 0),
        "color_g": make_column(range(20, 24), 0, 1),
        "color_r": make_column(range(20, 24), 1, 0),
    }
    alerts_df = profiles.feature_profile_alerts(spark, features(**columns))
    assert alerts_df.filter("alert = 'constant'").count() == 44 - 6
    assert_rows_equal(
        alerts_df.filter(alerts_df.column_name.isin(*columns)),
        [
            ("subtypes", "missing", 0.02),
            ("collector_number", "constant", 1.0),
            ("num_colors", "zeros", 0.02),
            ("color_g", "imbalance", 0.04),
            ("color_r", "imbalance", 0.04),
            ("color_g", "high_correlation", 1.0),
            ("color_r", "high_correlation", 1.0),
        ],
    )


def test_image_coverage_by_set(spark, tables):
    faces = [{"name": "A", "image_uris": [("large", "h/a.png")]}, {"name": "B"}]
    records = [
        make_card(1, small="h/x.jpg"),
        make_card(2, small="h/y.jpg"),
        make_card(3, "3", card_faces=faces),
    ]
    records += [
        make_card(4, set_code=None),
        make_card(5, set_code="de", lang="de", small="h/x.jpg"),
    ]
    files = [("cards/Ox/s_1.jpg", 70, START), ("cards/ox/s_3_A.png", 5, START)]
    assert_rows_equal(
        images.image_coverage_by_set(
            spark, tables(card_records=records, image_files=files)
        ),
        [("s", 3, 4, 1, 2, 1, 70, 0.5), ("unknown_set", 1, 1, 1, 0, 0, 0, 0.0)],
    )


def test_orphan_image_files(spark, tables):
    paths = [
        "cards/Ox/s_1.jpg",
        "cards/ox/s_1.jpg",
        "cards/Ox/s_2.jpg",
        "a/b",
        "c",
        "d",
    ]
    data_dir = tables(
        card_records=[
            make_card(1, small="h/x.jpg"),
            make_card(2, "2", lang="de", small="h/x.jpg"),
            make_card(3),
        ],
        card_metadata=[(1, ";a\\b; c;d"), (2, None), (3, "d")],
        image_files=[(path, size, START) for size, path in enumerate(paths)],
    )
    expected = [("cards/ox/s_1.jpg", 1), ("cards/Ox/s_2.jpg", 2), ("c", 4)]
    assert_rows_equal(images.orphan_image_files(spark, data_dir), expected)


def test_image_path_mismatches(spark, tables):
    faces = [{"image_uris": [("small", url)]} for url in ("h/a.jpg", "h/b")]
    records = [
        make_card(1, small="h/x.jpg", normal="h/y.jpg"),
        make_card(2, small="h/x.png", normal="h/y.jpg"),
        make_card(3, name="Ox★", small="h/x.jpg"),
        make_card(4, card_faces=faces),
        make_card(5),
    ]
    data_dir = tables(
        card_records=records, image_files=[("cards/Ox/s_1.jpg", 0, START)]
    )
    assert_rows_equal(
        images.image_path_mismatches(spark, data_dir),
        [
            (2, 0, "cards/Ox/s_1.png", False, True),
            (3, 0, "cards/Ox/s_1.jpg", True, False),
            (4, 2, "cards/Ox/s_1_face2", False, False),
        ],
    )


def test_pending_image_downloads(spark, tables):
    records = [
        make_card(9, small="h/late.jpg"),
        make_card(2, small="h/a.jpg"),
        make_card(3, "3", large="h/b.jpg"),
    ]
    records += [
        make_card(4, "4", small="h/c.jpg"),
        make_card(5, "5", small="h/d.jpg"),
        make_card(6, "6"),
    ]
    fetches = [
        (1, "h/a.jpg", LATER, 500),
        (2, "h/a.jpg", LATER, 200),
        (2, "h/a.jpg", LATER, 200),
    ]
    fetches += [
        (3, "h/a.jpg", START, 404),
        (4, "h/b.jpg", START, 200),
        (5, "h/b.jpg", LATER, None),
    ]
    files = [("cards/Ox/s_5.jpg", 0, START), ("cards/ox/s_4.jpg", 9, START)]
    data_dir = tables(card_records=records, image_fetches=fetches, image_files=files)
    assert_rows_equal(
        images.pending_image_downloads(spark, data_dir),
        [
            ("cards/Ox/s_1.jpg", 2, 2, "h/a.jpg", 3, 200),
            ("cards/Ox/s_3.jpg", 1, 3, "h/b.jpg", 2, None),
            ("cards/Ox/s_4.jpg", 1, 4, "h/c.jpg", 0, None),
        ],
    )


def test_sheet_header_promotion(spark, tables):
    rows = [
        (9000, 1, ["x", " ", "cut", ""]),
        (7, 1, []),
        (3, 1, ["a", ""]),
        (8, 1, ["", None]),
    ]
    rows += [(4, 2, ["only a header"]), (5, 1, ["x"]), (6, 1, ["x"])]
    assert_rows_equal(
        sheets.sheet_header_promotion(spark, tables(sheet_rows=rows)),
        [
            (1, 5, 1, ["a", ""], ["x", None], 0),
            (1, 6, 2, ["a", ""], ["x", None], 0),
            (1, 7, 3, ["a", ""], [None, None], 0),
            (1, 8, 4, ["a", ""], [None, None], 0),
            (1, 9000, 5, ["a", ""], ["x", " "], 2),
        ],
    )


def test_feature_zero_profile(spark, features):
    data_dir = features(cmc=[0, 0, 0.5, 2], text_length=[0, None, 3, 4])
    nonzero_columns = (
        "num_colors",
        "year",
        "num_types",
        "num_supertypes",
        "rarity_numeric",
    )
    expected = [
        ("cmc", 2, 50.0),
        ("text_length", 1, 25.0),
        *((name, 0, 0.0) for name in nonzero_columns),
    ]
    assert_rows_equal(profiles.feature_zero_profile(spark, data_dir), expected)


def test_metadata_distinct_profile(spark, tables):
    row_values = [
        (0.0, "B,G", "rare"),
        (-0.0, "G,B", "Rare"),
        (nan, "", "rare"),
        (2.0, None, "rare "),
    ]
    rows = [
        dict(zip(("cmc", "colors", "rarity"), values), row_id=n)
        for n, values in enumerate(row_values)
    ]
    result_df = profiles.metadata_distinct_profile(spark, tables(card_metadata=rows))
    expected = [("cmc", 3, 2, False), ("colors", 2, 2, True), ("rarity", 4, 3, False)]
    assert_rows_equal(
        result_df.filter("n_values > 0 OR n_distinct > 0 OR is_unique"), expected
    )
    assert result_df.count() == 13


def test_strong_correlation_pairs(spark, features):
    data_dir = features(
        cmc=[1, 2, 3, 4],
        year=[1, 3, 2, 4],
        text_length=[9, 6, 3, None],
        num_types=[2, 1, 3, 2],
    )
    expected = [("cmc", "text_length", -1.0), ("cmc", "year", 0.8)]
    assert_rows_equal(charts.strong_correlation_pairs(spark, data_dir), expected)


def test_sheet_type_inference(spark, tables):
    cells_by_row = [
        ["a", "b", "c", "d"],
        ["+4", ".5", "12d", ""],
        ["7", "3", "2.5E1"],
        [None],
    ]
    rows = [(n, 1, cells) for n, cells in enumerate(cells_by_row)] + [(9, 2, ["alone"])]
    assert_rows_equal(
        sheets.sheet_type_inference(spark, tables(sheet_rows=rows)),
        [
            (1, 1, "a", 1, 2, 0, 0, "bigint"),
            (1, 2, "b", 1, 1, 1, 0, "double"),
            (1, 3, "c", 1, 0, 1, 1, "string"),
            (1, 4, "d", 3, 0, 0, 0, "empty"),
            (2, 1, "alone", 0, 0, 0, 0, "empty"),
        ],
    )


def test_record_scalar_features(spark, tables):
    text_fields = {
        "oracle_text": " one\xa0two\nthree ",
        "type_line": "Old  Unit - x — Elf Ox",
    }
    records = [
        {"card_id": 1},
        make_card(
            2,
            "012",
            cmc=0.5,
            colors=["G", None, "G"],
            released_at="1999-12-31",
            **text_fields,
        ),
        make_card(
            3,
            cmc=nan,
            rarity="Rare",
            color_identity=["W", "B"],
            released_at="05/03/2019",
        ),
    ]
    assert_rows_equal(
        metadata.record_scalar_features(spark, tables(card_records=records)),
        [
            (1, 0.0, "0", "", "", "", 0, 2000, 0, 1),
            (2, 0.5, "012", "", "G,G", "", 2, 1999, 3, 5),
            (3, 0.0, "1", "Rare", "", "W,B", 0, None, 0, 1),
        ],
    )


def test_feature_vector_assembly(spark, features):
    data_dir = features(
        cmc=[2.5, 1, 1],
        text_length=[7, None, 1],
        color_g=[1, 0, 0],
        rarity_numeric=[3, 0, None],
    )
    expected_vector = [2.5, 1, 2020, 1, 7, 1, 0, 1, *[0] * 32]
    assert_rows_equal(
        training.feature_vector_assembly(spark, data_dir), [(0, expected_vector, 3)]
    )
