from math import nan

import pytest
from pyspark.sql.functions import array, col, lit, lpad

from cardloom import limits
from cardloom.cards.features import encode_for_model
from cardloom.errors import HighCardinalityError
from cardloom.operators import cleaning, encoding
from cardloom.schemas import TABLE_SCHEMAS
from cardloom.sources.tables import create_literal_df
from tests.support import collect_by_key, collect_sorted_rows


def test_rule_evaluating_to_null_counts_as_failed(spark):
    df = create_literal_df(spark, [(None,), (0,), (3,), (4,)], "x INT")
    rules = {"positive": col("x") > 0, "even": col("x") % 2 == 0}
    reasons = [row[0] for row in df.select(cleaning.first_failed_rule(rules)).collect()]
    assert reasons == ["positive", "positive", "even", None]
    assert collect_sorted_rows(cleaning.filter_valid_rows(df, rules)) == [(4,)]
    assert collect_sorted_rows(cleaning.build_rule_funnel(df, rules)) == [
        (1, "positive", 4, 2, 2),
        (2, "even", 2, 1, 1),
    ]


def test_treats_null_nan_and_empty_string_as_missing(spark):
    rows = [
        (1, nan, ""),
        (2, None, None),
        (3, -0.0, "a"),
        (4, 0.0, "a"),
        (5, None, "a"),
    ]
    df = create_literal_df(spark, rows, "id INT, x DOUBLE, t STRING")
    assert collect_sorted_rows(
        cleaning.deduplicate_by_content(df, "id").select("id", "n_copies")
    ) == [
        (1, 2),
        (3, 2),
        (5, 1),
    ]
    assert sorted(collect_by_key(cleaning.drop_incomplete(df))) == [3, 4]
    assert sorted(collect_by_key(cleaning.drop_incomplete(df, ["t"]))) == [3, 4, 5]


def test_infers_column_types_from_all_values(spark):
    rows = [("1", "1", "1", ""), ("", ".5", "12d", None)]
    df = create_literal_df(spark, rows, "a STRING, b STRING, c STRING, d STRING")
    typed_df = cleaning.infer_types(df)
    assert dict(typed_df.dtypes) == {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "string",
    }
    assert typed_df.collect() == [(1, 1.0, "1", ""), (None, 0.5, "12d", None)]


def test_columns_match_longest_prefix():
    names = ["color_b", "color_identity_b", "num_colors"]
    prefixes = ["color_identity_", "color_"]
    assert cleaning.columns_with_prefix(names, prefixes) == {
        "color_b": "color_",
        "color_identity_b": "color_identity_",
    }


def test_values_differing_only_in_case_get_separate_columns(spark):
    df = create_literal_df(
        spark, [(["a.b", "X", "X"],), (["x"],), ([],)], "tags ARRAY<STRING>"
    )
    prefixes = {"tags": "tag_"}
    vocabulary = encoding.build_list_vocabulary(df, prefixes)
    encoder = encoding.MultiHotEncoder.from_vocabulary(vocabulary, prefixes)
    wide_df = df.withColumns(encoder.columns()).drop("tags")
    assert wide_df.columns == ["tag_X", "tag_a.b", "tag_x__2"]
    assert wide_df.collect() == [(1, 1, 0), (0, 0, 1), (0, 0, 0)]


def test_high_cardinality_vocabulary_requires_sparse_encoding(spark, as_if_large):
    n = limits.INDICATOR_COLUMN_LIMIT.default
    unique_tag = lpad(col("id").cast("string"), 6, "0")
    df = spark.range(n).withColumn("tags", array(lit("hot"), unique_tag))
    vocabulary = encoding.build_list_vocabulary(df, {"tags": "tag_"})
    with pytest.raises(
        HighCardinalityError, match=limits.INDICATOR_COLUMN_LIMIT.setting
    ):
        encoding.MultiHotEncoder.from_vocabulary(vocabulary, {"tags": "tag_"})
    encoded_df = encoding.sparse_encode(df, "id", "tags", vocabulary)
    assert sorted(encoded_df.collect()) == [(i, [i, n], n + 1) for i in range(n)]


@pytest.mark.parametrize("n", [4, 5_001])
def test_multi_hot_vector_has_one_element_per_vocabulary_entry(spark, n):
    prefixes = {"tags": "tag_", "kinds": "kind_"}
    train_df = spark.range(n).selectExpr(
        "array(lpad(id, 6, '0')) AS tags", "array('k') AS kinds"
    )
    rows = [(1, ["000002", "new", "000002", "k"], ["k"]), (2, [], [])]
    df = create_literal_df(
        spark, rows, "id INT, tags ARRAY<STRING>, kinds ARRAY<STRING>"
    )
    vocabulary = encoding.build_list_vocabulary(train_df, prefixes)
    encoded_df = encoding.multi_hot_encode(df, "id", vocabulary, prefixes)
    assert collect_sorted_rows(encoded_df) == [
        (1, [int(index in (2, n)) for index in range(n + 1)], ["tag_k", "tag_new"]),
        (2, [0] * (n + 1), []),
    ]


def test_encodes_new_rows_with_model_feature_columns(spark):
    row = (
        1,
        None,
        2.0,
        None,
        9,
        "B,b,X",
        2024,
        9,
        5,
        "",
        "rare",
        None,
        "UNIT,Rift",
        None,
    )
    metadata_df = create_literal_df(
        spark, [row, (2, None, 21.0, *row[3:])], TABLE_SCHEMAS["card_metadata"]
    )
    feature_columns = ["cmc", "type_Unit", "color_identity_b", "color_b"]
    (encoded_row,) = encode_for_model(metadata_df, feature_columns, {}).collect()
    assert [encoded_row[name] for name in feature_columns] == [2.0, 1, 0, 1]
    assert (
        encoded_row.num_colors,
        encoded_row.num_types,
        encoded_row.rarity_numeric,
    ) == (3, 2, 2)
