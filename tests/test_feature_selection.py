"""Test sparse correlation and feature selection against a dense pandas reference."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr
from pytest import approx

from cardloom.cards.features import LABEL_COLUMN, NUMERIC_COLUMNS, get_indicator_columns
from cardloom.learning.recipes import Recipe
from cardloom.operators import sparse_correlation
from cardloom.operators.feature_selection import (
    resolve_redundant_pairs,
    evaluate_features,
)
from cardloom.operators.sparse_correlation import SparseCorrelation
from cardloom.plans import training
from cardloom.plans.encoding import feature_selection_run
from cardloom.sources.tables import create_literal_df, read_table, read_tables
from tests.support import assert_rows_equal


def to_dense_features(base_pdf, indicator_lists):
    names = sorted({name for row_names in indicator_lists for name in row_names})
    indicators_pdf = pd.DataFrame(
        {name: [name in row_names for row_names in indicator_lists] for name in names},
        base_pdf.index,
    )
    return pd.concat([base_pdf, indicators_pdf], axis=1).astype(float)


def reference_feature_selection(dense_pdf, numeric_columns):
    abs_corr, selected = dense_pdf.corr().abs(), []
    for name, values in dense_pdf.items():
        n_nonzero = int((values.fillna(0) != 0).sum())
        max_corr = abs_corr[name].drop(name).max()
        redundant_with = next(
            (other for other in selected if abs_corr[name][other] >= 0.75 - 1e-12), None
        )
        if values.nunique() < 2:
            decision, redundant_with = "constant", None
        elif name not in numeric_columns and 200 * n_nonzero < len(dense_pdf):
            decision, redundant_with = "rare", None
        else:
            decision = "redundant" if redundant_with else "kept"
            selected += [name] * (not redundant_with)
        yield name, n_nonzero, (
            None if np.isnan(max_corr) else float(max_corr)
        ), decision, redundant_with


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_job_decisions_and_output_match_dense_reference(
    spark, request, out_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    source_df = read_table(spark, data_dir, "card_features")
    cards_pdf = source_df.toPandas().set_index("row_id").sort_index()
    subtypes = cards_pdf.subtypes.fillna("")
    indicator_lists = [
        [f"subtype_{value}" for value in cell.split(",") if cell] for cell in subtypes
    ]
    dense_pdf = to_dense_features(
        cards_pdf[[*NUMERIC_COLUMNS, *get_indicator_columns(source_df)]],
        indicator_lists,
    )
    expected = list(reference_feature_selection(dense_pdf, NUMERIC_COLUMNS))
    assert_rows_equal(feature_selection_run(spark, data_dir, out_dir), expected)

    feature_order, reduced_df = read_tables(
        spark, f"{out_dir}/selected", "kept_features", "card_features"
    )
    feature_order = sorted(feature_order.collect())
    selected = [row.feature for row in feature_order]
    assert selected == [row[0] for row in expected if row[3] == "kept"]
    assert reduced_df.columns == [
        "row_id",
        *(row.column for row in feature_order),
        LABEL_COLUMN,
    ]
    actual_pdf = reduced_df.toPandas().set_index("row_id").sort_index().astype(float)
    np.testing.assert_array_equal(
        actual_pdf, dense_pdf[selected].join(cards_pdf[LABEL_COLUMN].astype(float))
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_mutually_exclusive_indicators_nulls_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(sparse_correlation, "TILE", 4)
    rng, rows = Random(1), []
    for n in range(400):
        names = [
            "always",
            "odd" if n % 2 else "even",
            f"third {n % 3}",
            f"few {n % 40}",
            None,
        ]
        names += (
            ["gap"] * (n < 9) + ["gap"] * (n < 3) + ["most" if n > 1 else f"single {n}"]
        )
        names += [f"long {k}" for k in range(11) if n in (20, 21 + k % 2)]
        rows.append((None if n < 9 else 1e6 + n % 3 + rng.random(), 5.0, n % 7, names))
    rows.append((None, None, 0, ["always"]))
    df = create_literal_df(
        spark, rows, "x DOUBLE, fixed DOUBLE, y INT, names ARRAY<STRING>"
    )
    numeric_columns = df.columns[:3]
    dense_pdf = to_dense_features(
        df.select(numeric_columns).toPandas(), [set(row[3]) - {None} for row in rows]
    )
    decisions_df = evaluate_features(df, numeric_columns, [], col("names")).drop(
        "place"
    )
    expected = list(reference_feature_selection(dense_pdf, numeric_columns))
    assert ("odd", 200, approx(200 / 201), "redundant", "even") in expected
    assert_rows_equal(decisions_df, expected)


def test_sparse_correlation_materializes_only_cooccurring_pairs(spark):
    n_indicators = 30_000
    adjacent_indicators = expr(f"array(string(id), string((id + 1) % {n_indicators}))")
    correlations = SparseCorrelation(spark.range(n_indicators), [], adjacent_indicators)
    assert correlations._together.count() == n_indicators
    max_corr_counts_df = correlations.strongest().groupBy("max_correlation").count()
    assert_rows_equal(
        max_corr_counts_df,
        [((n_indicators - 4) / (2 * n_indicators - 4), n_indicators)],
    )
    assert correlations.strong_pairs(0.49).count() == n_indicators


def test_only_selected_features_make_later_features_redundant(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (2, 9), (3, 9), (8, 9), (4, 5)]
    redundant_df = resolve_redundant_pairs(
        create_literal_df(spark, pairs, "earlier INT, later INT")
    )
    assert dict(redundant_df.collect()) == {2: 1, 4: 3, 9: 3}


def test_model_trained_on_selected_features_scores_new_metadata(
    spark, small_dir, out_dir
):
    feature_selection_run(spark, small_dir, out_dir, min_share=0.9)
    decisions = feature_selection_run(
        spark, small_dir, out_dir, min_share=0.02
    ).collect()
    training_table = training.read_training_table(spark, f"{out_dir}/selected")
    model = training.fit_cards(Recipe.of("decision_tree"), training_table)
    assert set(model.features) == {
        row[0] for row in decisions if row.decision == "kept"
    }
    assert any(origin.source == "subtypes" for origin in model.origins.values())
    model.save(spark, f"{out_dir}/model")
    scored_df = training.saved_model_scoring(
        spark, small_dir, model_path=f"{out_dir}/model"
    )
    assert scored_df.count() > 0 and scored_df.where("predicted IS NULL").isEmpty()
