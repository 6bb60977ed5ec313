import pyarrow as pa
import pytest

import corpus_pipeline
from cardloom.session import session_settings
from cardloom.sources.tables import create_literal_df, read_table, write_table
from tests.llm.support import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT"
FOOTER = "Subscribe to our newsletter"


def run(spark, data_dir, texts, high_quality_ids):
    rows = [(doc_id, text, None, text and len(text) or 0) for doc_id, text in texts]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), "n_dropped", "row", "kept"
    )
    labels_df = create_literal_df(
        spark,
        [(doc_id, 1) for doc_id in high_quality_ids],
        "doc_id BIGINT, quality INT",
    )
    write_table(labels_df, data_dir, "labels")
    input_dtypes = write_table(docs_df, data_dir, "documents").dtypes
    segments_df = corpus_pipeline.run(spark, data_dir, data_dir)
    stage_dfs = [
        read_table(spark, data_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    return [df.collect() for df in (*stage_dfs, segments_df)]


def test_each_stage_produces_expected_output(spark, out_dir):
    clean = {n: f"{generate_text(n, 400)}\n{FOOTER}" for n in range(200)}
    # Synthetic low-quality documents.
    low_quality = {
        300: None,
        301: "",
        302: "too short",
        303: generate_text(1, 300).upper().replace(" ", "!! "),
    }
    duplicates = {400 + n: generate_text(1000, 100) for n in range(12)}
    near_duplicate_cases = {
        500: generate_text(1001, 200),
        501: generate_text(1001, 199),
        502: generate_text(1002, 50_000),
    }
    edge_cases = [(None, generate_text(1003, 80)), (7, clean[7])]
    filtered, line_deduped, doc_deduped, segments = run(
        spark,
        out_dir,
        [
            *(clean | low_quality | duplicates | near_duplicate_cases).items(),
            *edge_cases,
        ],
        range(150),
    )

    assert {row.doc_id for row in filtered} == {
        *clean,
        *duplicates,
        *near_duplicate_cases,
        None,
    }
    assert {row.doc_id for row in line_deduped} == {
        *clean,
        400,
        *near_duplicate_cases,
        None,
    }
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.n_dropped == "extra"
        for row in line_deduped
    )
    assert {row.doc_id for row in doc_deduped} == {*clean, 400, 500, 502, None}
    assert (
        len([segment for segment in segments if segment.start == 0])
        == len(doc_deduped)
        == 205
    )
    assert sum(s.length for s in segments) == sum(
        s.doc_tokens for s in segments if s.start == 0
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.dedup_lines, corpus_pipeline.dedup_documents]
)
def test_dedup_stages_preserve_null_and_blank_texts(spark, stage):
    rows = [(n, text, None, None) for n, text in enumerate([None, "", " "] * 12)]
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    assert sorted(stage(spark, docs_df, "").collect()) == docs_df.collect()


def test_limits_arrow_batch_size_unless_session_overrides_it(spark, out_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def measure_max_batch_bytes():
        corpus_pipeline.filter_quality(spark, docs_df.limit(1), out_dir)
        return max(
            row.n_bytes
            for row in docs_df.mapInArrow(get_batch_sizes, "n_bytes BIGINT").collect()
        )

    docs_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    write_table(
        create_literal_df(spark, [(0, 1)], "doc_id BIGINT, quality INT"),
        out_dir,
        "labels",
    )
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    assert measure_max_batch_bytes() < 3 << 20
    with session_settings(spark, {config_key: str(8 << 20)}):
        assert measure_max_batch_bytes() > 7 << 20


def test_handles_empty_input(spark, out_dir):
    assert run(spark, out_dir, [], []) == [[]] * 4
