"""Tests for the ingestion and publishing jobs: outputs, overwrites and input validation."""

import json
import math
from pathlib import Path
from random import Random

import pytest
from cardloom.cards.manifests import get_download_uri
from cardloom.errors import EmptyDatasetError, MalformedInputError, MissingInputError
from cardloom.plans import metadata, publishing, sheets
from cardloom.schemas import TABLE_SCHEMAS
from cardloom.sources.releases import resolve_release_folder
from cardloom.sources.tables import create_literal_df, read_table
from tests.odd_tables import START, write_rows
from tests.support import collect_by_key, read_csv_rows, collect_sorted_rows


def test_missing_download_uri_raises_with_reason(spark):
    entry_lists = [[("default_cards", "here", 1)], [("default_cards", "", 1)], []]
    rows = [(i, START, entries) for i, entries in enumerate(entry_lists)]
    manifests_df = create_literal_df(spark, rows, TABLE_SCHEMAS["bulk_manifests"])
    assert get_download_uri(manifests_df, 0) == "here"
    for manifest_id, reason in [(1, "no_uri"), (2, "no_entry"), (3, "no_manifest")]:
        with pytest.raises(MissingInputError, match=reason):
            get_download_uri(manifests_df, manifest_id)


def test_daily_pipeline_is_independent_of_dump_file_layout(spark, tmp_path, out_dir):
    records = [{"name": "same" if i % 2 else str(i), "cmc": i} for i in range(41)]
    for name in ("one", "several/card_dump.json"):
        (tmp_path / name).mkdir(parents=True)
    for name, part in [("a", records[:7]), ("b", []), ("c", records[7:])]:
        (tmp_path / f"several/card_dump.json/{name}.json").write_text(
            json.dumps(part, indent=1)
        )

    # Synthetic dump, deliberately truncated for the first run.
    (tmp_path / "one/card_dump.json").write_text(json.dumps(records)[:-1])
    with pytest.raises(MalformedInputError, match="cut off"):
        publishing.dump_to_publish_run(spark, str(tmp_path / "one"), out_dir)
    assert not Path(out_dir).exists()

    (tmp_path / "one/card_dump.json").write_text(json.dumps(records))
    single_file_rows, multi_file_rows = (
        sorted(
            publishing.dump_to_publish_run(
                spark, str(tmp_path / name), out_dir
            ).collect()
        )
        for name in ("one", "several")
    )
    assert (
        single_file_rows == multi_file_rows
        and [row.split for row in single_file_rows].count("test") == 13
    )
    assert [(row.record_no, row.cmc, row.rarity) for row in single_file_rows] == [
        (i + 1, f"{i}.0", "") for i in range(41)
    ]


def test_publish_serializes_record_fields_as_strings(spark, odd_dir, out_dir):
    first_run = collect_sorted_rows(
        publishing.raw_split_publish(spark, odd_dir, out_dir)
    )
    published_df = publishing.raw_split_publish(spark, odd_dir, out_dir)
    assert collect_sorted_rows(published_df) == first_run
    published = collect_by_key(published_df)
    records = collect_by_key(read_table(spark, odd_dir, "card_records"))
    assert published.keys() == records.keys()
    release_dir = resolve_release_folder(spark, out_dir, "test.csv")
    assert len(read_csv_rows(f"{release_dir}/test.csv")) == (3 * len(records) + 9) // 10
    for card_id, record in records.items():
        row = published[card_id]
        for name in (
            "name",
            "type_line",
            "oracle_text",
            "set_code",
            "collector_number",
            "rarity",
        ):
            assert row[name] == (record[name] or "")
        is_finite = record.cmc is not None and math.isfinite(record.cmc)
        assert float(row.cmc) == record.cmc if is_finite else row.cmc == ""
        for name in ("colors", "image_uris"):
            assert json.loads(row[name] or "null") == record[name]


def test_publish_requires_train_and_test_sets(spark, tmp_path, out_dir):
    (tmp_path / "train.csv").write_text("card_id\n")
    with pytest.raises(MissingInputError, match="test.csv"):
        publishing.publish_sets(spark, str(tmp_path), out_dir)
    assert not Path(out_dir).exists()


def test_every_record_is_either_accepted_or_rejected(spark, odd_dir, out_dir):
    accepted = collect_by_key(metadata.card_metadata_build(spark, odd_dir, out_dir))
    rejected = collect_by_key(metadata.record_rejections(spark, odd_dir, out_dir))
    records_df = read_table(spark, odd_dir, "card_records")
    assert sorted([*accepted, *rejected]) == sorted(collect_by_key(records_df))
    assert len({row.reason for row in rejected.values()}) == 6
    assert read_table(spark, out_dir, "rejected_records").columns == [
        *records_df.columns,
        "reason",
    ]
    logged = collect_by_key(read_table(spark, out_dir, "dropped_records"))
    assert logged == {
        key: row for key, row in rejected.items() if row.reason != "language"
    }
    csv_rows = read_csv_rows(f"{out_dir}/card_metadata.csv")
    exported = {int(csv_row["row_id"]): csv_row["types"] for csv_row in csv_rows}
    assert exported == {key: row.types for key, row in accepted.items()}


def test_empty_metadata_logs_or_raises_and_writes_nothing(
    spark, empty_dir, out_dir, caplog
):
    metadata.card_metadata_build(spark, empty_dir, out_dir)
    assert "nothing was written" in caplog.text
    with pytest.raises(EmptyDatasetError):
        metadata.card_metadata_build(spark, empty_dir, out_dir, fail_if_empty=True)
    assert not Path(out_dir).exists()


def test_empty_metadata_error_includes_rejection_counts(
    spark, odd_dir, empty_dir, tmp_path
):
    for folder, name in [(odd_dir, "card_records"), (odd_dir, "catalog_responses")]:
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    (tmp_path / "image_files.parquet").symlink_to(f"{empty_dir}/image_files.parquet")
    with pytest.raises(
        EmptyDatasetError, match=r"'no_name': \d+, 'no_stored_image': \d+"
    ):
        metadata.card_metadata_build(spark, str(tmp_path), fail_if_empty=True)


def test_reprocessing_overwrites_only_selected_sheets(
    spark, small_dir, odd_dir, out_dir
):
    def read_cells(condition):
        df = read_table(spark, out_dir, "processed_sheets").filter(condition)
        return [row.cells for row in df.orderBy("sheet_id", "row_id").collect()]

    sheets.sheet_clean_scale(spark, small_dir, out_dir)
    first_sheet = read_cells("sheet_id = 1")
    sheets.sheet_clean_scale(spark, odd_dir, out_dir, sheet_ids=[2, 5])
    assert read_cells("sheet_id IN (2, 5)") == [["only", "header"], ["t"], ["t"], ["T"]]
    assert read_cells("sheet_id = 1") == first_sheet != []


def test_missing_worksheet_raises(spark, odd_dir):
    with pytest.raises(MissingInputError, match="Worksheet not found: 77"):
        sheets.sheet_clean_scale(spark, odd_dir, sheet_ids=[1, 77])
