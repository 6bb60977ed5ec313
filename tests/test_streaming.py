"""Test streaming jobs over several micro-batches, including a crash between write and commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cardloom.learning.model import Model
from cardloom.learning.recipes import Recipe
from cardloom.plans import training
from cardloom.sources.lookup import KeyedLookup
from cardloom.sources.tables import create_literal_df, read_table
from cardloom.streaming import jobs
from tests.support import assert_matches_sql, collect_sorted_rows


def run_stream_with_restart(spark, job, table, source_dir, tmp_path):
    """Stream a table as three files, restarting the job to process the last one.

    The second micro-batch's commit is deleted from the checkpoint, so the restart replays it.
    """
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    (data_dir / f"{table}.parquet").mkdir(parents=True)
    for path in Path(source_dir).iterdir():
        if path.stem != table:
            (data_dir / path.name).symlink_to(path)
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")

    def write_input_file(file_index):
        part = source_table.take(list(range(file_index, source_table.num_rows, 3)))
        pq.write_table(part, data_dir / f"{table}.parquet" / f"{file_index}.parquet")

    write_input_file(0)
    write_input_file(1)
    job(spark, str(data_dir), str(out_dir), files_per_batch=1)
    assert list(out_dir.glob("*.progress/commits/1"))
    for pattern in ("1", "1.*", ".1.*"):
        for commit_file in out_dir.glob(f"*.progress/commits/{pattern}"):
            commit_file.unlink()
    write_input_file(2)
    return job(spark, str(data_dir), str(out_dir), files_per_batch=1)


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_card_metadata, "card_records"),
        (jobs.stream_download_progress, "image_fetches"),
        (jobs.stream_daily_accuracy, "prediction_log"),
        (jobs.stream_running_profile, "card_metadata"),
    ],
)
def test_restarted_stream_matches_batch_sql(spark, odd_dir, tmp_path, job, table):
    assert_matches_sql(
        run_stream_with_restart(spark, job, table, odd_dir, tmp_path),
        job.__name__,
        odd_dir,
    )


def test_restarted_stream_matches_saved_model_predictions(
    spark, odd_dir, tmp_path, out_dir
):
    features_df = read_table(spark, odd_dir, "card_features")
    training.fit_cards(Recipe.of("decision_tree"), features_df).save(
        spark, f"{out_dir}/model"
    )
    scored_df = run_stream_with_restart(
        spark, jobs.stream_model_scoring, "card_features", odd_dir, tmp_path
    )
    model = Model.load(spark, f"{out_dir}/model")
    assert model.recipe.classifier == "decision_tree"
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(
        training.predict_cards(model, features_df.filter("year >= 2020"))
    )
    assert scored_df.filter("predicted IS NULL").count() > 0


def test_rerun_without_new_files_is_idempotent(spark, odd_dir, out_dir):
    jobs.stream_download_progress(spark, odd_dir, out_dir)
    rerun_df = jobs.stream_download_progress(spark, odd_dir, out_dir)
    assert_matches_sql(rerun_df, "stream_download_progress", odd_dir)


def test_small_incremental_batch_prunes_lookup_buckets(
    spark, medium_dir, tmp_path, out_dir, monkeypatch
):
    for name in ("catalog_responses", "image_files"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")
    (tmp_path / "card_records.parquet").mkdir()
    records = pq.read_table(f"{medium_dir}/card_records.parquet")
    scans, original_scan = [], KeyedLookup.scan
    monkeypatch.setattr(
        KeyedLookup,
        "scan",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )

    for name, part in [("most", records[5:]), ("few", records[:5])]:
        pq.write_table(part, tmp_path / "card_records.parquet" / f"{name}.parquet")
        result_df = jobs.stream_card_metadata(
            spark, str(tmp_path), out_dir, paths_per_bucket=100
        )
    assert_matches_sql(result_df, "stream_card_metadata", medium_dir)
    initial_files, incremental_files = (set(scan_df.inputFiles()) for scan_df in scans)
    assert (
        set() < incremental_files < initial_files
        and 5 * scans[1].count() < scans[0].count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_matches_exact_keys_and_rebuilds_on_source_change(spark, out_dir):
    def look_up(n_rows, source, *keys):
        lookup_df = spark.range(n_rows).selectExpr("string(id) AS name", "id")
        keys_df = create_literal_df(spark, [(key,) for key in keys], "name STRING")
        return collect_sorted_rows(
            KeyedLookup.of(lookup_df, "name", out_dir, source, 1).matching(keys_df)
        )

    assert look_up(6, "first", "1", "1", "5", "7", "x", None) == [("1", 1), ("5", 5)]
    assert look_up(9, "first", "7") == look_up(9, "first") == []
    assert look_up(9, "second", "7") == [("7", 7)] and look_up(0, "third", "7") == []
