"""Tests for the query plan properties that let the jobs scale to large, skewed tables."""

import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit, repeat, udf, when

from cardloom import workspace
from cardloom.cards.metadata import flatten_records, validate_records
from cardloom.errors import ConfigurationError
from cardloom.operators import cleaning, joins, ranking, worksheets
from cardloom.plans import images, metadata, monitoring, profiles, splits
from cardloom.session import run_together, session_settings
from cardloom.sources import storage
from cardloom.sources.tables import read_table, stream_table, write_table
from tests.support import get_final_plan

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "join",
    [
        joins.keep_listed,
        joins.keep_unlisted,
        joins.flag_listed,
        lambda df, lookup_df: joins.join_lookup(
            df, lookup_df.groupBy("path").count(), ["path"]
        ),
        lambda df, lookup_df: joins.semi_join_array_elements(
            df.withColumn("paths", array("path")), lookup_df, "id", "paths"
        ),
    ],
)
def test_hot_join_key_triggers_skew_join(spark, as_if_large, join):
    id_col = col("id")
    path_col = when(id_col % 2 == 0, 0).otherwise(id_col).cast("string")
    df = spark.range(0, 20_000, numPartitions=8).withColumn("path", path_col)
    lookup_df = spark.range(5_000).select(id_col.cast("string").alias("path"))
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(join(df, lookup_df))


def test_cleaning_large_worksheet_uses_skew_joins(spark, as_if_large):
    id_col = col("id")
    df = spark.range(0, 8_000, numPartitions=8).select(
        id_col.alias("row_id"),
        when(id_col % 10 == 0, id_col % 400).otherwise(1).alias("sheet_id"),
        array(id_col.cast("string")).alias("cells"),
    )
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        plan = get_final_plan(worksheets.clean_and_scale_sheets(df))
    assert plan.count("skew=true") == plan.count("SortMergeJoin") > 0


def test_lookup_is_broadcast_only_when_small_in_bytes(spark):
    def stage_lookup(text_length):
        text_col = repeat(lit("x"), text_length)
        return workspace.stage(spark.range(10).withColumn("texts", array(text_col)))

    assert stage_lookup(1_000).is_small and not stage_lookup(1_000_000).is_small


def test_stage_writes_to_checkpoint_dir(spark):
    def list_checkpoints():
        workspace.get_scratch_folder(spark)
        return set(
            storage.list_child_names(spark, spark.sparkContext.getCheckpointDir())
        )

    before = list_checkpoints()
    staged = workspace.stage(spark.range(10))
    assert (
        len(list_checkpoints() - before) == 1
        and staged.rows.count() == staged.n_rows == 10
    )


def test_stream_is_partially_deduplicated_before_state_store(spark, out_dir):
    write_table(
        spark.range(0, 9_000, 1, 2).select((col("id") % 3).alias("id")), out_dir, "ids"
    )
    deduplicated_df = cleaning.deduplicate_by_key(
        stream_table(spark, out_dir, "ids", files_per_batch=9), "id"
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", f"{out_dir}/progress"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        3,
    )


def test_latest_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("key", col("id") % 2)
    plan = get_final_plan(ranking.latest_per_key(df, ["key"], ["id"]))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "job, columns, n_shuffles",
    [
        (metadata.eligible_record_counts, "lang layout", 1),
        (
            metadata.image_path_build,
            "card_id name set_code collector_number image_uris card_faces",
            0,
        ),
        (monitoring.run_accuracy_mae, "prediction_id run_id y_true y_pred", 3),
        (profiles.approx_quartiles, "cmc num_colors year num_types text_length", 2),
    ],
)
def test_column_pruning_and_shuffle_count(spark, small_dir, job, columns, n_shuffles):
    plan = get_final_plan(job(spark, small_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == columns.split()
    assert plan.count("Exchange") == n_shuffles


def with_read_counter(df, column):
    """Wrap `column` in a UDF that counts the values read; return the DataFrame and accumulator."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: read_count.add(1) or value, df.schema[column].dataType
    )
    return df.withColumn(column, counting_udf(column)), read_count


def test_write_split_writes_splits_and_sizes_in_single_pass(spark, small_dir, out_dir):
    features_df = read_table(spark, small_dir, "card_features")
    instrumented_df, read_count = with_read_counter(features_df, "image_path")
    splits.write_split(instrumented_df, out_dir)
    assert (
        read_count.value
        == features_df.count()
        == sum(read_table(spark, out_dir, "split_sizes").first())
    )


def test_eligibility_filter_is_pushed_down(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(images.image_download_plan(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(lang,en\).*art_series", plan)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_uses_temp_dir_only_when_checkpoint_dir_is_unset(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        workspace.get_scratch_folder(SimpleNamespace(conf=conf, sparkContext=context))
    assert checkpoint_dirs[0] == "hdfs:///shared" and checkpoint_dirs[1].startswith(
        str(tmp_path)
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1, lambda: 1 / 0])
