"""Run streaming queries over all available input with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardloom.errors import MissingInputError
from cardloom.session import session_settings
from cardloom.sources import storage
from cardloom.sources.versioned import VersionedTable

FILES_PER_BATCH = 1_000

# Redeliveries can arrive arbitrarily late, so IDs are never evicted from state. RocksDB keeps that
# state on disk, and changelog checkpointing uploads only each micro-batch's changes. Values already
# set on the session take precedence.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all available input, checkpointing next to the table so the next run can resume."""
    writer = writer.option("checkpointLocation", _checkpoint_path(table_path))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_versioned_table(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch(batch_df, version)`` for each micro-batch and return the resulting table.

    ``write_batch`` must commit that version of ``table`` as its last step. Spark may replay the
    last micro-batch after a restart; the write is skipped if its version is already committed.
    """
    if table.version() >= 0 and not storage.exists(
        table.spark, _checkpoint_path(table.path)
    ):
        raise MissingInputError(
            f"{table.path} cannot be resumed: its progress folder is gone."
        )

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.version():
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_idempotently),
        table.path,
    )
    return table.read()


def upsert_stream_aggregates(
    aggregates: DataFrame, path: str, key_columns: list[str]
) -> DataFrame:
    """Upsert a stateful stream's output into a versioned table, writing only changed rows."""
    spark = aggregates.sparkSession
    table = VersionedTable(spark, path, aggregates.schema, key_columns)
    missing_conf = {
        name: value
        for name, value in LARGE_STATE_CONF.items()
        if not spark.conf.get(name, None)
    }
    with session_settings(spark, missing_conf):
        return stream_to_versioned_table(aggregates, table, table.add, "update")


def _checkpoint_path(table_path: str) -> str:
    return f"{table_path}.progress"
