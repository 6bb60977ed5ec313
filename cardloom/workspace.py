"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is computed once and read several times goes through :func:`checkpoint` or :func:`stage`,
so it survives the loss of any executor. :func:`stage` also measures the result: it is the size
check in front of every broadcast hint in the library.
"""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cardloom.errors import ConfigurationError
from cardloom.functions.values import column

SMALL_TABLE_CONF_KEY = "spark.cardloom.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 8 * 1024 * 1024


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the session's shared scratch folder, setting the checkpoint directory if needed.

    A checkpoint directory must be configured except in local mode, which falls back to a
    temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="cardloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a unique path under the shared scratch folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{get_scratch_folder(spark)}/cardloom-{uuid.uuid4().hex}"


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes for broadcasting a table or sorting it in a single task."""
    return int(spark.conf.get(SMALL_TABLE_CONF_KEY, str(DEFAULT_SMALL_TABLE_BYTES)))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch folder."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the small-table threshold."""
        return broadcast(self.rows) if self.is_small else self.rows


def stage(df: DataFrame | CheckpointedTable) -> CheckpointedTable:
    """Checkpoint ``df`` and collect size metrics in one pass. No-op for a ``CheckpointedTable``."""
    if isinstance(df, CheckpointedTable):
        return df
    observation = Observation()
    observed_df = df.observe(
        observation,
        count("*").alias("rows"),
        F.sum(_estimate_row_bytes(df)).alias("bytes"),
    )
    checkpointed_df = checkpoint(observed_df)
    metrics = observation.get
    is_small = (metrics["bytes"] or 0) <= get_small_table_threshold(df.sparkSession)
    return CheckpointedTable(checkpointed_df, metrics["rows"], is_small)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few partitions so that expensive per-row work uses all cores.

    Large tables already have more partitions than there are cores and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += zeroifnull(octet_length(column(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(to_json(column(field.name))))
    return row_bytes
