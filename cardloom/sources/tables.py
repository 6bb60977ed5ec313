"""Read and write Parquet tables, stored at ``<folder>/<name>.parquet``.

Inputs and outputs share this layout, so one job's output folder can be the next job's input.
Tables that must be updated atomically are stored in a release under the folder instead, and are
read the same way.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom import schemas
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.releases import resolve_release_folder, new_release

# Overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    path = storage.require_path(
        spark,
        table_path(resolve_release_folder(spark, folder, f"{name}.parquet"), name),
    )
    reader = (
        spark.read.schema(schemas.TABLE_SCHEMAS[name])
        if name in schemas.TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read tables that were published together, all from the same release."""
    release_folder = resolve_release_folder(spark, folder, f"{names[0]}.parquet")
    return [read_table(spark, release_folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream that processes each new file once."""
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    if not storage.is_folder(spark, path):
        # The file source only accepts folders and globs, so use a glob matching the single file.
        path = table_path(folder, "{" + name + "}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write or overwrite a table, then read it back so that callers do not recompute ``df``."""
    path = storage.claim_output_path(df.sparkSession, folder, f"{name}.parquet")
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS)
    if keep_other_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite multiple tables concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_together(spark, write_tasks)))


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Replace multiple tables atomically. A failed or interrupted write changes none of them."""
    spark = next(iter(tables.values())).sparkSession
    with new_release(
        spark, folder, *(f"{name}.parquet" for name in tables)
    ) as release_folder:
        return write_tables(tables, release_folder)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder at ``path`` contains a ``_SUCCESS`` marker."""
    return storage.exists(spark, f"{path}/_SUCCESS")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
