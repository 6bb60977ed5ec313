"""Write, list and read a directory tree of individual files on the executors.

Spark's ``binaryFile`` source keeps the whole listing on the driver, which does not scale to an image
store. It also skips empty files and names that start with '_', both of which occur in such a store.
This module instead walks the tree breadth-first, distributing each level's folders across tasks.
Listing tasks only stream names, which are repartitioned before any stat or read. Listing a large
object store folder is itself split across tasks (see ``folder_pages``). A remote store without a
pager is listed through its Hadoop connector's iterator, one page at a time.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    split,
    try_element_at,
)
from pyspark.sql.types import StructType

from cardloom.functions.java_udfs import new_java_object
from cardloom.sources import storage
from cardloom.sources.folder_pages import (
    ListingEntry,
    NameRange,
    Pager,
    list_range,
    get_pager,
)
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import checkpoint

# An entry is either a file or a name range within a folder that has not been listed yet.
ENTRY_SCHEMA = (
    "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, after STRING, until STRING"
)
ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "after": pa.string(),
        "until": pa.string(),
    }
)
CONNECTOR_ENTRY_SCHEMA = (
    "folder STRING, name STRING, is_folder BOOLEAN, size_bytes LONG, modified_ms LONG"
)
ENTRIES_PER_BATCH = 10_000
FILES_PER_TASK = 100_000
FILES_PER_READ = 64
# Marker and metadata entries excluded from listings, in addition to dotfiles.
MARKER_FILE_NAMES = (
    "_SUCCESS",
    "_temporary",
    "_metadata",
    "_common_metadata",
    "_spark_metadata",
)


def store_files(files_df: DataFrame, root: str, replace: bool = False) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``root``.

    The result replaces ``content`` with ``outcome``: 'written', 'exists' or 'failed'. A file appears
    at its final path only when complete, so a task retry cannot corrupt it. Rows with null content
    or a path that escapes the root fail.

    Existing files are skipped unless ``replace`` is set. The new file is then renamed over the old
    one, so the path always holds a complete file. If the store rejects the rename, the row fails.
    """
    storage.make_folder(files_df.sparkSession, root)
    write_fn = partial(
        _store_batches, storage.qualify_path(files_df.sparkSession, root), replace
    )
    schema = StructType(list(files_df.drop("content").schema)).add("outcome", "string")
    return checkpoint(files_df.mapInArrow(write_fn, schema))


def list_files(spark: SparkSession, root: str, pager: Pager | None = None) -> DataFrame:
    """List all files under ``root``: relative ``path``, ``folder``, ``size_bytes``, ``modified_at``.

    Rows are evenly partitioned regardless of skew in folder sizes. Works with any store that Spark
    can access; a ``pager`` also lets several tasks list a single folder in parallel.
    """
    root = storage.qualify_path(spark, storage.require_path(spark, root))
    pager = pager or get_pager(root)
    is_range = isnotnull("after")
    use_connector = not pager and not root.startswith("file:")
    list_fn = partial(_list_batches, root, pager)
    ranges_df = create_literal_df(spark, [("", None, None, *NameRange())], ENTRY_SCHEMA)
    level_dfs, n_files = [], 0
    while True:
        observation = Observation()
        count_exprs = count_if(is_range).alias("ranges"), count_if(~is_range).alias(
            "files"
        )
        level_df = (
            _list_with_connector(ranges_df, root)
            if use_connector
            else ranges_df.mapInArrow(list_fn, ENTRY_SCHEMA)
        )
        level_dfs.append(checkpoint(level_df.observe(observation, *count_exprs)))
        n_files += observation.get["files"]
        if not observation.get["ranges"]:
            break
        ranges_df = _repartition_entries(
            level_dfs[-1].filter(is_range), observation.get["ranges"]
        )

    files_df = _repartition_entries(
        reduce(DataFrame.union, level_dfs).filter(~is_range), n_files
    )
    stat_fn = partial(_stat_batches, root)
    files_df = checkpoint(
        files_df if use_connector else files_df.mapInArrow(stat_fn, ENTRY_SCHEMA)
    )
    parent = try_element_at(split("path", "/"), lit(-2))
    folder = coalesce(parent, lit(posixpath.basename(root))).alias("folder")
    return files_df.select("path", folder, "size_bytes", "modified_at")


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of each row's ``path`` under ``root``, or null if it is unreadable."""
    read_fn = partial(_read_batches, storage.qualify_path(files_df.sparkSession, root))
    return files_df.mapInArrow(
        read_fn, StructType(list(files_df.schema)).add("content", "binary")
    )


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and base path, for use inside a task."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), root.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe=":/@"))


def _repartition_entries(entries: DataFrame, n_entries: int) -> DataFrame:
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(1, min(n_entries, parallelism), n_entries // FILES_PER_TASK)
    return entries.repartition(n_partitions, "path", "after")


def _is_safe_relative_path(path: str | None) -> bool:
    return bool(path) and not {"", ".", ".."} & set(path.split("/"))


def _read_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_store(root)

    def read_file(path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()
        except (OSError, pa.ArrowInvalid):
            return None

    for batch in batches:
        for offset in range(0, len(batch), FILES_PER_READ):
            chunk = batch.slice(offset, FILES_PER_READ)
            contents = [
                read_file(p) if _is_safe_relative_path(p) else None
                for p in chunk["path"].to_pylist()
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _store_batches(
    root: str, replace: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_store(root)
    for batch in batches:
        outcomes = [
            _store(file_system, base_path, path.as_py(), content.as_py(), replace)
            for path, content in zip(batch["path"], batch["content"])
        ]
        metadata_batch = batch.drop_columns("content")
        yield metadata_batch.append_column("outcome", pa.array(outcomes, pa.string()))


def _store(
    file_system: fs.FileSystem,
    base_path: str,
    path: str | None,
    content: bytes | None,
    replace: bool,
) -> str:
    if content is None or not _is_safe_relative_path(path):
        return "failed"
    target_path = f"{base_path}/{path}"
    folder = posixpath.dirname(target_path)
    try:
        if not replace and file_system.get_file_info(target_path).is_file:
            return "exists"
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, target_path)
    except (OSError, pa.ArrowInvalid):
        return "failed"
    return "written"


def _list_with_connector(folders_df: DataFrame, root: str) -> DataFrame:
    """List each folder's direct children as ``ENTRY_SCHEMA`` rows, using Spark's Hadoop config."""
    spark = folders_df.sparkSession
    jvm_spark = spark._jvm.org.apache.spark
    list_fn = new_java_object(spark, "FolderEntries")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    list_fn.configure(
        root.rstrip("/"), jvm_spark.util.SerializableConfiguration(hadoop_conf)
    )
    schema = spark._jsparkSession.parseDataType(
        StructType.fromDDL(CONNECTOR_ENTRY_SCHEMA).json()
    )
    entries_jdf = folders_df.select("path")._jdf.flatMap(
        list_fn, jvm_spark.sql.Encoders.row(schema)
    )
    is_hidden = col("name").startswith(".") | col("name").isin(*MARKER_FILE_NAMES)
    return (
        DataFrame(entries_jdf, spark)
        .filter(~is_hidden)
        .selectExpr(
            "folder || name || if(is_folder, '/', '') AS path",
            "if(is_folder, NULL, size_bytes) AS size_bytes",
            "timestamp_millis(modified_ms) AS modified_at",
            "if(is_folder, '', NULL) AS after",
            "string(NULL) AS until",
        )
    )


def _list_batches(
    root: str, pager: Pager | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, base_path = open_store(root)

    def list_folder(folder: str, name_range: NameRange) -> Iterator[tuple]:
        folder_path = f"{base_path.rstrip('/')}/{folder}"
        for item in (
            list_range(pager, folder_path, name_range)
            if pager
            else _list_local_entries(folder_path)
        ):
            if isinstance(item, NameRange):
                yield folder, None, None, *item
            elif (
                not item.name.startswith(".")
                and item.name.rstrip("/") not in MARKER_FILE_NAMES
            ):
                child_range = NameRange() if item.name.endswith("/") else (None, None)
                yield folder + item.name, item.size_bytes, item.modified_at, *child_range

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in list_folder(row["path"], NameRange(row["after"], row["until"]))
    )
    while rows := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=ENTRY_ARROW_SCHEMA)


def _stat_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stat the files that were listed without a size, dropping any that no longer exist."""
    file_system, base_path = open_store(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid()).cast(ENTRY_ARROW_SCHEMA)
        paths = batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
        file_infos = file_system.get_file_info(
            [f"{base_path}/{path}" for path in paths]
        )
        if rows := [
            (p, info.size, info.mtime, None, None)
            for p, info in zip(paths, file_infos)
            if info.is_file
        ]:
            yield pa.record_batch(list(zip(*rows)), schema=ENTRY_ARROW_SCHEMA)


def _list_local_entries(folder: str) -> Iterator[ListingEntry]:
    """Yield unordered names. Size and mtime need a stat per file, so are left to later tasks."""
    with os.scandir(folder) as entries:
        for entry in entries:
            yield ListingEntry(entry.name + "/" * entry.is_dir(follow_symlinks=False))
