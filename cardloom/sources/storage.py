"""Path utilities and small-file I/O for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cardloom.errors import UnmanagedOutputError, MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark an output path as managed by this library and return it.

    Ownership is recorded by a hidden marker next to the output. To avoid overwriting unrelated
    data, an existing path without a marker raises ``UnmanagedOutputError``.
    """
    path = f"{folder}/{name}"
    marker_path = f"{folder}/.{name}.cardloom"
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise UnmanagedOutputError(
                f"{path} is not an earlier output; choose another folder."
            )
        make_folder(spark, marker_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist.

    Intended for folders with few entries.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or folder is overwritten or appended to."""
    file_system, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode("utf-8")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    file_system, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
