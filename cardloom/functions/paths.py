"""Column expressions that build file names and paths from free text and URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    when,
)


def safe_name(name: Column, also_keep: str = "") -> Column:
    """Keep only letters, numbers, spaces, '_', '-' and ``also_keep``, then trim trailing spaces."""
    escaped_chars = "".join(rf"\x{{{ord(char):x}}}" for char in also_keep)
    return rtrim(regexp_replace(name, rf"[^\p{{L}}\p{{N}} _\-{escaped_chars}]", ""))


def url_extension(url: Column) -> Column:
    """Extract the file extension, from the last dot after the last slash up to any '?'.

    Returns '' if there is no dot after the last slash.
    """
    last_segment = substring_index(url, "/", -1)
    suffix = substring_index(substring_index(last_segment, ".", -1), "?", 1)
    return when(last_segment.contains("."), concat(lit("."), suffix)).when(
        url.isNotNull(), ""
    )


def file_path(root: str, folder: Column, file_name: Column) -> Column:
    """Build ``root/folder/file_name``, or ``root/file_name`` if the folder is empty."""
    slash = lit("/")
    folder_segment = replace(concat(slash, folder, slash), lit("//"), slash)
    return concat(lit(root), folder_segment, file_name)


def first_available_key(map_col: Column, preferred_keys: Sequence[str]) -> Column:
    """Return the first of ``preferred_keys`` with a non-empty value in the map, or null."""
    return coalesce(*(when(map_col[key] != "", key) for key in preferred_keys))
