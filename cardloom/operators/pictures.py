"""Decode and resize JPEG and PNG images in a binary column using the JVM's built-in codecs."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, startswith, when

from cardloom.functions.java_udfs import call_java_udf

CHANNEL_MEANS = ("mean_red", "mean_green", "mean_blue")
DECODE_RESULT_TYPE = (
    "STRUCT<source_width: INT, source_height: INT, picture: BINARY, {}>".format(
        ", ".join(f"{name}: DOUBLE" for name in CHANNEL_MEANS)
    )
)
# Magic bytes and file extension patterns for each format.
FILE_SIGNATURES = {"jpeg": b"\xff\xd8\xff", "png": b"\x89PNG\r\n\x1a\n"}
EXTENSION_PATTERNS = {"jpeg": r"(?i)\.jpe?g\z", "png": r"(?i)\.png\z"}


def detect_format_from_content(content: Column) -> Column:
    """Return 'jpeg' or 'png' based on the magic bytes, or null for anything else."""
    return coalesce(
        *(
            when(startswith(content, lit(signature)), fmt)
            for fmt, signature in FILE_SIGNATURES.items()
        )
    )


def detect_format_from_name(file_name: Column) -> Column:
    """Return 'jpeg' or 'png' based on the case-insensitive extension, or null for any other."""
    return coalesce(
        *(
            when(file_name.rlike(pattern), fmt)
            for fmt, pattern in EXTENSION_PATTERNS.items()
        )
    )


def resized(
    spark: SparkSession, content: Column, width: int, height: int, output_format: Column
) -> Column:
    """Resize an image, returning a struct of its original size, new ``picture`` and channel means.

    The aspect ratio is not preserved. Resampling uses area averaging, which preserves the overall
    colour; transparency is ignored. Images of any size are read in strips to bound memory use.

    The struct is null if the content is null, truncated, corrupt or not a JPEG or PNG, and
    ``picture`` is null if ``output_format`` is null. A Java runtime without the codecs fails the
    job instead of returning null.
    """
    udf_args = (
        content,
        detect_format_from_content(content),
        output_format.cast("string"),
    )
    return call_java_udf(
        spark, "Pictures", DECODE_RESULT_TYPE, *udf_args, lit(width), lit(height)
    )


def decode_dimensions(spark: SparkSession, content: Column) -> Column:
    """Fully decode an image to get its ``source_width`` and ``source_height``, without resizing."""
    return resized(spark, content, 0, 0, lit(None))
