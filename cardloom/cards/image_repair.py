"""Replace invalid stored images with newly downloaded copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from cardloom.cards.downloads import FAILED, THUMBNAIL_HEIGHT, THUMBNAIL_WIDTH
from cardloom.operators.cleaning import first_failed_rule
from cardloom.operators.pictures import (
    detect_format_from_content,
    detect_format_from_name,
    resized,
)
from cardloom.sources.file_store import store_files
from cardloom.sources.web import HTTP_OK

KEPT = "kept"
COPIED = "copied"
CONVERTED = "converted"


def replace_images(responses: DataFrame, root: str, *keep: str) -> DataFrame:
    """Overwrite the file at each ``path`` with its response body, if valid, and return a log.

    The ``outcome`` is 'copied' for an image that already has thumbnail dimensions and matches the
    file extension, and 'converted' for any other valid image. Otherwise it is 'failed', with a
    ``reason``, and the file is unchanged. Each image is processed and written within a single task.
    """
    is_success = col("status") == HTTP_OK
    target_format = detect_format_from_name(col("path"))
    body = when(is_success & target_format.isNotNull(), col("content"))
    resize_result = resized(
        responses.sparkSession, body, THUMBNAIL_WIDTH, THUMBNAIL_HEIGHT, target_format
    )
    matches_target = (
        (detect_format_from_content(col("content")) == target_format)
        & (col("scaled.source_width") == THUMBNAIL_WIDTH)
        & (col("scaled.source_height") == THUMBNAIL_HEIGHT)
    )
    rules = {
        "no_answer": isnotnull("status"),
        "http_error": is_success,
        "no_content": isnotnull("content"),
        "unknown_ending": target_format.isNotNull(),
        "broken_picture": isnotnull("scaled"),
    }
    files_df = responses.withColumn("scaled", resize_result).select(
        "path",
        *keep,
        when(matches_target, col("content"))
        .otherwise(col("scaled.picture"))
        .alias("content"),
        when(matches_target, COPIED).otherwise(CONVERTED).alias("remedy"),
        first_failed_rule(rules).alias("reason"),
    )
    has_failed = col("outcome") == FAILED
    return store_files(files_df, root, replace=True).select(
        "path",
        *keep,
        when(has_failed, FAILED).otherwise(col("remedy")).alias("outcome"),
        when(has_failed, coalesce("reason", lit("not_storable"))).alias("reason"),
    )
