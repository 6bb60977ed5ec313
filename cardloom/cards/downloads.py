"""DataFrame transformations for image downloads: pending work, slot outcomes and thumbnails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardloom.cards.image_paths import IMAGE_SIZES
from cardloom.functions.times import utc_date, utc_hour
from cardloom.operators.cleaning import deduplicate_by_key, first_failed_rule
from cardloom.operators.joins import join_lookup, flag_listed, keep_unlisted
from cardloom.operators.pictures import CHANNEL_MEANS, detect_format_from_name, resized
from cardloom.operators.ranking import latest_per_key
from cardloom.sources.file_store import store_files
from cardloom.sources.web import HTTP_OK, UrlFetcher, fetch_urls, http_get
from cardloom.workspace import stage

# The dimensions of a 'small' image, and the larger sizes that are downscaled to match.
THUMBNAIL_WIDTH, THUMBNAIL_HEIGHT = 146, 204
OVERSIZED_IMAGE_SIZES = ("normal", "large")

NO_URL = "no_url"
SKIPPED = "skipped"
FETCHED = "fetched"
FAILED = "failed"
# Pending downloads are small in bytes but slow to process, so they need more partitions than
# their size would suggest.
TASKS_PER_CORE = 4
ANSWERS_PER_TASK = 5_000


def deduplicate_slots_by_path(slots: DataFrame) -> DataFrame:
    """Return the first slot for each download path; ``n_slots`` counts the slots sharing it."""
    first_slot = F.min(struct("card_id", "face_no", "url", "image_size"))
    return (
        slots.filter(col("url").isNotNull())
        .groupBy("path")
        .agg(count("*").alias("n_slots"), first_slot.alias("slot"))
        .select("path", "n_slots", "slot.*")
    )


def get_pending_downloads(slots: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the rows of :func:`deduplicate_slots_by_path` whose path is not stored yet."""
    return keep_unlisted(deduplicate_slots_by_path(slots), listing)


def with_fetch_attempts(pending: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the number of fetch attempts for each ``url`` and the status of the latest one."""
    attempts_df = fetches.select("fetch_id", "url", "fetched_at", "status").distinct()
    history_df = attempts_df.groupBy("url").agg(
        count("*").alias("n_attempts"),
        F.max(struct("fetched_at", "fetch_id", "status"))["status"].alias(
            "last_status"
        ),
    )
    return join_lookup(pending, history_df, ["url"]).withColumn(
        "n_attempts", zeroifnull("n_attempts")
    )


def get_latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``size_bytes`` and ``fetched_at`` of the latest successful fetch for each ``url``."""
    return (
        fetches.filter(col("status") == HTTP_OK)
        .groupBy("url")
        .agg(F.max(struct("fetched_at", "fetch_id", "size_bytes")).alias("answer"))
        .select("url", "answer.size_bytes", "answer.fetched_at")
    )


def fetch_from_server(pending: DataFrame, get: UrlFetcher = http_get) -> DataFrame:
    """Request each ``url`` and add the response ``status`` and ``content``."""
    n_partitions = pending.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    return fetch_urls(pending.repartition(n_partitions, "path"), get)


def fetch_from_recording(pending: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``status`` and ``content`` of the latest recorded response for each ``url``.

    Spark sizes join partitions by bytes, which would leave a few tasks with minutes of image
    decoding. For a large recording, the result is therefore repartitioned into many short tasks.
    """
    latest_responses = stage(
        latest_per_key(responses, ["url"], ["response_id"]).drop("response_id")
    )
    joined_df = join_lookup(pending, latest_responses, ["url"])
    if latest_responses.is_small:
        return joined_df
    min_partitions = (
        pending.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    )
    return joined_df.repartition(
        max(min_partitions, latest_responses.n_rows // ANSWERS_PER_TASK), "path"
    )


def store_responses(responses: DataFrame, root: str) -> DataFrame:
    """Write each response body to its ``path`` under ``root``, downscaling oversized images.

    A resized image is saved in the format given by its file extension. Each image is processed and
    written within a single task. Returns a log with the write ``outcome`` and any failure ``reason``.
    """
    is_oversized = col("image_size").isin(*OVERSIZED_IMAGE_SIZES)
    content = col("content")
    body = when(col("status") == HTTP_OK, content)
    target_format = detect_format_from_name(col("path"))
    thumbnail = _resize_to_thumbnail(
        responses, when(is_oversized & target_format.isNotNull(), body), target_format
    )["picture"]
    rules = {
        "no_answer": col("status").isNotNull(),
        "http_error": col("status") == HTTP_OK,
        "no_content": content.isNotNull(),
        "unknown_ending": ~is_oversized | target_format.isNotNull(),
        "broken_picture": col("file").isNotNull(),
    }
    files_df = responses.withColumn(
        "file", when(is_oversized, thumbnail).otherwise(body)
    ).select(
        "path",
        "url",
        col("status").alias("http_status"),
        col("file").alias("content"),
        length("file").cast("bigint").alias("size_bytes"),
        current_timestamp().alias("fetched_at"),
        first_failed_rule(rules).alias("reason"),
    )
    reason = when(col("outcome") == FAILED, coalesce("reason", lit("not_storable")))
    return store_files(files_df, root).withColumn("reason", reason)


def with_slot_outcomes(
    slots: DataFrame, listing: DataFrame, fetched: DataFrame, on: str
) -> DataFrame:
    """Add each slot's ``outcome``. ``fetched`` has one row per successfully fetched URL or path."""
    outcome = (
        when(col("is_stored"), SKIPPED)
        .when(col("fetched_at").isNotNull(), FETCHED)
        .otherwise(FAILED)
    )
    # Slots without a URL bypass the joins to avoid skew on the null join key.
    has_url = col("url").isNotNull()
    fetch_results_df = fetched.select(on, "size_bytes", "fetched_at")
    joined_df = join_lookup(
        flag_listed(slots.filter(has_url), listing), fetch_results_df, [on]
    )
    without_url_df = slots.filter(~has_url).withColumn("outcome", lit(NO_URL))
    with_url_df = joined_df.withColumn("outcome", outcome).drop("is_stored")
    return with_url_df.unionByName(without_url_df, allowMissingColumns=True)


def fetched_files(outcomes: DataFrame) -> DataFrame:
    """Return one file listing row for each newly fetched path."""
    latest_fetch = F.max(struct("fetched_at", "size_bytes"))
    return (
        outcomes.filter(col("outcome") == FETCHED)
        .groupBy("path")
        .agg(
            zeroifnull(latest_fetch["size_bytes"]).alias("size_bytes"),
            latest_fetch["fetched_at"].alias("modified_at"),
        )
    )


def download_report(outcomes: DataFrame, n_cards: int) -> DataFrame:
    """Aggregate slot outcomes into one row of totals. A skipped slot counts as a success."""
    outcome = col("outcome")
    succeeded = outcome.isin(SKIPPED, FETCHED)
    return outcomes.agg(
        lit(n_cards).cast("bigint").alias("n_cards"),
        count_if(succeeded).alias("n_succeeded"),
        count_if(outcome == SKIPPED).alias("n_skipped"),
        count_if(~succeeded).alias("n_failed"),
        *(
            count_if(succeeded & (col("image_size") == s)).alias(f"n_{s}")
            for s in IMAGE_SIZES
        ),
    )


def compute_hourly_progress(fetches: DataFrame) -> DataFrame:
    """Aggregate successes, timeouts, failures and bytes by UTC hour. Supports streaming input."""
    status = col("status")
    fetched_at = col("fetched_at")
    succeeded = status == HTTP_OK
    return (
        deduplicate_by_key(
            fetches.select("fetch_id", fetched_at, status, "size_bytes"), "fetch_id"
        )
        .groupBy(
            utc_date(fetched_at).alias("fetch_date"),
            utc_hour(fetched_at).alias("fetch_hour"),
        )
        .agg(
            count("*").alias("n_fetches"),
            count_if(succeeded).alias("n_succeeded"),
            count_if(status.isNull()).alias("n_timed_out"),
            count_if(~succeeded).alias("n_failed"),
            zeroifnull(F.sum(when(succeeded, col("size_bytes")))).alias(
                "succeeded_bytes"
            ),
        )
    )


def resize_oversized_images(images: DataFrame, *keep: Column | str) -> DataFrame:
    """Downscale oversized ``content`` and pass the rest through; mark failed resizes as 'failed'."""
    is_oversized = col("size_label").isin(*OVERSIZED_IMAGE_SIZES)
    content = col("content")
    resize_result = _resize_to_thumbnail(
        images, when(is_oversized, content), lit("png")
    )
    resized_image = col("result.picture")
    thumbnail = when(is_oversized, resized_image).otherwise(content)
    status = (
        when(thumbnail.isNull(), FAILED)
        .when(is_oversized, "resized")
        .otherwise("copied")
    )
    return images.withColumn("result", resize_result).select(
        *keep,
        status.alias("status"),
        thumbnail.alias("thumbnail"),
        when(resized_image.isNotNull(), THUMBNAIL_WIDTH).alias("width"),
        when(resized_image.isNotNull(), THUMBNAIL_HEIGHT).alias("height"),
        *(f"result.{name}" for name in CHANNEL_MEANS),
    )


def _resize_to_thumbnail(
    df: DataFrame, content: Column, target_format: Column
) -> Column:
    return resized(
        df.sparkSession, content, THUMBNAIL_WIDTH, THUMBNAIL_HEIGHT, target_format
    )
