"""Comparing the image folder with what the records and the metadata expect in it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    replace,
    when,
    zeroifnull,
)

from cardloom.cards.downloads import THUMBNAIL_HEIGHT, THUMBNAIL_WIDTH
from cardloom.cards.image_paths import (
    UNKNOWN_SET,
    build_download_slots,
    expected_image_paths,
)
from cardloom.cards.metadata import PATH_SEPARATOR
from cardloom.functions.lists import split_list
from cardloom.functions.values import default_if_null
from cardloom.operators.cleaning import first_failed_rule
from cardloom.operators.joins import flag_listed, keep_unlisted
from cardloom.operators.pictures import (
    detect_format_from_content,
    detect_format_from_name,
    decode_dimensions,
)


def find_path_mismatches(records: DataFrame, listing: DataFrame) -> DataFrame:
    """The slots whose download path the metadata never looks for."""
    slots = build_download_slots(
        records.withColumn("expected", expected_image_paths()), "expected"
    )
    # Position 0 is the download path; the card's expected paths follow it.
    paths = when(
        ~array_contains("expected", col("path")), array_prepend("expected", col("path"))
    )
    lookups = slots.select(
        "card_id", "face_no", posexplode(paths).alias("position", "path")
    )
    is_download = col("position") == 0
    is_stored = col("is_stored")
    return (
        flag_listed(lookups, listing)
        .groupBy("card_id", "face_no")
        .agg(
            F.max(when(is_download, col("path"))).alias("download_path"),
            bool_or(is_download & is_stored).alias("is_stored"),
            bool_or(~is_download & is_stored).alias("card_is_found"),
        )
    )


def find_orphan_files(
    listing: DataFrame, records: DataFrame, metadata: DataFrame
) -> DataFrame:
    """The files that neither a download slot nor a metadata row refers to."""
    named = split_list(replace("image_paths", lit("\\"), lit("/")), PATH_SEPARATOR)
    referred = (
        build_download_slots(records)
        .select("path")
        .union(metadata.select(explode(named)))
    )
    # A hot key on the right of an anti join cannot be split, so repeats are merged before it.
    return keep_unlisted(listing, referred.distinct()).select("path", "size_bytes")


def compute_coverage_by_set(records: DataFrame, listing: DataFrame) -> DataFrame:
    """For each set, how many image slots are stored, pending or not on offer."""
    # Every card with slots has exactly one numbered 0 or 1, which spares a distinct count.
    paths = (
        build_download_slots(records, "set_code")
        .groupBy(
            default_if_null(col("set_code"), UNKNOWN_SET).alias("set_code"), "path"
        )
        .agg(count_if(col("face_no") <= 1).alias("cards"), count("*").alias("slots"))
    )
    has_url = col("path").isNotNull()
    is_stored = col("size_bytes").isNotNull()

    def slots_where(condition: Column) -> Column:
        return F.sum(when(condition, col("slots")).otherwise(0))

    return (
        paths.join(listing.select("path", "size_bytes"), "path", "left")
        .groupBy("set_code")
        .agg(
            F.sum("cards").alias("n_cards"),
            F.sum("slots").alias("n_slots"),
            slots_where(~has_url).alias("n_no_url"),
            slots_where(is_stored).alias("n_stored"),
            slots_where(has_url & ~is_stored).alias("n_pending"),
            zeroifnull(F.sum("size_bytes")).alias("stored_bytes"),
            (slots_where(is_stored) / F.sum("slots")).alias("stored_share"),
        )
    )


def validate_images(files: DataFrame, *keep: str) -> DataFrame:
    """For each ``path`` and ``content``: what the file is, and the first fault found or 'ok'."""
    content = col("content")
    width = col("width")
    height = col("height")
    file_format = detect_format_from_content(content)
    rules = {
        "empty": col("size_bytes") > 0,
        "not_picture": content.isNull() | file_format.isNotNull(),
        "damaged": width.isNotNull(),
        "wrong_ending": detect_format_from_name(col("path")) == file_format,
        "wrong_size": (width == THUMBNAIL_WIDTH) & (height == THUMBNAIL_HEIGHT),
    }
    return (
        files.withColumn("picture", decode_dimensions(files.sparkSession, content))
        .selectExpr(
            "*", "picture.source_width AS width", "picture.source_height AS height"
        )
        .select(
            "path",
            "size_bytes",
            default_if_null(file_format, "other").alias("file_format"),
            width,
            height,
            default_if_null(first_failed_rule(rules), "ok").alias("verdict"),
            *keep,
        )
    )
