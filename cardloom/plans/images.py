"""Jobs that download card images and audit and repair the image store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, substring_index, when

from cardloom import schemas
from cardloom.cards import downloads, image_audits, image_repair
from cardloom.cards.image_paths import build_download_slots
from cardloom.cards.records import eligibility_rules
from cardloom.functions.values import default_if_null
from cardloom.operators.cleaning import filter_valid_rows
from cardloom.operators.joins import join_lookup, keep_unlisted
from cardloom.operators.pictures import detect_format_from_content
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.file_store import list_files, read_files
from cardloom.sources.tables import (
    create_literal_df,
    read_table,
    table_path,
    write_table,
    write_tables,
)
from cardloom.sources.versioned import VersionedTable
from cardloom.sources.web import UrlFetcher, http_get
from cardloom.workspace import checkpoint, resolve_output_folder, ensure_min_partitions

STORE_NAME = "images"


@job
def image_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size, URL and target path of every image to download."""
    return build_download_slots(read_table(spark, data_dir, "card_records"))


@job
def pending_image_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloads still pending on restart, with the results of previous attempts."""
    pending_df = downloads.get_pending_downloads(
        image_download_plan(spark, data_dir), read_table(spark, data_dir, "image_files")
    )
    requests_df = pending_df.select("path", "n_slots", "card_id", "url")
    return downloads.with_fetch_attempts(
        requests_df, read_table(spark, data_dir, "image_fetches")
    )


@job
def image_download_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine each download slot's outcome from recorded responses and report the totals.

    Writes ``download_log``, ``download_report`` and the listing ``updated_image_files``. Files
    fetched by previous runs into the same folder count as stored, so a restart skips them.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records_df = read_table(spark, data_dir, "card_records")
    listing_df = read_table(spark, data_dir, "image_files")
    fetched_table = VersionedTable(
        spark, f"{out_dir}/fetched_files", schemas.TABLE_SCHEMAS["image_files"]
    )
    if fetched_table.version() >= 0:
        listing_df = listing_df.union(keep_unlisted(fetched_table.read(), listing_df))

    responses_df = downloads.get_latest_successful_fetches(
        read_table(spark, data_dir, "image_fetches")
    )
    outcomes_df = downloads.with_slot_outcomes(
        build_download_slots(records_df), listing_df, responses_df, on="url"
    )
    outcomes_df = write_table(outcomes_df, out_dir, "download_log")
    new_files_df = downloads.fetched_files(outcomes_df)
    report_df, _, _ = run_together(
        spark,
        [
            lambda: _write_download_report(records_df, outcomes_df, out_dir),
            lambda: fetched_table.add(new_files_df),
            lambda: write_table(
                listing_df.union(new_files_df), out_dir, "updated_image_files"
            ),
        ],
    )
    return report_df


@job
def image_download_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    online: bool = False,
    get: UrlFetcher = http_get,
) -> DataFrame:
    """Download missing images, resize the oversized ones and write them as files.

    Responses are replayed from ``image_responses``, or fetched from the server if ``online`` is set.
    Images listed in an ``image_files`` table in ``data_dir`` are skipped. The rest are written to
    the ``images`` directory under ``out_dir`` and returned as read back from it. A restart fetches
    only the files still missing from that directory. Writes ``fetch_log`` with the reason for each
    failure, ``download_log``, ``download_report`` and the updated ``image_files``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    root = f"{out_dir}/{STORE_NAME}"
    records_df = read_table(spark, data_dir, "card_records")
    slots_df = checkpoint(build_download_slots(records_df))
    listing_df = create_literal_df(spark, [], schemas.TABLE_SCHEMAS["image_files"])
    if storage.exists(spark, table_path(data_dir, "image_files")):
        listing_df = checkpoint(read_table(spark, data_dir, "image_files"))
    required_df = downloads.get_pending_downloads(slots_df, listing_df).select(
        "path", "url", "image_size"
    )
    pending_df = required_df = checkpoint(ensure_min_partitions(required_df))
    if storage.exists(spark, root):
        existing_files_df = list_files(spark, root).drop("folder")
        pending_df = keep_unlisted(required_df, existing_files_df)
        listing_df = listing_df.union(keep_unlisted(existing_files_df, listing_df))

    if online:
        responses_df = downloads.fetch_from_server(pending_df, get)
    else:
        responses_df = downloads.fetch_from_recording(
            pending_df, read_table(spark, data_dir, "image_responses")
        )
    attempts_df = downloads.store_responses(responses_df, root)
    stored_df = attempts_df.filter(col("outcome") != downloads.FAILED)
    outcomes_df = downloads.with_slot_outcomes(
        slots_df, listing_df, stored_df, on="path"
    )
    outcomes_df = write_table(outcomes_df, out_dir, "download_log")
    updated_listing_df = listing_df.union(downloads.fetched_files(outcomes_df))
    write_tables({"fetch_log": attempts_df, "image_files": updated_listing_df}, out_dir)
    _write_download_report(records_df, outcomes_df, out_dir)

    content = col("content")
    is_oversized = col("image_size").isin(*downloads.OVERSIZED_IMAGE_SIZES)
    outcome = when(content.isNull(), downloads.FAILED).when(is_oversized, "resized")
    file_format = when(
        content.isNotNull(),
        default_if_null(detect_format_from_content(content), "other"),
    )
    return read_files(required_df, root).select(
        *required_df.columns,
        outcome.otherwise("copied").alias("outcome"),
        file_format.alias("file_format"),
        content.alias("file_bytes"),
    )


@job
def image_thumbnail_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize downloaded normal and large images to thumbnails, isolating corrupt files."""
    return downloads.resize_oversized_images(
        ensure_min_partitions(read_table(spark, data_dir, "image_bodies")), "image_id"
    )


@job
def image_store_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the ``images`` directory recursively and write the result to ``image_files``."""
    files_df = list_files(spark, f"{data_dir}/{STORE_NAME}")
    write_table(
        files_df.drop("folder"), resolve_output_folder(spark, out_dir), "image_files"
    )
    return files_df.select("path", "folder", "size_bytes")


@job
def image_store_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every file under ``images`` and flag empty, corrupt, misnamed and oversized ones.

    The download skips existing paths, so it would never replace these files. Their paths and
    verdicts are written to ``faulty_images``; no image file is modified.
    """
    audit_df = _audit_images(spark, f"{data_dir}/{STORE_NAME}")
    invalid_df = audit_df.filter(col("verdict") != "ok").select("path", "verdict")
    write_table(invalid_df, resolve_output_folder(spark, out_dir), "faulty_images")
    return audit_df.select(
        substring_index("path", "/", -1).alias("file_name"), "*"
    ).drop("path")


@job
def image_store_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
    online: bool = False,
    get: UrlFetcher = http_get,
) -> DataFrame:
    """Re-download the invalid images in a store and replace them atomically.

    The store is ``root``, which defaults to the ``images`` directory. Only files that fail the audit
    are fetched, from the recorded ``image_responses`` or, if ``online`` is set, from the server. A
    path always holds a complete old or new file, so the job is safe to interrupt and rerun.

    Returns every file as read back, with its verdicts before and after the repair. Files that are
    still invalid are written to ``unrepaired_images`` with the reason.
    """
    root = root or f"{data_dir}/{STORE_NAME}"
    urls_df = downloads.deduplicate_slots_by_path(
        image_download_plan(spark, data_dir)
    ).select("path", "url")
    audit_df = _audit_images(spark, root).selectExpr(
        "path", "verdict AS verdict_before"
    )
    files_df = ensure_min_partitions(
        checkpoint(join_lookup(audit_df, urls_df, ["path"]))
    )
    is_ok = col("verdict_before") == "ok"
    has_url = isnotnull("url")

    repairable_df = files_df.filter(~is_ok & has_url)
    if online:
        responses_df = downloads.fetch_from_server(repairable_df, get)
    else:
        responses_df = downloads.fetch_from_recording(
            repairable_df, read_table(spark, data_dir, "image_responses")
        )
    attempts_df = image_repair.replace_images(
        responses_df, root, "url", "verdict_before"
    )
    reloaded_df = read_files(attempts_df, root).withColumn(
        "size_bytes", length("content")
    )
    revalidated_df = checkpoint(
        image_audits.validate_images(reloaded_df, *attempts_df.columns[1:])
    )
    skipped_df = files_df.filter(is_ok | ~has_url).withColumns(
        {
            "outcome": when(is_ok, image_repair.KEPT).otherwise(downloads.FAILED),
            "reason": when(~is_ok, "no_url"),
            "verdict": col("verdict_before"),
        }
    )

    columns = *attempts_df.columns, col("verdict").alias("verdict_after")
    repair_log_df = revalidated_df.select(*columns).union(skipped_df.select(*columns))
    unrepaired_df = repair_log_df.filter("verdict_after != 'ok'").select(
        "path", "url", "verdict_after", "reason"
    )
    write_table(
        unrepaired_df, resolve_output_folder(spark, out_dir), "unrepaired_images"
    )
    return read_files(repair_log_df.drop("reason"), root).withColumnRenamed(
        "content", "file_bytes"
    )


@job
def image_path_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images stored under a path that the metadata job does not check."""
    return image_audits.find_path_mismatches(
        read_table(spark, data_dir, "card_records"),
        read_table(spark, data_dir, "image_files"),
    )


@job
def orphan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreferenced image files without deleting them."""
    return image_audits.find_orphan_files(
        read_table(spark, data_dir, "image_files"),
        read_table(spark, data_dir, "card_records"),
        read_table(spark, data_dir, "card_metadata"),
    )


@job
def image_coverage_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each set's artwork is stored, pending or unavailable."""
    return image_audits.compute_coverage_by_set(
        read_table(spark, data_dir, "card_records"),
        read_table(spark, data_dir, "image_files"),
    )


def _audit_images(spark: SparkSession, root: str) -> DataFrame:
    files_df = read_files(list_files(spark, root).select("path", "size_bytes"), root)
    return checkpoint(image_audits.validate_images(files_df))


def _write_download_report(
    records_df: DataFrame, outcomes_df: DataFrame, out_dir: str
) -> DataFrame:
    n_cards = filter_valid_rows(records_df, eligibility_rules()).count()
    return write_table(
        downloads.download_report(outcomes_df, n_cards), out_dir, "download_report"
    )
