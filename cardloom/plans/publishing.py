"""Daily jobs that split the raw records into train and test sets and publish them as plain text.

Both splits are updated atomically, as one release of the output folder (see ``sources.releases``).
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardloom.operators.cleaning import to_spreadsheet_cells
from cardloom.operators.splitting import TEST, TRAIN, random_split
from cardloom.plans.ingest import read_dump
from cardloom.registry import job
from cardloom.session import run_together
from cardloom.sources import storage
from cardloom.sources.csv_files import RECORD_NO, read_csv, read_csv_text, write_csv
from cardloom.sources.releases import resolve_release_folder, new_release
from cardloom.sources.tables import publish_tables, read_table, write_table
from cardloom.workspace import resolve_output_folder, ensure_min_partitions

# Record fields included in the published splits.
PUBLISHED_FIELDS = (
    "name",
    "type_line",
    "oracle_text",
    "cmc",
    "colors",
    "set_code",
    "collector_number",
    "rarity",
    "image_uris",
)
SPLIT_NAMES = (TRAIN, TEST)
BATCH_ROWS = 1_000


@job
def raw_split_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split all records 70/30, write both splits as CSV and publish each as its own table."""
    records_df = read_table(spark, data_dir, "card_records")
    return _split_and_publish(
        records_df, "card_id", resolve_output_folder(spark, out_dir)
    )


@job
def dump_to_publish_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily raw pipeline on a dump without IDs: ingest, number, split and publish it.

    A record's ``record_no`` is its position in ``card_dump.json`` and alone determines its split.
    Writes ``landed_records`` and the outputs of :func:`raw_split_publish`. If the dump is missing
    or truncated, the job fails before writing anything.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records_df = read_dump(spark, data_dir, may_number=True).drop("card_id")
    return _split_and_publish(
        write_table(records_df, out_dir, "landed_records"), "record_no", out_dir
    )


@job
def publish_sets(
    spark: SparkSession, data_dir: str, out_dir: str, key: str = "card_id"
) -> DataFrame:
    """Publish ``train.csv`` and ``test.csv`` as the tables ``raw_train`` and ``raw_test``.

    If either file is missing, neither table is modified.
    """
    schema = ", ".join(
        [f"{key} BIGINT", *(f"{name} STRING" for name in PUBLISHED_FIELDS)]
    )
    folder = resolve_release_folder(spark, data_dir, f"{TRAIN}.csv")
    paths = [
        storage.require_path(spark, f"{folder}/{name}.csv") for name in SPLIT_NAMES
    ]
    split_dfs = run_together(
        spark, [partial(read_csv, spark, path, schema, ()) for path in paths]
    )
    published_df = _publish_splits([df.fillna("") for df in split_dfs], "raw", out_dir)
    return published_df.select(key, "split", *PUBLISHED_FIELDS)


@job
def raw_csv_batch_upload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_path: str | None = None,
    test_path: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Read both raw splits from CSV and publish them together in numbered batches.

    The inputs default to ``train.csv`` and ``test.csv``. Each may be a single file of any size with
    multiline values. ``row_no`` is a record's 1-based position in its file, and each ``batch_no``
    covers up to ``batch_rows`` records. Missing-value markers are replaced with empty strings.

    The tables ``batched_train`` and ``batched_test`` are replaced atomically. A missing file, an
    unclosed quote, a malformed record or an interrupted run leaves both unchanged.
    """

    def read_with_batch_numbers(path: str) -> DataFrame:
        raw_df = read_csv_text(spark, path, ["card_id", *PUBLISHED_FIELDS])
        return raw_df.fillna("", list(PUBLISHED_FIELDS)).selectExpr(
            f"{RECORD_NO} AS row_no",
            f"({RECORD_NO} - 1) div {batch_rows} + 1 AS batch_no",
            "bigint(card_id)",
            *PUBLISHED_FIELDS,
        )

    folder = resolve_release_folder(spark, data_dir, f"{TRAIN}.csv")
    paths = [
        storage.require_path(spark, path_override or f"{folder}/{name}.csv")
        for name, path_override in zip(SPLIT_NAMES, (train_path, test_path))
    ]
    split_dfs = run_together(
        spark, [partial(read_with_batch_numbers, path) for path in paths]
    )
    return _publish_splits(split_dfs, "batched", resolve_output_folder(spark, out_dir))


def build_export_splits(records_df: DataFrame, key: str) -> list[DataFrame]:
    """Return one DataFrame per split in ``SPLIT_NAMES``: the key and the published fields as text."""
    selected_df = records_df.select(key, *PUBLISHED_FIELDS)
    formatted_df = to_spreadsheet_cells(
        ensure_min_partitions(random_split(selected_df, key)), keep=[key, "split"]
    )
    return [
        formatted_df.filter(col("split") == name).drop("split") for name in SPLIT_NAMES
    ]


def _split_and_publish(records_df: DataFrame, key: str, out_dir: str) -> DataFrame:
    spark = records_df.sparkSession
    named_splits = zip(build_export_splits(records_df, key), SPLIT_NAMES)
    with new_release(
        spark, out_dir, *(f"{name}.csv" for name in SPLIT_NAMES)
    ) as folder:
        run_together(
            spark, [partial(write_csv, df, folder, name) for df, name in named_splits]
        )
    return publish_sets(spark, folder, out_dir, key)


def _publish_splits(split_dfs: list[DataFrame], prefix: str, out_dir: str) -> DataFrame:
    """Publish the splits as ``<prefix>_train`` and ``<prefix>_test``, and return their union."""
    published_tables = publish_tables(
        {f"{prefix}_{name}": df for name, df in zip(SPLIT_NAMES, split_dfs)}, out_dir
    )
    tagged_dfs = (
        published_tables[f"{prefix}_{name}"].select(lit(name).alias("split"), "*")
        for name in SPLIT_NAMES
    )
    return reduce(DataFrame.union, tagged_dfs)
