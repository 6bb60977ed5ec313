"""The daily spreadsheet cleaning job, with reports for header promotion and type inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators import worksheets
from cardloom.registry import job
from cardloom.sources.tables import read_table, write_table
from cardloom.workspace import checkpoint, resolve_output_folder


@job
def sheet_header_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each worksheet's header, order its rows and align ragged rows to the header width."""
    return worksheets.promote_headers(read_table(spark, data_dir, "sheet_rows"))


@job
def sheet_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each worksheet column from all of its cells."""
    aligned_df = worksheets.align_rows_to_headers(
        read_table(spark, data_dir, "sheet_rows")
    )
    return worksheets.profile_sheet_columns(aligned_df).drop("low", "high")


@job
def sheet_clean_scale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Drop each worksheet's incomplete and duplicate rows, and scale numeric columns to [0, 1].

    Writes ``processed_sheets`` partitioned by worksheet, with the header as the lowest ``row_id``.
    ``sheet_ids`` limits the job to those worksheets, which must exist; other partitions are kept.
    """
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    if sheet_ids is not None:
        sheet_rows_df = worksheets.select_sheets(sheet_rows_df, sheet_ids)
    scaled_df = checkpoint(worksheets.clean_and_scale_sheets(sheet_rows_df))
    write_table(
        worksheets.to_sheet_rows(scaled_df).repartitionByRange("sheet_id", "row_id"),
        resolve_output_folder(spark, out_dir),
        "processed_sheets",
        partition_by=["sheet_id"],
        keep_other_partitions=sheet_ids is not None,
    )
    return worksheets.to_cell_rows(scaled_df)
