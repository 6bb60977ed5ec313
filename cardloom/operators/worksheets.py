"""Spreadsheet rows (``row_id``, ``sheet_id``, ``cells``) in which every cell is text.

A worksheet's lowest ``row_id`` is its header. All worksheets are processed together, and none is
ever gathered in one task: only its header and its per-column facts are brought to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    forall,
    get,
    greatest,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cardloom.errors import MissingInputError
from cardloom.functions.values import null_if_empty
from cardloom.operators.cleaning import CELL_TYPES, cell_type_index
from cardloom.operators.joins import join_lookup
from cardloom.operators.ranking import add_running_totals
from cardloom.operators.scaling import min_max_scale
from cardloom.workspace import CheckpointedTable, stage

# Row ids are unique, so the ids that agree in all but these low bits are at most 4096 rows.
BLOCK_BITS = 12
TYPE_COUNT_COLUMNS = ("n_missing", "n_integer", "n_decimal", "n_text")


def select_sheets(rows: DataFrame, sheet_ids: Sequence[int]) -> DataFrame:
    """The rows of the requested worksheets, all of which must exist."""
    selected = rows.filter(col("sheet_id").isin(list(sheet_ids)))
    found = {row.sheet_id for row in selected.select("sheet_id").distinct().collect()}
    if absent := sorted(set(sheet_ids) - found):
        raise MissingInputError(f"Worksheet not found: {', '.join(map(str, absent))}")
    return selected


def extract_sheet_headers(rows: DataFrame) -> DataFrame:
    """Each worksheet's ``header_id`` and ``column_names``."""
    return rows.groupBy("sheet_id").agg(
        F.min("row_id").alias("header_id"),
        min_by("cells", "row_id").alias("column_names"),
    )


def align_rows_to_headers(
    rows: DataFrame, headers: CheckpointedTable | None = None
) -> DataFrame:
    """Give every row its ``column_names``, and ``cell_values`` cut or padded to their number.

    Empty cells become null. The header rows stay, marked by ``is_header``. Pass ``headers`` when
    :func:`sheet_headers` is already at hand; any further columns in it reach the rows too.
    """
    values = transform("column_names", lambda _, i: null_if_empty(get("cells", i)))
    return join_lookup(
        rows, headers or extract_sheet_headers(rows), ["sheet_id"], "inner"
    ).withColumns(
        {
            "is_header": col("row_id") == col("header_id"),
            "cell_values": values,
            "n_extra_cells": greatest(size("cells") - size("column_names"), lit(0)),
        }
    )


def promote_headers(rows: DataFrame) -> DataFrame:
    """The squared-off data rows, with ``row_no``: their place from 1 in their worksheet."""
    block = shiftright("row_id", BLOCK_BITS).alias("block")
    offsets = add_running_totals(
        rows.groupBy("sheet_id", block).count(), ["sheet_id"], ["block"], n=col("count")
    ).select("sheet_id", "block", (col("n_so_far") - col("count")).alias("n_before"))
    in_block = row_number().over(
        Window.partitionBy("sheet_id", "block").orderBy("row_id")
    )
    return (
        align_rows_to_headers(rows)
        .select("*", block)
        .join(stage(offsets).for_join(), ["sheet_id", "block"])
        .withColumn("row_no", col("n_before") + in_block - 1)
        .filter(~col("is_header"))
        .select(
            "sheet_id",
            "row_id",
            "row_no",
            "column_names",
            "cell_values",
            "n_extra_cells",
        )
    )


def profile_sheet_columns(squared: DataFrame) -> DataFrame:
    """For each header cell: its cells counted by type, the type that fits all, and their range.

    ``low`` and ``high`` are taken over the rows without a missing cell.
    """
    is_header = col("is_header")
    cell = col("cell")
    kind = col("kind")
    number = when(col("is_complete") & kind.isin(1, 2), _parse_number(cell))
    cells = squared.withColumn("is_complete", _is_complete()).select(
        "*", posexplode_outer("cell_values").alias("position", "cell")
    )
    # The header row counts for nothing, but keeps the columns of a worksheet without data.
    return (
        cells.filter(col("position").isNotNull())
        .withColumn("kind", when(~is_header, cell_type_index(cell)))
        .groupBy(
            "sheet_id",
            (col("position") + 1).alias("column_no"),
            get("column_names", "position").alias("column_name"),
        )
        .agg(
            *(
                count_if(kind == i).alias(name)
                for i, name in enumerate(TYPE_COUNT_COLUMNS)
            ),
            lit(list(CELL_TYPES))[zeroifnull(F.max(kind))].alias("inferred_type"),
            F.min(number).alias("low"),
            F.max(number).alias("high"),
        )
    )


def clean_and_scale_sheets(rows: DataFrame) -> DataFrame:
    """Drop incomplete and repeated rows, and bring the numeric columns to [0, 1].

    Each row holds its text cells in ``texts`` and its scaled numbers in ``numbers``, with nulls in
    each other's places. Header rows stay, marked by ``is_header``. Standardising first would change
    nothing, since min-max scaling undoes any shift and stretch.
    """
    headers = stage(extract_sheet_headers(rows))
    is_numeric = col("inferred_type").isin("bigint", "double").alias("is_numeric")
    facts = struct("column_no", is_numeric, "low", "high")
    # Layouts and headers go together: two joins in a row on one key could not split a long sheet.
    layouts = stage(
        profile_sheet_columns(align_rows_to_headers(rows, headers))
        .groupBy("sheet_id")
        .agg(sort_array(collect_list(facts)).alias("layout"))
        .join(headers.for_join(), "sheet_id")
    )

    texts = zip_with(
        "cell_values", "layout", lambda cell, c: when(~c["is_numeric"], cell)
    )
    numbers = zip_with(
        "cell_values",
        "layout",
        lambda cell, c: when(c["is_numeric"], _parse_number(cell)),
    )
    distinct = (
        align_rows_to_headers(rows, layouts)
        .filter(col("is_header") | _is_complete())
        .select(
            "sheet_id",
            "is_header",
            "row_id",
            texts.alias("texts"),
            numbers.alias("numbers"),
        )
        .groupBy("sheet_id", "is_header", "texts", "numbers")
        .agg(F.min("row_id").alias("row_id"))
    )
    scaled = zip_with(
        "numbers", "layout", lambda x, c: min_max_scale(x, c["low"], c["high"])
    )
    return join_lookup(distinct, layouts, ["sheet_id"], "inner").select(
        "sheet_id",
        "row_id",
        "is_header",
        "column_names",
        "texts",
        scaled.alias("numbers"),
    )


def to_sheet_rows(scaled: DataFrame) -> DataFrame:
    """The result of :func:`clean_and_scale_sheets` in the input's own form, headers included."""
    data = zip_with(
        "texts", "numbers", lambda text, x: coalesce(text, x.cast("string"))
    )
    cells = when(col("is_header"), col("column_names")).otherwise(data)
    return scaled.select("row_id", cells.alias("cells"), "sheet_id")


def to_cell_rows(scaled: DataFrame) -> DataFrame:
    """The result of :func:`clean_and_scale_sheets` with one row for each data cell."""
    cells = posexplode(arrays_zip("column_names", "texts", "numbers")).alias(
        "position", "cell"
    )
    return (
        scaled.filter(~col("is_header"))
        .select("sheet_id", "row_id", cells)
        .select(
            "sheet_id",
            "row_id",
            (col("position") + 1).alias("column_no"),
            col("cell.column_names").alias("column_name"),
            col("cell.texts").alias("text_value"),
            col("cell.numbers").alias("scaled_value"),
        )
    )


def _is_complete() -> Column:
    return forall("cell_values", lambda cell: cell.isNotNull())


def _parse_number(cell: Column) -> Column:
    """Adding zero folds -0.0 into 0.0."""
    return cell.try_cast("double") + 0.0
