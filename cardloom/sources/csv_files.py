"""Read and write CSV files with a header, preserving string values on a round trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    raise_error,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cardloom.errors import MalformedInputError
from cardloom.functions.values import column, make_unique_names
from cardloom.sources import storage
from cardloom.sources.csv_records import parse_cells, read_records

# The strings that pandas parses as missing values by default.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Cap the file size because multiline CSV is not splittable for most other readers.
ROWS_PER_FILE = 500_000
RECORD_NO = "_record_no"

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, folder: str, name: str, rows_per_file: int = ROWS_PER_FILE
) -> str:
    """Write or overwrite the ``<name>.csv`` folder and return its path. Nulls become empty cells."""
    path = storage.claim_output_path(df.sparkSession, folder, f"{name}.csv")
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, lineSep="\n")
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    missing_words: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read the output of :func:`write_csv`. Fails if a header or cell does not match ``schema``."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = read_csv_text(
        spark, path, parsed_schema.names, missing_words=missing_words
    )
    return raw_df.select(
        *(column(field.name).cast(field.dataType) for field in parsed_schema)
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    separator: str = ",",
    missing_words: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a CSV file or folder as string columns; empty cells and ``missing_words`` become null.

    Files of any size are read in parallel, even with multiline cells. The leading ``RECORD_NO``
    column numbers records from 1 across the files in name order. All headers must be identical and
    match ``columns`` if given; otherwise they supply the column names. A missing header or unclosed
    quote fails eagerly, while a record with the wrong number of cells fails when it is evaluated.
    """
    headers_df, records_df = read_records(spark, path, separator)
    cells = parse_cells(col("text"), separator).alias("cells")
    headers = [row.cells for row in headers_df.select(cells).distinct().take(2)]
    if len(headers) != 1:
        raise MalformedInputError(
            f"{path} has no header, or files with different ones: {headers}"
        )
    if columns and [name.lower() for name in columns] != [
        name.lower() for name in headers[0]
    ]:
        raise MalformedInputError(
            f"{path}: the header does not conform to {columns}: {headers[0]}"
        )
    column_names = columns or make_unique_names(
        name or f"_c{i}" for i, name in enumerate(headers[0])
    )

    error_message = concat(
        lit(f"{path} does not have {len(column_names)} cells in record "), "record_no"
    )
    normalized_cells = transform(
        "cells", lambda cell: when(~cell.isin("", *missing_words), cell)
    )
    validated_cells = when(
        size("cells") == len(column_names), normalized_cells
    ).otherwise(raise_error(error_message))
    # The explode blocks pushdown, so each record is parsed once however it is used downstream.
    parsed_df = records_df.select("record_no", cells).select(
        "record_no", explode(array(validated_cells))
    )
    cell_exprs = (f"col[{i}]" for i in range(len(column_names)))
    return parsed_df.selectExpr("record_no", *cell_exprs).toDF(RECORD_NO, *column_names)
