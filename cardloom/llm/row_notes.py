"""Attach sparse row annotations to a table without shuffling the table.

Each row of a Parquet scan has an address made from its file path and row index. Annotations are
written to shared storage, partitioned by row range within a file (the ``stretch`` column), and a
later scan reads only the partitions for the ranges it covers. This works for any table size and
input split, and only the annotations are shuffled. Rows from other sources have no such address
and fall back to a join.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from cardloom.sources import storage
from cardloom.sources.file_store import open_store
from cardloom.workspace import checkpoint, resolve_output_folder

ROWS_PER_STRETCH = 1 << 16


def get_row_address(df: DataFrame) -> Column | None:
    """Return a (``stretch``, ``row``) struct column that identifies each row.

    Returns None unless ``df`` is a single Parquet scan with only filters and projections.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    file_path, row_index = (
        df.metadataColumn("_metadata")[name] for name in ("file_path", "row_index")
    )
    range_id = xxhash64(file_path, floor(row_index / ROWS_PER_STRETCH))
    return struct(range_id.alias("stretch"), row_index.alias("row"))


def attach_annotations(rows: DataFrame, annotations: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` from ``annotations``, matched on ``address``; unmatched rows get null.

    The address is either the result of :func:`get_row_address` or any non-null join key.
    """
    if getattr(rows.schema["address"].dataType, "names", None) != ["stretch", "row"]:
        return rows.join(checkpoint(annotations), "address", "left")
    spark = rows.sparkSession
    annotation_type = annotations.schema[name].dataType.toNullable()
    root = storage.qualify_path(spark, resolve_output_folder(spark, None))
    partitioned = annotations.select("address.*", col(name).alias("note")).repartition(
        "stretch"
    )
    partitioned.write.parquet(root, partitionBy="stretch")

    @arrow_udf(annotation_type)
    def lookup_annotations(addresses: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _lookup_annotation_batches(
            root, to_arrow_type(annotation_type), addresses
        )

    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    return rows.withColumn(name, lookup_annotations.asNondeterministic()("address"))


def _lookup_annotation_batches(
    root: str, annotation_type: pa.DataType, addresses: Iterator[pa.Array]
) -> Iterator:
    file_system, base_path = open_store(root)
    schema = pa.schema({"row": pa.int64(), "note": annotation_type})

    def read_partition(range_id: int) -> pa.Table:
        selector = fs.FileSelector(
            f"{base_path}/stretch={range_id}", allow_not_found=True
        )
        paths = [
            f.path
            for f in file_system.get_file_info(selector)
            if f.extension == "parquet"
        ]
        files = (pq.ParquetFile(path, filesystem=file_system) for path in paths)
        tables = [file.read(use_threads=False).cast(schema) for file in files]
        return pa.concat_tables([schema.empty_table(), *tables])

    cached_range_id = annotations = None
    for batch in addresses:
        range_ids, row_indices = batch.flatten()
        runs = pc.run_end_encode(range_ids)
        chunks = [pa.nulls(0, annotation_type)]
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for range_id, (start, end) in zip(runs.values.to_pylist(), bounds):
            if range_id != cached_range_id:
                cached_range_id = range_id
                annotations = read_partition(range_id).combine_chunks()
            chunks += (
                annotations["note"]
                .take(pc.index_in(row_indices[start:end], annotations["row"]))
                .chunks
            )
        yield pa.concat_arrays(chunks)
