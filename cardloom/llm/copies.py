"""Number duplicate rows so that each copy can be partitioned independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from cardloom.operators.ranking import latest_per_key
from cardloom.workspace import stage

COPIES_PER_CHUNK = 1_000


def number_duplicates(df: DataFrame, row_key: Column) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows, identified by a non-null ``row_key``.

    Duplicates are counted and then regenerated from one representative, in chunks spread across
    tasks. They are never shuffled to a single partition, and the numbering is deterministic
    regardless of partitioning or task retries.
    """
    keyed = df.withColumns({"_identity": row_key, "copy": lit(0).cast("bigint")})
    duplicate_counts = stage(
        keyed.groupBy("_identity").agg(count("*").alias("_n")).filter("_n > 1")
    )
    if not duplicate_counts.n_rows:
        return keyed.drop("_identity")
    chunks = latest_per_key(
        keyed.join(duplicate_counts.for_join(), "_identity"), ["_identity"], ["_n"]
    )
    chunks = chunks.withColumn(
        "copy", expr(f"explode(sequence(0, _n - 1, {COPIES_PER_CHUNK}))")
    )
    copy_index = expr(
        f"explode(sequence(copy, least(copy + {COPIES_PER_CHUNK}, _n) - 1))"
    )
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    duplicates = (
        chunks.repartition(n_partitions, "_identity", "copy")
        .withColumn("copy", copy_index)
        .drop("_n")
    )
    unique_rows = keyed.join(duplicate_counts.for_join(), "_identity", "anti")
    return unique_rows.unionByName(duplicates).drop("_identity")
