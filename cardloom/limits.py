"""Limits on the data held by the Spark driver. Each can be raised through the session config."""

import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from cardloom.errors import HighCardinalityError


class Limit(NamedTuple):
    """An integer session config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit in effect for this session."""
        return int(spark.conf.get(self.setting, str(self.default)))

    def collect(self, df: DataFrame, description: str) -> list[Row]:
        """Collect ``df``, raising an error that names the config key if it exceeds the limit."""
        max_rows = self.of(df.sparkSession)
        rows = df.limit(max_rows + 1).collect()
        if len(rows) > max_rows:
            raise HighCardinalityError(
                f"There are over {max_rows} {description}; {self.setting} allows more."
            )
        return rows


# Exceeding either limit fails the job instead of silently dropping a class or a column.
CLASS_LIMIT = Limit("spark.cardloom.maxClasses", 1_000)
INDICATOR_COLUMN_LIMIT = Limit("spark.cardloom.maxIndicatorColumns", 5_000)

# Above these labelled row counts, training uses a stratified sample; all rows are still scored.
# By default only evolutionary search trials are sampled, since they train thousands of trees.
FIT_ROW_LIMIT = Limit("spark.cardloom.maxFitRows", sys.maxsize)
SEARCH_ROW_LIMIT = Limit("spark.cardloom.maxSearchRows", 5_000)

# Fully grown trees scale with their training data. Above this row count they are stored as a table.
IN_MEMORY_TREE_ROW_LIMIT = Limit("spark.cardloom.maxInMemoryTreeRows", 5_000)
