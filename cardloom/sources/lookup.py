"""A hash-bucketed table for looking up a few keys without a full scan.

Rows are written once, hash-partitioned by key into buckets of a fixed expected size. A lookup reads
only the buckets its keys hash to, so its cost scales with the number of keys, not the table size.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cardloom.functions.values import column
from cardloom.sources import storage
from cardloom.sources.releases import get_latest_release, new_release
from cardloom.workspace import stage

ROWS_PER_BUCKET = 20_000
LAYOUT_FILE = "lookup.json"


@dataclass(frozen=True)
class KeyedLookup:
    """A handle to a table stored in hash buckets."""

    path: str
    key: str
    schema: str
    n_buckets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        path: str,
        source: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> "KeyedLookup":
        """Bucket ``df`` under ``path``, or reuse an earlier run's buckets for the same ``source``.

        ``source`` is any string that changes when the table does, such as its fingerprint.
        """
        spark, schema = df.sparkSession, df.schema.toDDL()
        expected_layout = {
            "source": source,
            "key": key,
            "schema": schema,
            "size": rows_per_bucket,
        }
        if release_dir := get_latest_release(spark, path, LAYOUT_FILE):
            layout = json.loads(
                storage.read_text(spark, f"{release_dir}/{LAYOUT_FILE}")
            )
            if expected_layout.items() <= layout.items():
                return cls(f"{release_dir}/buckets", key, schema, layout["n_buckets"])

        n_buckets = df.count() // rows_per_bucket + 1
        # Add a null-key row to each bucket so that its folder always exists. Lookups never match it.
        bucketed_df = df.withColumn("_bucket", _bucket_id(key, n_buckets)).unionByName(
            spark.range(n_buckets).toDF("_bucket"), allowMissingColumns=True
        )
        with new_release(spark, path) as release_dir:
            bucketed_df.repartition("_bucket").write.parquet(
                f"{release_dir}/buckets", partitionBy="_bucket"
            )
            layout = json.dumps(expected_layout | {"n_buckets": n_buckets})
            storage.write_text(spark, f"{release_dir}/{LAYOUT_FILE}", layout)
        return cls(f"{release_dir}/buckets", key, schema, n_buckets)

    def scan(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the buckets that the keys hash to, without listing any other folder."""
        bucket_ids = (
            keys_df.select(_bucket_id(self.key, self.n_buckets)).distinct().collect()
        )
        bucket_paths = (
            f"{self.path}/_bucket={bucket_id}" for (bucket_id,) in bucket_ids
        )
        return keys_df.sparkSession.read.schema(self.schema).parquet(*bucket_paths)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which must use the same key name and type.

        The result is ready to join and carries a broadcast hint if it is small enough.
        """
        staged_keys = stage(keys_df.select(column(self.key)).distinct())
        return stage(
            self.scan(staged_keys.rows).join(staged_keys.for_join(), self.key, "semi")
        ).for_join()


def _bucket_id(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column(key)), lit(n_buckets))
