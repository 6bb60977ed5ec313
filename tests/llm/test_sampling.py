from pyspark.sql.functions import xxhash64

from cardloom.llm.sampling import hash_sample


def test_hash_sample_returns_lowest_hashes_for_any_table_size(spark):
    for n_rows in (0, 30, 100_000):
        df = spark.range(n_rows)
        expected = df.orderBy(xxhash64("id")).take(50)
        assert hash_sample(df.repartition(5), "id", 50).collect() == expected
