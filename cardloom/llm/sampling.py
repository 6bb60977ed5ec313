"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

OVERSAMPLE_ROWS = 100


def hash_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest hashes of ``key``.

    A plain top-k would send ``max_rows`` rows from every partition to a single task. To avoid that,
    the input is first filtered to a hash range expected to hold about twice ``max_rows`` in total.
    """
    key_hash = xxhash64(key)
    n_rows = df.count()
    n_candidates = 2 * max_rows + OVERSAMPLE_ROWS
    if n_rows > n_candidates:
        df = df.filter(key_hash < 2**64 * n_candidates // n_rows - 2**63)
    return df.orderBy(key_hash, key).limit(max_rows)
