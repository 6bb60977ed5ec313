"""Approximate nearest neighbour search by inner product, with one proximity graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Queries are batched into blocks; each task searches a few shards for one block and emits only the
top hits. The returned scores are exact because they are recomputed from the original vectors.

Every query searches every shard, so shards are as large as task memory allows. In a full shard, a
search visits less than 10% of the vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from cardloom.llm.text_arrays import lengths_to_offsets
from cardloom.llm.vector_graph import GraphSettings, build_graph, search_graph
from cardloom.workspace import checkpoint

SHARD_SCHEMA = (
    "shard INT, dimension INT, vectors ARRAY<DOUBLE>, edges ARRAY<INT>, "
    "vec_ids ARRAY<ARRAY<BIGINT>>"
)
HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
# Shard capacity in vectors and in total elements; the latter takes 256 MB of task memory.
SHARD_ROWS, SHARD_NUMBERS = 1 << 17, 1 << 25
# For parallelism, create up to SMALL_SHARDS shards before growing any past SMALL_SHARD_ROWS.
SMALL_SHARD_ROWS, SMALL_SHARDS = 1 << 13, 8
SEARCH_BEAM_WIDTH = 160
QUERIES_PER_BLOCK = 16_384
SHARDS_PER_TASK = 2


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index the valid ``vec_id`` and ``embedding`` rows, with one ``SHARD_SCHEMA`` row per graph.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate ids keep the lexicographically smallest vector. Identical vectors
    in a shard share one graph node, and each vector dimension gets separate graphs. Other columns
    are ignored. The index is a regular DataFrame that can be saved and reloaded.
    """
    valid_df = checkpoint(_filter_valid_embeddings(embeddings))
    n_rows, n_elements = valid_df.select(
        count("*"), zeroifnull(F.sum("dimension"))
    ).first()
    min_shards = min(n_rows / SMALL_SHARD_ROWS, SMALL_SHARDS)
    n_shards = ceil(max(1, min_shards, n_rows / shard_rows, n_elements / SHARD_NUMBERS))
    sharded_df = valid_df.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    )
    groups = sharded_df.repartitionById(n_shards, "shard").groupBy("shard", "dimension")
    return checkpoint(
        groups.applyInArrow(
            lambda table: _build_shard_index(table, settings), SHARD_SCHEMA
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM_WIDTH
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the schema and validation rules of :func:`build_index`. A query never matches its
    own id or a vector of another dimension, and returns all candidates if there are fewer than
    ``k``. Ranks start at 1, with ties broken by the smaller id. An empty index or query set returns
    no rows. ``beam`` is the beam width for a small shard; for larger shards it scales with the
    fourth root of the shard size.
    """
    queries = checkpoint(_filter_valid_embeddings(queries))
    n_blocks = max(1, ceil(queries.count() / QUERIES_PER_BLOCK))
    n_shard_groups = (
        index.select(F.max("shard")).first()[0] or 0
    ) // SHARDS_PER_TASK + 1

    query_blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    query_blocks = query_blocks.withColumn(
        "team", explode(sequence(lit(0), lit(n_shard_groups - 1)))
    )
    shard_groups = index.withColumn("team", col("shard") % n_shard_groups)
    shard_groups = shard_groups.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    # Search is CPU-bound, so each (query block, shard group) pair gets a task regardless of size.
    task_id = (col("block") * n_shard_groups + col("team")).cast("int")
    query_blocks, shard_groups = (
        df.withColumn("task", task_id)
        .repartitionById(n_blocks * n_shard_groups, "task")
        .groupBy("task")
        for df in (query_blocks, shard_groups)
    )
    search = partial(_search_shard_group, k, max(beam, k + 1))
    hits = query_blocks.cogroup(shard_groups).applyInArrow(
        lambda block, team: search(block, team), HIT_SCHEMA
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("bigint(vec_id)", "cast(embedding AS ARRAY<DOUBLE>)")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    df = df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return df.withColumn("dimension", size("embedding"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _build_shard_index(table: pa.Table, settings: GraphSettings) -> pa.Table:
    vectors, node_indices, duplicate_counts = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True, return_counts=True
    )
    ids = table["vec_id"].to_numpy()
    ids = ids[np.lexsort([ids, node_indices.ravel()])]
    list_columns = {
        "vectors": vectors.ravel(),
        "edges": build_graph(vectors, settings).ravel(),
        "vec_ids": pa.ListArray.from_arrays(
            lengths_to_offsets(duplicate_counts).astype(np.int32), ids
        ),
    }
    shard = table.select(["shard", "dimension"]).slice(0, 1)
    for name, values in list_columns.items():
        shard = shard.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return shard


def _search_shard_group(k: int, beam: int, block: pa.Table, team: pa.Table) -> pa.Table:
    hits = [[np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]]
    for shard in zip(
        team["dimension"], team["vectors"], team["edges"], team["vec_ids"]
    ):
        queries = block.filter(block["dimension"].to_numpy() == shard[0].as_py())
        if len(queries):
            hits += _search_shard(
                queries, *(field.values for field in shard[1:]), k, beam
            )
    top_hits = _top_k_hits(*map(np.concatenate, zip(*hits)), k)
    return pa.table(top_hits, names=["query_id", "vec_id", "score"])


def _search_shard(
    queries: pa.Table,
    vectors: pa.Array,
    edges: pa.Array,
    vec_ids: pa.ListArray,
    k: int,
    beam: int,
) -> Iterator[list[np.ndarray]]:
    """Yield each query's candidate hits, a superset of its top ``k`` found in this shard."""
    query_vectors = _to_embedding_matrix(queries)
    vectors, edges = (
        array.to_numpy().reshape(len(vec_ids), -1) for array in (vectors, edges)
    )
    ids = vec_ids.flatten().to_numpy()
    id_offsets = lengths_to_offsets(vec_ids.value_lengths().to_numpy())
    beam_scale = max(len(vectors) / SMALL_SHARD_ROWS, 1) ** 0.25
    candidates = search_graph(vectors, edges, query_vectors, ceil(beam * beam_scale))
    for query_id, query, nodes in zip(
        queries["vec_id"].to_numpy(), query_vectors, candidates
    ):
        nodes = nodes[nodes < len(vectors)]
        # Sum the products left to right so identical vectors get identical scores in every shard.
        scores = np.cumsum(vectors[nodes] * query, axis=1)[:, -1]
        top_indices = np.lexsort([ids[id_offsets[nodes]], -scores])[: k + 1]
        starts = id_offsets[nodes[top_indices]]
        ends = id_offsets[nodes[top_indices] + 1]
        # Expand each node to its ids, up to k + 1 minus the number of higher-ranked nodes.
        id_counts = np.minimum(ends - starts, k + 1 - np.arange(len(top_indices)))
        base_offsets = (starts + id_counts - id_counts.cumsum()).repeat(id_counts)
        hit_ids = ids[base_offsets + np.arange(len(base_offsets))]
        yield [
            np.full(len(hit_ids), query_id),
            hit_ids,
            scores[top_indices].repeat(id_counts),
        ]


def _top_k_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort([ids, -scores, query_ids])
    order = order[(query_ids != ids)[order]]
    sorted_query_ids = query_ids[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return [query_ids[order], ids[order], scores[order]]
