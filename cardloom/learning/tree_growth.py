"""Train and evaluate any number of forests, on any number of rows, in a few shared Spark jobs.

Spark ML runs a job for each group of nodes and keeps every node on the driver. Here all forests
are trained jointly, in the two phases of PLANET (Panda et al., VLDB 2009):

1. While a node is large, its rows stay in their blocks. One aggregation per level builds class
   histograms for the open nodes of all trees, merges them across blocks, and chooses the splits.
2. The rows of small nodes are shuffled to bundles of nodes of bounded size, and the remaining
   levels are trained locally with no further shuffle.

Only the top levels of each tree pass through the Spark driver. A forest is a Parquet table of
pieces (top levels and subtrees), which are applied one at a time to each batch of rows being
scored. The per-row loops are in ``functions/Trees.java``.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit, pmod, xxhash64

from cardloom.functions.java_udfs import (
    map_partitions,
    new_java_object,
    get_serializable_hadoop_conf,
)
from cardloom.learning import tree_nodes
from cardloom.learning.examples import LARGE_PARTITION_ROWS, MAX_BINS, Examples
from cardloom.learning.recipes import CLASS_NO, VECTOR
from cardloom.learning.tree_nodes import LEAF, OPEN, PATH_BITS, ForestParams, Nodes
from cardloom.sources.tables import create_literal_df
from cardloom.workspace import checkpoint, resolve_output_folder

BLOCK_ROWS = 16_384
# A node with up to this many single-word rows is finished in one task, at 36 bytes per row.
SMALL_NODE_ROWS = 4_000_000
# Nodes in a bundle share their rows, but this limit counts each row once per node.
BUNDLE_ROWS = 50_000_000
TESTED_ROWS_PER_GROUP = 200_000
# Histogram batch limits per task: bytes of blocks, and number of nodes that share the same rows.
TALLIED_BYTES, TALLIED_NODES = 16 << 20, 16
POISSON_QUANTILE_BYTES = tree_nodes.POISSON_QUANTILES.tobytes()
HISTOGRAM_SCHEMA = "forest INT, node BIGINT, cells BINARY"
PACKED_ARRAYS_SCHEMA = "forest INT, arrays BINARY"
FOREST_PIECE_SCHEMA = "forest INT, part INT, root BIGINT, nodes BINARY, gains BINARY"
# A piece can be several megabytes, so Parquet must check the page size after every row.
PIECE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class ForestSize(NamedTuple):
    """A forest truncated to its first ``n_trees`` trees and to ``max_depth``."""

    n_trees: int
    max_depth: int


class TrainedForest(NamedTuple):
    """A reference to the folder that holds the pieces of one forest."""

    path: str
    n_pieces: int
    n_classes: int


class FeatureBins:
    """A value's bin is the number of ``edges`` below it. Rows are bit-packed into 64-bit words."""

    def __init__(self, spark: SparkSession, edges: Sequence[Sequence[float]]):
        self.edges = edges
        self.trees = new_java_object(spark, "Trees")
        self.widths = [len(feature_edges).bit_length() for feature_edges in edges]
        self.places = []
        end_bit = 0
        for width in self.widths:
            # Pad so that no bin crosses a word boundary or uses the sign bit.
            self.places.append(
                end_bit if end_bit % 64 + width < 64 else end_bit + -end_bit % 64
            )
            end_bit = self.places[-1] + width
        self.n_words = end_bit // 64 + 1
        self._store = get_serializable_hadoop_conf(spark)
        self.layout = self.trees.layout(
            _to_int64_bytes(self.places), _to_int64_bytes(self.widths)
        )

    def binning(self, block_rows: int) -> JavaObject:
        """Return the Java function that bins and packs vectors into blocks of ``block_rows``."""
        offsets = _to_int64_bytes(np.cumsum([0, *map(len, self.edges)]))
        edge_bytes = np.concatenate(self.edges).astype("<f8").tobytes()
        return self.trees.binning(self.layout, edge_bytes, offsets, block_rows)

    def forest(self, trained: TrainedForest, sizes: Sequence[ForestSize]) -> JavaObject:
        """Return a Java predictor for a forest trained on these bins, at each of the given sizes."""
        path, n_pieces, n_classes = trained
        return self.trees.forest(
            self.layout, path, self._store, n_pieces, n_classes, _to_int64_bytes(sizes)
        )


@dataclass(frozen=True, eq=False)
class Binned:
    """A binned dataset, stored as a DataFrame of packed row blocks."""

    blocks: DataFrame
    bins: FeatureBins
    n_rows: int

    @classmethod
    def of(cls, examples: Examples) -> "Binned":
        """Bin each feature by distinct value, or by quantiles of those if there are over ``n_bins``."""
        values_df = examples.values
        if examples.n_bins >= MAX_BINS:
            # Take the quantiles from a sample of the values to bound the size of the collected lists.
            with_counts_df = values_df.join(
                broadcast(values_df.groupBy("pos").count()), "pos"
            )
            values_df = with_counts_df.filter(
                pmod(xxhash64("value"), "count") < examples.n_bins
            )
        features = (
            values_df.groupBy("pos")
            .agg(collect_list("value").alias("values"))
            .toArrow()
        )
        edges = []
        for feature_values in features.sort_by("pos")["values"]:
            distinct = np.unique(feature_values.values.to_numpy())
            ranks = np.unique(
                np.arange(examples.n_bins) * len(distinct) // examples.n_bins
            )[1:]
            edges.append((distinct[ranks - 1] + distinct[ranks]) / 2)
        spark = examples.table.sparkSession
        n_rows = examples.n_rows
        bins = FeatureBins(spark, edges)
        # The table may have few input splits, and its blocks are much smaller but more compute-heavy.
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_rows // LARGE_PARTITION_ROWS
        )
        blocks_df = _build_binned_blocks(bins, examples.table, examples.key)
        if n_rows > BLOCK_ROWS:
            blocks_df = blocks_df.repartition(n_partitions)
        return cls(checkpoint(blocks_df), bins, n_rows)

    @classmethod
    def at(cls, bins: FeatureBins, rows: DataFrame, key: str, n_rows: int) -> "Binned":
        """Apply existing bins to rows that have ``VECTOR`` and ``CLASS_NO`` columns."""
        return cls(checkpoint(_build_binned_blocks(bins, rows, key)), bins, n_rows)


def grow(forests: Sequence[tuple[Binned, ForestParams]]) -> list[TrainedForest]:
    """Train the forests jointly and write them to the shared folder."""
    spark = forests[0][0].blocks.sparkSession
    top_levels = _grow_top_levels(forests)
    top_pieces = [
        (forest_id, -1, *piece)
        for forest_id, ((_, params), top) in enumerate(zip(forests, top_levels))
        for piece in _serialize_top_levels(top, params)
    ]
    pieces_df = _grow_subtrees(forests, top_levels).union(
        create_literal_df(spark, top_pieces, FOREST_PIECE_SCHEMA)
    )
    folder = resolve_output_folder(spark, None)
    writer = pieces_df.sortWithinPartitions("forest", "root").write.options(
        **PIECE_WRITE_OPTIONS
    )
    writer.parquet(folder, partitionBy="forest")
    n_pieces = [
        int(((top.features == OPEN) | (top.paths == 1)).sum()) for top in top_levels
    ]
    return [
        TrainedForest(
            f"{folder}/forest={forest_id}", n_pieces[forest_id], params.n_classes
        )
        for forest_id, (_, params) in enumerate(forests)
    ]


def count_correct(
    forests: Sequence[TrainedForest],
    test_sets: Sequence[tuple[Binned, Sequence[ForestSize]]],
) -> dict[tuple[int, ForestSize], int]:
    """Count the correctly classified test rows for each forest at each of its sizes.

    One traversal of the trees covers all sizes. A test set can have any number of rows, and is
    shuffled only once regardless of how many forests are evaluated on it.
    """
    forest_ids_by_dataset = defaultdict(list)
    block_dfs = []
    total_partitions = 0
    for forest_id, (dataset, _) in enumerate(test_sets):
        forest_ids_by_dataset[dataset].append(forest_id)
    for dataset, forest_ids in forest_ids_by_dataset.items():
        n_partitions = max(
            math.ceil(dataset.n_rows * dataset.bins.n_words / TESTED_ROWS_PER_GROUP), 1
        )
        partition_id = (pmod(F.hash("rows"), n_partitions) + total_partitions).alias(
            "part"
        )
        block_dfs.append(
            dataset.blocks.select(
                lit(_to_int64_bytes(forest_ids)).alias("forests"), "rows", partition_id
            )
        )
        total_partitions += n_partitions
    predictors = [
        dataset.bins.forest(trained, sizes)
        for trained, (dataset, sizes) in zip(forests, test_sets)
    ]
    counts_df = map_partitions(
        reduce(DataFrame.union, block_dfs).repartitionById(total_partitions, "part"),
        test_sets[0][0].bins.trees.testing(predictors),
        "forest BIGINT, cut INT, n_correct BIGINT",
    )
    totals = counts_df.groupBy("forest", "cut").sum("n_correct").collect()
    return {
        (forest_id, test_sets[forest_id][1][size_idx]): n_correct
        for forest_id, size_idx, n_correct in totals
    }


def _build_binned_blocks(bins: FeatureBins, rows: DataFrame, key: str) -> DataFrame:
    input_df = rows.select(
        xxhash64(key).alias("lot"), col(CLASS_NO).cast("int"), VECTOR
    )
    return map_partitions(input_df, bins.binning(BLOCK_ROWS), "rows BINARY")


def _open_node_sizes(dataset: Binned, top: Nodes) -> np.ndarray:
    """Return the row count of each open node, and 0 for all other nodes."""
    node_sizes = np.where(
        top.paths == 1, dataset.n_rows, top.counts.sum(axis=1, dtype=np.int64)
    )
    return node_sizes * (top.features == OPEN)


def _grow_top_levels(forests: Sequence[tuple[Binned, ForestParams]]) -> list[Nodes]:
    """Split nodes level by level until every open node is small enough for a single task."""
    top_levels = [Nodes.roots(params) for _, params in forests]
    while True:
        large_masks = [
            _open_node_sizes(dataset, top) * dataset.bins.n_words > SMALL_NODE_ROWS
            for (dataset, _), top in zip(forests, top_levels)
        ]
        if not any(mask.any() for mask in large_masks):
            return top_levels
        nodes_by_forest = [[top] for top in top_levels]
        for forest_id, packed_nodes in _split_level(
            forests, top_levels, large_masks
        ).collect():
            nodes_by_forest[forest_id].append(Nodes(*_unpack_arrays(packed_nodes)))
        top_levels = list(map(Nodes.joined, nodes_by_forest))


def _split_level(
    forests: Sequence[tuple[Binned, ForestParams]],
    top_levels: Sequence[Nodes],
    large: Sequence[np.ndarray],
) -> DataFrame:
    """Build per-task histograms for each large node, then merge them to choose its split."""
    params_by_forest = [params for _, params in forests]
    datasets = []
    bundles = []
    for forest_id, ((dataset, params), top) in enumerate(zip(forests, top_levels)):
        for region, indices in _group_open_nodes_by_region(top, params).items():
            node_ids = top.ids[indices][large[forest_id][indices]]
            for start in range(0, len(node_ids), TALLIED_NODES):
                datasets.append(dataset)
                bundles.append(
                    _build_java_bundle(
                        forest_id,
                        dataset,
                        params,
                        region,
                        node_ids[start:][:TALLIED_NODES],
                    )
                )

    def split_node(group: pa.Table) -> pa.Table:
        forest_id = group["forest"][0].as_py()
        node_ids = group["node"][:1].to_numpy()
        params = params_by_forest[forest_id]
        histograms = (
            _decode_histogram(cells.as_py(), params) for cells in group["cells"]
        )
        node = Nodes.fresh(node_ids, np.zeros((1, params.n_classes)), True)
        nodes = Nodes.joined(
            tree_nodes.split(node, params, *tree_nodes.merge_histograms(histograms))
        )
        return pa.table(
            {"forest": group["forest"][:1], "arrays": [_packed(nodes.arrays())]}
        )

    histogram_fn = datasets[0].bins.trees.tallying(
        bundles, POISSON_QUANTILE_BYTES, TALLIED_BYTES
    )
    histograms_df = map_partitions(
        _index_blocks_by_source(datasets), histogram_fn, HISTOGRAM_SCHEMA
    )
    return histograms_df.groupBy("forest", "node").applyInArrow(
        split_node, PACKED_ARRAYS_SCHEMA
    )


def _grow_subtrees(
    forests: Sequence[tuple[Binned, ForestParams]], top_levels: Sequence[Nodes]
) -> DataFrame:
    """Train the subtrees below the open nodes, and return them as ``FOREST_PIECE_SCHEMA`` rows.

    Nodes that cover the same rows share one copy of them.
    """
    spark = forests[0][0].blocks.sparkSession
    java_trees = forests[0][0].bins.trees
    node_sizes = [
        _open_node_sizes(dataset, top) for (dataset, _), top in zip(forests, top_levels)
    ]
    rows_per_core = (
        sum(sizes.sum() for sizes in node_sizes)
        // spark.sparkContext.defaultParallelism
        + 1
    )
    datasets, bundles = [], []
    for forest_id, ((dataset, params), top) in enumerate(zip(forests, top_levels)):
        for region, indices in _group_open_nodes_by_region(top, params).items():
            n_bundles = math.ceil(
                node_sizes[forest_id][indices].sum() / min(rows_per_core, BUNDLE_ROWS)
            )
            for node_ids in np.array_split(
                top.ids[indices], min(n_bundles, len(indices))
            ):
                datasets.append(dataset)
                bundles.append(
                    _build_java_bundle(forest_id, dataset, params, region, node_ids)
                )
    if not bundles:
        return create_literal_df(spark, [], FOREST_PIECE_SCHEMA)
    select_rows_fn = java_trees.picking(bundles, POISSON_QUANTILE_BYTES)
    bundle_rows_df = map_partitions(
        _index_blocks_by_source(datasets), select_rows_fn, "part INT, rows BINARY"
    )
    grow_fn = java_trees.growing(bundles, POISSON_QUANTILE_BYTES)
    return map_partitions(
        bundle_rows_df.repartitionById(len(bundles), "part"),
        grow_fn,
        FOREST_PIECE_SCHEMA,
    )


def _build_java_bundle(
    forest_id: int,
    dataset: Binned,
    params: ForestParams,
    region: Sequence[int],
    ids: np.ndarray,
) -> JavaObject:
    settings = [
        forest_id,
        params.max_depth,
        params.counted_depth,
        params.features_per_node,
    ]
    settings += [params.min_leaf, params.n_classes, params.impurity == "gini"]
    settings += [params.bootstrap, params.seed]
    return dataset.bins.trees.bundle(
        dataset.bins.layout, *map(_to_int64_bytes, (settings, region, ids))
    )


def _encode_splits(top: Nodes, params: ForestParams) -> np.ndarray:
    return np.where(
        top.features >= 0, top.cuts * params.n_features + top.features, LEAF
    )


def _group_open_nodes_by_region(
    top: Nodes, params: ForestParams
) -> dict[tuple[int, ...], list[int]]:
    """Group open node indices by the split conditions on their path from the root, in any order."""
    conditions = [()] * len(top.ids)
    regions = defaultdict(list)
    for index, split in enumerate(_encode_splits(top, params).tolist()):
        if split != LEAF:
            left = top.lefts[index]
            conditions[left], conditions[left + 1] = (*conditions[index], ~split), (
                *conditions[index],
                split,
            )
        elif top.features[index] == OPEN:
            regions[tuple(sorted(conditions[index]))].append(index)
    return regions


def _serialize_top_levels(
    top: Nodes, params: ForestParams
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield the root ID, nodes and feature gains of each tree's top levels.

    Class counts of open nodes are zeroed, because their subtrees vote instead.
    """
    counts = top.counts * (top.features != OPEN)[:, None]
    nodes = np.column_stack([_encode_splits(top, params), counts.astype(np.int32)])
    for root in top.ids[(top.paths == 1) & (top.features != OPEN)].tolist():
        node_indices = np.flatnonzero(top.ids >> PATH_BITS == root >> PATH_BITS)
        piece = np.append([root >> PATH_BITS, PATH_BITS, 0], nodes[node_indices])
        gains = tree_nodes.compute_feature_gains(top.take(node_indices), params)
        yield root, piece.astype("<i4").tobytes(), gains.astype("<f8").tobytes()


def _index_blocks_by_source(sources: Sequence[Binned]) -> DataFrame:
    """Union the blocks of each distinct source, tagged with all its indices in ``sources``."""
    indices_by_source = defaultdict(list)
    for index, source in enumerate(sources):
        indices_by_source[source].append(index)
    block_dfs = (
        source.blocks.select(lit(_to_int64_bytes(indices)).alias("parts"), "rows")
        for source, indices in indices_by_source.items()
    )
    return reduce(DataFrame.union, block_dfs)


def _decode_histogram(
    packed: bytes, params: ForestParams
) -> tuple[np.ndarray, np.ndarray]:
    splits, classes, counts = (
        np.frombuffer(packed, "<i4").reshape(-1, 3).T.astype(np.int64)
    )
    bins, features = np.divmod(splits, params.n_features)
    return (features * params.n_bins + bins) * params.n_classes + classes, counts


def _to_int64_bytes(values: Sequence) -> bytes:
    return np.array(values, "<i8").tobytes()


def _packed(arrays: Iterable[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def _unpack_arrays(content: bytes) -> list[np.ndarray]:
    stream, arrays = io.BytesIO(content), []
    while stream.tell() < len(content):
        arrays.append(np.load(stream))
    return arrays
