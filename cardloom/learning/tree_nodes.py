"""Level-wise training of many classification trees: build class histograms, then choose splits.

Features are given as bin indices. Histograms are additive across row blocks, so Spark can merge
them. All randomness comes from hashing the tree with a row key or a node path, so a tree does not
depend on the partitioning, the number of trees in the forest, or the maximum depth.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# A node id is the tree index followed by a path: 1 for the root, 2p and 2p + 1 for children of p.
PATH_BITS = 31
# Sentinel feature indices: the node is a leaf, or has not been evaluated for a split yet.
LEAF, OPEN = -1, -2
MIN_GAIN = 1e-9
# Bootstrap sample counts follow Poisson(1), capped at this exclusive upper bound.
MAX_BOOTSTRAP_COUNT = 16
POISSON_QUANTILES = np.searchsorted(
    np.cumsum(
        [2**16 / math.e / math.factorial(n) for n in range(MAX_BOOTSTRAP_COUNT - 1)]
    ),
    range(2**16),
).astype(np.uint8)


class ForestParams(NamedTuple):
    """Forest hyperparameters and the dimensions of the training data."""

    n_trees: int
    max_depth: int
    features_per_node: int
    min_leaf: int
    impurity: str
    bootstrap: bool
    seed: int
    n_features: int
    n_bins: int
    n_classes: int
    # Internal nodes keep their class counts down to this depth, so trees can be truncated there.
    counted_depth: int = -1


class RowBlock(NamedTuple):
    """A block of training rows: key hashes (``lots``), class indices and binned features."""

    lots: np.ndarray
    classes: np.ndarray
    bins: np.ndarray


class Visits(NamedTuple):
    """Row-to-node assignments: node index (``places``), row index and bootstrap count."""

    places: np.ndarray
    rows: np.ndarray
    draws: np.ndarray

    def moved(self, node_idx: np.ndarray) -> "Visits":
        """Reassign the rows to new nodes, dropping those with a negative node index."""
        valid_idx = np.flatnonzero(node_idx >= 0)
        return Visits(node_idx[valid_idx], self.rows[valid_idx], self.draws[valid_idx])


@dataclass(frozen=True)
class Nodes:
    """Nodes sorted by id. A row goes right if its split feature's bin is at least the threshold."""

    ids: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    counts: np.ndarray

    @classmethod
    def fresh(
        cls, ids: np.ndarray, counts: np.ndarray, is_open: np.ndarray | bool
    ) -> "Nodes":
        """Create unsplit nodes with the given class counts."""
        features = np.full(len(ids), np.where(is_open, OPEN, LEAF), np.int32)
        return cls(
            ids, features, np.zeros(len(ids), np.int32), counts.astype(np.float32)
        )

    @classmethod
    def roots(cls, params: ForestParams) -> "Nodes":
        """Create the root nodes of a forest, with class counts initialised to zero."""
        ids = np.arange(params.n_trees) << PATH_BITS | 1
        return cls.fresh(ids, np.zeros((params.n_trees, params.n_classes)), True)

    @classmethod
    def joined(cls, parts: Iterable["Nodes"]) -> "Nodes":
        """Concatenate nodes and deduplicate by id, preferring resolved nodes over open ones."""
        nodes = cls(*map(np.concatenate, zip(*(part.arrays() for part in parts))))
        order = np.argsort(2 * nodes.ids + (nodes.features == OPEN), kind="stable")
        return nodes.take(order[np.diff(nodes.ids[order], prepend=0) > 0])

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.ids, self.features, self.cuts, self.counts

    def take(self, node_idx: np.ndarray) -> "Nodes":
        return Nodes(*(array[node_idx] for array in self.arrays()))

    @cached_property
    def paths(self) -> np.ndarray:
        return self.ids & (1 << PATH_BITS) - 1

    @cached_property
    def lefts(self) -> np.ndarray:
        """The index of each node's left child; the right child is at the next index."""
        return np.searchsorted(self.ids, self.ids + self.paths)

    def goes_right(
        self, node_idx: np.ndarray, row_idx: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        return (
            bins.take(row_idx * bins.shape[1] + self.features[node_idx])
            >= self.cuts[node_idx]
        )

    def descend(
        self,
        node_idx: np.ndarray,
        row_idx: np.ndarray,
        bins: np.ndarray,
        n_levels: int = PATH_BITS,
    ) -> np.ndarray:
        """Return the node index each row reaches after descending at most ``n_levels`` levels."""
        node_idx, active = node_idx.copy(), np.flatnonzero(self.features[node_idx] >= 0)
        while n_levels and len(active):
            current = node_idx[active]
            node_idx[active] = children = self.lefts[current] + self.goes_right(
                current, row_idx[active], bins
            )
            active = active[self.features[children] >= 0]
            n_levels = n_levels - 1
        return node_idx


def route_rows(
    block: RowBlock, params: ForestParams, trees: Nodes, target_idx: np.ndarray
) -> Visits:
    """Route sampled rows down the trees. Returned node indices are positions in ``target_idx``."""
    root_ids = np.unique(trees.ids[target_idx] - trees.paths[target_idx] + 1)
    weights = np.ones((len(root_ids), len(block.lots)), np.uint8)
    if params.bootstrap:
        weights = POISSON_QUANTILES[
            _hash_pairs(params.seed, root_ids, block.lots).astype(np.uint16)
        ]
    tree_idx, row_idx = np.nonzero(weights)
    node_idx = trees.descend(
        np.searchsorted(trees.ids, root_ids)[tree_idx], row_idx, block.bins
    )
    return Visits(node_idx, row_idx, weights[tree_idx, row_idx]).moved(
        build_position_lookup(target_idx, trees)[node_idx]
    )


def build_position_lookup(target_idx: np.ndarray, nodes: Nodes) -> np.ndarray:
    """Map each node index to its position in ``target_idx``; absent nodes and -1 map to -1."""
    lookup = np.full(len(nodes.ids) + 1, -1)
    lookup[target_idx] = np.arange(len(target_idx))
    return lookup


def compute_histogram(
    block: RowBlock, params: ForestParams, nodes: Nodes, visits: Visits
) -> tuple[np.ndarray, ...]:
    """Return a sparse histogram: sorted flat (node, feature, bin, class) indices and their counts.

    Only the features sampled for a node are counted. Bin 0 is skipped, since it holds nearly all
    rows of an indicator feature; bin 0 of the first feature stores the node's totals instead.
    """
    n_nodes = len(nodes.ids)
    n_classes = params.n_classes
    cells_per_node = params.n_features * params.n_bins * n_classes
    classes = block.classes[visits.rows]
    hashes = _hash_pairs(~params.seed, nodes.ids, np.arange(params.n_features))
    is_sampled = hashes <= np.sort(hashes)[:, [params.features_per_node - 1]]

    bins = block.bins.take(visits.rows, axis=0) * is_sampled.take(visits.places, axis=0)
    nonzero_idx = np.flatnonzero(bins > 0)
    # Pack the bootstrap count into the low bits, so that a single plain sort groups equal cells.
    base_keys = (
        (visits.places - np.arange(len(bins))) * cells_per_node + classes
    ) * MAX_BOOTSTRAP_COUNT
    offsets = (nonzero_idx * params.n_bins + bins.take(nonzero_idx)) * (
        n_classes * MAX_BOOTSTRAP_COUNT
    )
    keys = np.sort(
        (base_keys + visits.draws)[nonzero_idx // params.n_features] + offsets
    )
    cells, counts = _sum_by_sorted_key(
        keys // MAX_BOOTSTRAP_COUNT, keys & MAX_BOOTSTRAP_COUNT - 1
    )

    total_cells = (
        np.arange(n_nodes)[:, None] * cells_per_node + np.arange(n_classes)
    ).ravel()
    totals = np.bincount(
        visits.places * n_classes + classes, visits.draws, len(total_cells)
    )
    return merge_histograms([(cells, counts), (total_cells, totals.astype(np.int64))])


def merge_histograms(
    histograms: Iterable[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Merge sparse histograms by summing the counts per cell."""
    cells, counts = map(np.concatenate, zip(*histograms))
    order = np.argsort(cells, kind="stable")
    return _sum_by_sorted_key(cells[order], counts[order])


def split(
    nodes: Nodes, params: ForestParams, cells: np.ndarray, counts: np.ndarray
) -> tuple[Nodes, ...]:
    """Choose the best splits from the merged histogram; return the nodes and their children.

    Ties go to the first feature and lowest threshold. A node with no gain becomes a leaf.
    """
    bin_keys = cells // params.n_classes
    is_new_bin = np.diff(bin_keys, prepend=-1) > 0
    histogram = np.zeros((params.n_classes, is_new_bin.sum() + 1))
    histogram[cells - bin_keys * params.n_classes, np.cumsum(is_new_bin)] = counts
    feature_keys = bin_keys[is_new_bin] // params.n_bins
    bins = bin_keys[is_new_bin] - feature_keys * params.n_bins
    node_idx = feature_keys // params.n_features
    totals = histogram[:, 1 + np.flatnonzero(bins == 0)]

    # Each counted bin is a candidate split: it and the higher bins of its feature go right.
    feature_ends = np.flatnonzero(np.diff(feature_keys, append=-1)) + 1
    feature_ends = feature_ends.repeat(np.diff(feature_ends, prepend=0))
    cum_counts = np.cumsum(histogram, axis=1)
    cum_sizes = cum_counts.sum(axis=0)
    n_right = cum_sizes[feature_ends] - cum_sizes[:-1]
    n_smaller = np.minimum(n_right, totals.sum(axis=0)[node_idx] - n_right)
    candidates = np.flatnonzero(n_smaller >= params.min_leaf)
    right = cum_counts.take(feature_ends[candidates], axis=1) - cum_counts.take(
        candidates, axis=1
    )
    candidate_nodes = node_idx[candidates]
    left = totals.take(candidate_nodes, axis=1) - right
    gains = (
        _weighted_purity(left, params)
        + _weighted_purity(right, params)
        - _weighted_purity(totals, params)[candidate_nodes]
    )

    best_gains = np.where(nodes.paths < 1 << params.max_depth, MIN_GAIN, np.inf)
    np.maximum.at(best_gains, candidate_nodes, gains)
    best = np.flatnonzero(gains == best_gains[candidate_nodes])
    best = best[np.diff(candidate_nodes[best], prepend=-1) > 0]
    parents = candidate_nodes[best]
    split_idx = candidates[best]
    resolved = Nodes.fresh(nodes.ids, totals.T, False)
    resolved.features[parents] = feature_keys[split_idx] - parents * params.n_features
    resolved.cuts[parents] = 1 + bins[split_idx - 1] * (
        feature_keys[split_idx - 1] == feature_keys[split_idx]
    )

    child_counts = np.stack([left.T[best], right.T[best]], axis=1).reshape(
        -1, params.n_classes
    )
    child_sizes = child_counts.sum(axis=1)
    under_max_depth = 2 * nodes.paths[parents] < 1 << params.max_depth
    is_open = (
        under_max_depth.repeat(2)
        & (child_sizes >= 2 * params.min_leaf)
        & (child_counts.max(axis=1) < child_sizes)
    )
    child_ids = ((nodes.ids + nodes.paths)[parents, None] + [0, 1]).ravel()
    return resolved, Nodes.fresh(child_ids, child_counts, is_open)


def compute_feature_gains(nodes: Nodes, params: ForestParams) -> np.ndarray:
    """Return the total impurity decrease per feature, weighted by row count."""
    parents = np.flatnonzero(nodes.features >= 0)
    purities = _weighted_purity(nodes.counts.T.astype(float), params)
    left_idx = nodes.lefts[parents]
    gains = np.maximum(
        purities[left_idx] + purities[left_idx + 1] - purities[parents], 0
    )
    return np.bincount(nodes.features[parents], gains, params.n_features)


def _weighted_purity(counts: np.ndarray, params: ForestParams) -> np.ndarray:
    """Return each column's negative impurity times its row count, up to a split-invariant term."""
    sizes = np.maximum(counts.sum(axis=0), 1)
    if params.impurity == "gini":
        return np.einsum("ij,ij->j", counts, counts) / sizes
    return np.einsum(
        "ij,ij->j", counts, np.log(np.maximum(counts, 1))
    ) - sizes * np.log(sizes)


def _sum_by_sorted_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    last_idx = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[: len(keys)])
    return keys[last_idx], np.diff(np.cumsum(values)[last_idx], prepend=0)


def _hash_pairs(seed: int, left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return a uniform 64-bit hash for every pair of keys, using the SplitMix64 finaliser."""
    hashes = np.array([[seed]]).astype(np.uint64)
    for keys in (left_keys[:, None], right_keys):
        hashes = hashes + keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> np.uint64(31)
    return hashes
