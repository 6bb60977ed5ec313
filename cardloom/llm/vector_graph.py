"""A Vamana-style proximity graph index over one shard of vectors (Subramanya et al., 2019).

Points are inserted in batches of doubling size. A greedy search of the current graph finds each
point's candidate neighbours, and robust pruning drops a candidate when an already selected
neighbour is much closer to it, which keeps edges in diverse directions. Reverse edges accumulate
in spare slots, and an adjacency list is pruned again only when it overflows. All steps are
vectorized over batches of points.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

N_ENTRY_POINTS = 16
MAX_BATCH_SIZE = 256
# Each search step expands one point per this many beam slots.
BEAM_SLOTS_PER_EXPANSION = 16
# Vectors are gathered in chunks small enough to fit in the CPU cache.
MAX_GATHER_ELEMENTS = 1 << 16


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters: out-degree, beam width and pruning relaxation factor."""

    degree: int = 40
    build_beam: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency list of each vector, padding empty slots with ``len(vectors)``.

    The graph is built on unit vectors; norms are used only at search time, since a few high-norm
    vectors would otherwise attract all edges. A final edge links each vector to the next, so that
    every vector is reachable.
    """
    n, degree = len(vectors), settings.degree
    points = append_padding_row(normalize_vectors(vectors)[0])
    graph = np.full((n + 1, degree + degree // 2 + 1), n, np.int32)
    order = np.random.default_rng(0).permutation(n)
    n_inserted = 1
    while n_inserted < n:
        batch = order[n_inserted : n_inserted + min(n_inserted, MAX_BATCH_SIZE)]
        entry_points = order[: min(n_inserted, N_ENTRY_POINTS)]
        candidates = beam_search(
            points, graph, entry_points, points[batch], settings.build_beam
        )
        graph[batch, :degree] = robust_prune(points, batch, candidates, settings)
        _add_reverse_edges(points, graph, batch, settings)
        n_inserted += len(batch)

    overfull_nodes = np.flatnonzero(graph[:, degree] != n)
    for nodes in _iter_batches(overfull_nodes):
        graph[nodes, :degree] = robust_prune(points, nodes, graph[nodes], settings)
    graph = graph[:n, :degree]
    successors = (np.arange(n) + 1) % n
    successors[(graph == successors[:, None]).any(axis=1)] = n
    return np.column_stack([graph, successors]).astype(np.int32)


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the indices of each query's approximate top ``beam_width`` vectors by inner product.

    The search starts from the highest-norm vectors, which are the most frequent top matches, and
    from a few evenly spaced ones.
    """
    unit_vectors, log_norms = normalize_vectors(vectors)
    points = append_padding_row(
        unit_vectors * np.exp(log_norms - log_norms.max())[:, None]
    )
    evenly_spaced = np.linspace(0, len(vectors) - 1, N_ENTRY_POINTS).astype(np.int64)
    entry_points = np.union1d(np.argsort(-log_norms)[:beam_width], evenly_spaced)
    batches = (
        normalize_vectors(batch)[0].astype(np.float32)
        for batch in _iter_batches(queries)
    )
    return np.vstack(
        [
            beam_search(points, graph, entry_points, batch, beam_width)
            for batch in batches
        ]
    )


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Expand each query's best unexpanded points until its top ``beam_width`` are all expanded."""
    padding_id = len(points) - 1
    n_expansions = max(beam_width // BEAM_SLOTS_PER_EXPANSION, 1)
    visited = np.zeros((len(queries), len(points)), bool)
    results = np.full((len(queries), beam_width), padding_id, np.int32)
    active = np.arange(len(queries))
    beam = results.copy()
    scores = np.full(results.shape, -np.inf, np.float32)
    unexpanded_scores = scores.copy()
    candidates = np.broadcast_to(
        entry_points.astype(np.int32), (len(queries), len(entry_points))
    )
    while len(active):
        candidates = _visit_new_points(visited, active, candidates)
        new_scores = np.where(
            candidates == padding_id,
            -np.inf,
            _inner_products(points, candidates, queries[active]),
        )

        merged_scores = np.hstack([scores, new_scores])
        top_k = _top_k_indices(merged_scores, beam_width)
        beam = np.hstack([beam, candidates]).take(top_k)
        scores = merged_scores.take(top_k)
        unexpanded_scores = np.hstack([unexpanded_scores, new_scores]).take(top_k)

        is_active = unexpanded_scores.max(axis=1) > -np.inf
        if not is_active.all():
            results[active[~is_active]] = np.where(scores > -np.inf, beam, padding_id)[
                ~is_active
            ]
            active, beam = active[is_active], beam[is_active]
            scores = scores[is_active]
            unexpanded_scores = unexpanded_scores[is_active]
        to_expand = _top_k_indices(unexpanded_scores, n_expansions)
        candidates = graph[np.minimum(beam.take(to_expand), padding_id - 1)]
        candidates[unexpanded_scores.take(to_expand) == -np.inf] = padding_id
        candidates = candidates.reshape(len(active), n_expansions * graph.shape[1])
        unexpanded_scores.put(to_expand, -np.inf)
    return results


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``settings.degree`` neighbours for each node from its candidates.

    Each step selects the nearest remaining candidate, then drops the candidates that are at least
    ``alpha`` times closer to it than to the node.
    """
    padding_id = len(points) - 1
    offsets = points.take(candidates, axis=0) - points[nodes, None, :]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = gram.diagonal(axis1=1, axis2=2).copy()
    remaining_sq_dists = np.where(
        (candidates == padding_id) | (candidates == nodes[:, None]), np.inf, sq_dists
    )
    neighbours = np.full((len(nodes), settings.degree), padding_id, np.int32)
    rows = np.arange(len(nodes))
    for slot in range(settings.degree):
        nearest = remaining_sq_dists.argmin(axis=1)
        has_candidate = remaining_sq_dists[rows, nearest] < np.inf
        neighbours[has_candidate, slot] = candidates[rows, nearest][has_candidate]
        sq_dists_to_nearest = (
            sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest]
        )
        remaining_sq_dists[settings.alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
        remaining_sq_dists[rows, nearest] = np.inf
    return neighbours


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and log norms, without overflow for any finite non-zero vector."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (np.log(max_abs) + np.log(norms))[:, 0]


def append_padding_row(points: np.ndarray) -> np.ndarray:
    """Cast the points to float32 and append a row of zeros for empty slots to reference."""
    return np.pad(points.astype(np.float32), ((0, 1), (0, 0)))


def _iter_batches(
    rows: np.ndarray, batch_size: int = MAX_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of the ``k`` largest values in each row."""
    row_starts = np.arange(len(values))[:, None] * values.shape[1]
    return np.argpartition(values, -k, axis=1)[:, -k:] + row_starts


def _visit_new_points(
    visited: np.ndarray, active: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each query's unvisited candidates, deduplicated, and mark them as visited."""
    padding_id = visited.shape[1] - 1
    row_starts = active[:, None] * visited.shape[1]
    candidates = np.sort(
        np.maximum(
            candidates, visited.take(row_starts + candidates) * np.int32(padding_id)
        ),
        axis=1,
    )
    candidates = candidates[
        :, : max(np.count_nonzero(candidates.min(axis=0) < padding_id), 1)
    ]
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = padding_id
    visited.put(row_starts + candidates, True)
    return candidates


def _inner_products(
    points: np.ndarray, candidates: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    chunk_size = max(MAX_GATHER_ELEMENTS // (candidates.shape[1] * points.shape[1]), 1)
    chunks = zip(
        _iter_batches(candidates, chunk_size),
        _iter_batches(queries[:, :, None], chunk_size),
    )
    return np.vstack(
        [points.take(ids, axis=0) @ query_chunk for ids, query_chunk in chunks]
    )[:, :, 0]


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add each new point to its neighbours' adjacency lists, pruning the lists that overflow."""
    padding_id = len(points) - 1
    degree = settings.degree
    sources = graph[batch, :degree].ravel()
    targets = np.repeat(batch, degree)
    order = np.argsort(sources, kind="stable")[
        : np.count_nonzero(sources != padding_id)
    ]
    sources = sources[order]
    targets = np.append(targets[order], padding_id)
    nodes, starts, counts = np.unique(sources, return_index=True, return_counts=True)

    n_used = np.count_nonzero(graph[nodes] != padding_id, axis=1)
    has_capacity = n_used + counts <= graph.shape[1]
    to_append = np.flatnonzero(has_capacity.repeat(counts))
    graph[
        sources[to_append], (n_used - starts).repeat(counts)[to_append] + to_append
    ] = targets[to_append]

    by_count = np.argsort(counts, kind="stable")
    for chunk in _iter_batches(by_count[~has_capacity[by_count]]):
        slots = np.arange(counts[chunk].max())
        candidates = targets[
            np.where(slots < counts[chunk, None], starts[chunk, None] + slots, -1)
        ]
        full_nodes = nodes[chunk]
        pruned = robust_prune(
            points, full_nodes, np.hstack([graph[full_nodes], candidates]), settings
        )
        graph[full_nodes, :degree], graph[full_nodes, degree:] = pruned, padding_id
