"""A flat navigable graph over the unit vectors of one shard (Subramanya et al., 2019)."""

import numpy as np

# The search runs in float32, so accept scores within this tolerance below the threshold.
ROUNDING_MARGIN = 1e-4

_QUERIES_PER_BLOCK = 128
_VALUES_PER_GATHER = 2**20


def robust_prune(vectors: np.ndarray, max_degree: int, alpha: float) -> np.ndarray:
    """Build a boolean adjacency matrix with at most `max_degree` outgoing edges per vector.

    Each vector repeatedly links to its nearest candidate and prunes the candidates that are closer
    to that neighbour than to itself. This preserves long edges leaving tight clusters. A second
    pass fills unused slots with candidates that no selected neighbour is `alpha` times closer to.
    """
    vectors = vectors.astype(np.float32)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 1e-12))
    adjacency = np.zeros(distances.shape, bool)
    # Minimum distance from each vector's selected neighbours to each candidate.
    min_distances = np.full(distances.shape, np.inf, np.float32)
    np.fill_diagonal(min_distances, 0)
    out_degree = np.zeros(len(vectors), int)
    for factor in (1.0, alpha):
        rows = np.flatnonzero(out_degree < max_degree)
        while len(rows):
            candidate_distances = distances[rows]
            candidate_distances[factor * min_distances[rows] <= candidate_distances] = (
                np.inf
            )
            nearest = candidate_distances.argmin(axis=1)
            has_candidate = np.isfinite(
                candidate_distances[np.arange(len(rows)), nearest]
            )
            rows = rows[has_candidate]
            nearest = nearest[has_candidate]
            adjacency[rows, nearest] = True
            min_distances[rows] = np.minimum(min_distances[rows], distances[nearest])
            min_distances[rows, nearest] = 0
            out_degree[rows] += 1
            rows = rows[out_degree[rows] < max_degree]
    return adjacency


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-vector mask of matches with similarity of about `min_cosine` or more.

    Beam search starts at the medoid and expands the `beam` best visited vectors, treating edges as
    undirected. Every vector in range is also expanded, so the beam width does not cap the results.
    """
    vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    medoid = (vectors @ vectors.mean(axis=0)).argmax()
    neighbour_bits = np.packbits(
        np.pad(adjacency | adjacency.T, [(0, 0), (0, -len(adjacency) % 64)]), axis=1
    )
    neighbour_bits = np.ascontiguousarray(neighbour_bits).view(np.uint64)
    threshold, beam = min_cosine - ROUNDING_MARGIN, min(beam, len(vectors))

    def search_block(block: np.ndarray) -> np.ndarray:
        scores = np.full((len(block), len(vectors)), -np.inf, np.float32)
        scores[:, medoid] = block @ vectors[medoid]
        visited = np.isfinite(scores)
        frontier = visited.copy()
        while True:
            cutoff = np.minimum(
                np.partition(scores, -beam, axis=1)[:, -beam], threshold
            )
            query, node = np.nonzero(frontier & (scores >= cutoff[:, None]))
            if not len(query):
                return scores >= threshold
            frontier[query, node] = False
            active_queries, starts = np.unique(query, return_index=True)
            neighbours = np.bitwise_or.reduceat(neighbour_bits[node], starts).view(
                np.uint8
            )
            neighbours = np.unpackbits(neighbours, axis=1, count=len(vectors)).view(
                bool
            )
            row, node = np.nonzero(neighbours & ~visited[active_queries])
            query = active_queries[row]
            scores[query, node] = pair_cosine_similarities(block, vectors, query, node)
            visited[query, node] = frontier[query, node] = True

    starts = range(0, len(queries), _QUERIES_PER_BLOCK)
    return np.concatenate(
        [search_block(queries[i : i + _QUERIES_PER_BLOCK]) for i in starts]
    )


def pair_cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of `left[left_rows]` and `right[right_rows]`.

    Pairs are processed in chunks to bound memory use.
    """
    cosines = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_VALUES_PER_GATHER // left.shape[1], 1)
    for start in range(0, len(left_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return cosines
