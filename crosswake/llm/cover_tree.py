"""Cover trees, one per block of vectors, and dual-tree maximum inner product search.

The bounds are from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import numpy as np

LEAF_SIZE = 64
MAX_CHILDREN = 8

_POINT_BATCH_SIZE = 2_048
# Widens every bound by more than the floating-point rounding error, so that ties are never pruned.
_ROUNDING_TOLERANCE = 1e-9


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def build_ball_cover(
    points: np.ndarray, max_centres: int, shrinkage: float = 0.0
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Cover points with balls; return the centre indices and each point's ball index and distance to its centre.

    Uses farthest-first traversal from the first point, stopping when the radius is at most ``shrinkage`` times its
    initial value or there are ``max_centres`` centres. Centres are therefore at least the covering radius apart.
    """
    distances = np.linalg.norm(points - points[0], axis=1)
    centres = [0]
    assignments = np.zeros(len(points), int)
    target_radius = distances.max() * shrinkage
    while len(centres) < max_centres and distances.max() > target_radius:
        centres.append(distances.argmax())
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return centres, assignments, distances


def inner_product_error_bound(
    norm: np.ndarray,
    radius: np.ndarray,
    other_norm: np.ndarray,
    other_radius: np.ndarray,
) -> np.ndarray:
    """Bound the difference between the inner product of points from two balls and that of their centres."""
    return (norm + radius) * (other_norm + other_radius) * (
        1 + _ROUNDING_TOLERANCE
    ) - norm * other_norm


class CoverTree:
    """A tree of nested balls. Node ``n`` covers ``size[n]`` points from index ``start[n]``; the first is its centre.

    Its ``n_children[n]`` children are numbered from ``first_child[n]``, and the first shares its centre. Children have
    at most half the parent's radius, unless the ``MAX_CHILDREN`` limit prevents it: in high dimensions, halving would
    put every point in its own child. Identical points are distributed round-robin.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        order = np.arange(len(points))
        distances = np.linalg.norm(points - points[0], axis=1)
        spans = [(0, len(points))]
        radii = []
        child_spans = []
        for start, size in spans:
            span = slice(start, start + size)
            radii.append(distances[span].max())
            first_child = len(spans)
            if size > LEAF_SIZE:
                centres, assignments, centre_distances = build_ball_cover(
                    points[order[span]], MAX_CHILDREN, shrinkage=0.5
                )
                if len(centres) == 1:
                    assignments = np.arange(size) % MAX_CHILDREN
                child_order = np.lexsort((centre_distances, assignments))
                order[span], distances[span] = (
                    order[span][child_order],
                    centre_distances[child_order],
                )
                sizes = np.bincount(assignments)
                spans += zip(start + np.cumsum(sizes) - sizes, sizes, strict=True)
            child_spans.append((first_child, len(spans) - first_child))

        self.order = order
        self.ids = ids[order]
        self.points = points[order]
        self.radius = np.array(radii)
        (self.start, self.size), (self.first_child, self.n_children) = (
            np.array(spans).T,
            np.array(child_spans).T,
        )
        self.centre = self.points[self.start]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return _concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points covered by the given nodes."""
        return _concat_ranges(self.start[nodes], self.size[nodes])


class DualTreeSearch:
    """Find the top ``k`` points of ``data`` by inner product for each query, excluding points with the query's id.

    After ``run``, row i of ``scores`` and ``ids`` holds the results for ``queries.ids[i]``, sorted by descending score
    and then ascending id. Unused slots score minus infinity. ``n_scored`` counts the pairs that were not pruned.

    ``known_kth`` holds each query's kth best score from other data, in the original query order. Lower scores are
    pruned from the search and omitted from the results.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        known_kth: np.ndarray | None = None,
    ) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.known_kth = (
            np.full(len(queries.ids), -np.inf)
            if known_kth is None
            else known_kth[queries.order]
        )
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.n_scored = 0

    def run(self) -> DualTreeSearch:
        """Traverse both trees, always expanding the side with the larger radius."""
        stack = [(0, np.zeros(1, int))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes, upper_bounds = self._prune(query_node, data_nodes)
            if not len(data_nodes):
                continue
            query_children = self.queries.children(np.array([query_node]))
            expand_mask = self.data.n_children[data_nodes] > 0
            if len(query_children):
                expand_mask &= (
                    self.data.radius[data_nodes] > self.queries.radius[query_node]
                )
            if expand_mask.any():
                stack.append(
                    (
                        query_node,
                        np.concatenate(
                            [
                                data_nodes[~expand_mask],
                                self.data.children(data_nodes[expand_mask]),
                            ]
                        ),
                    )
                )
            elif len(query_children):
                stack += [(child, data_nodes) for child in query_children]
            else:
                self._search_leaves(query_node, data_nodes, upper_bounds)
        return self

    def _kth_scores(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.known_kth[rows])

    def _prune(
        self, query_node: int, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the data nodes that can reach the query node's lowest kth score, and their score upper bounds."""
        queries, data = self.queries, self.data
        centre_scores = data.centre[data_nodes] @ queries.centre[query_node]
        slack = inner_product_error_bound(
            queries.norm[query_node],
            queries.radius[query_node],
            data.norm[data_nodes],
            data.radius[data_nodes],
        )

        # Any k + 1 points give a lower bound on every query's kth score; one of them may be the query itself.
        lower_bounds = centre_scores - slack
        order = np.argsort(-lower_bounds)
        cutoff = np.searchsorted(np.cumsum(data.size[data_nodes[order]]), self.k + 1)
        kth_lower_bound = (
            lower_bounds[order[cutoff]] if cutoff < len(data_nodes) else -np.inf
        )
        keep_mask = centre_scores + slack >= max(
            kth_lower_bound,
            self._kth_scores(queries.members(np.array([query_node]))).min(),
        )
        return data_nodes[keep_mask], (centre_scores + slack)[keep_mask]

    def _search_leaves(
        self, query_node: int, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves by descending upper bound until none can reach the query node's lowest kth score."""
        rows = self.queries.members(np.array([query_node]))
        order = np.argsort(-upper_bounds)
        leaves = leaves[order]
        upper_bounds = upper_bounds[order]
        batch_size = 4 * (self.k + 1)
        while len(leaves):
            n_leaves = (
                np.searchsorted(np.cumsum(self.data.size[leaves]), batch_size) + 1
            )
            self._score(rows, self.data.members(leaves[:n_leaves]))
            keep_mask = upper_bounds[n_leaves:] >= self._kth_scores(rows).min()
            leaves = leaves[n_leaves:][keep_mask]
            upper_bounds = upper_bounds[n_leaves:][keep_mask]
            batch_size = min(4 * batch_size, _POINT_BATCH_SIZE)

    def _score(self, rows: np.ndarray, data_indices: np.ndarray) -> None:
        scores = self.queries.points[rows] @ self.data.points[data_indices].T
        ids = self.data.ids[data_indices]
        self.n_scored += scores.size
        row, column = np.nonzero(scores >= self._kth_scores(rows)[:, None])
        non_self_mask = ids[column] != self.queries.ids[rows[row]]
        row = row[non_self_mask]
        column = column[non_self_mask]

        all_rows = np.concatenate([np.repeat(np.arange(len(rows)), self.k), row])
        all_scores = np.concatenate([self.scores[rows].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], np.arange(len(rows)))[:, None]
            + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
