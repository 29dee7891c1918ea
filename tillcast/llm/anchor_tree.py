"""A ball tree for assigning points to their nearest centroids (codebook entries) in bulk.

Implements the anchors hierarchy of Moore (2000), built middle-out: about sqrt(n) points become
anchors, the anchors are merged pairwise bottom-up, and each anchor's points are split recursively
in the same way. Every node caches the count and sum of its points.

During assignment, a node inherits its parent's candidate centroids and prunes those that cannot be
nearest to any of its points. If only one remains, it owns the node, and the cached statistics are
used instead of the points. Floating-point geometry is used only for pruning, with a tolerance.
Candidates remaining at a leaf are compared in exact integer arithmetic, so the result matches a
brute-force search.
"""

import math
from dataclasses import dataclass

import numpy as np

from tillcast.llm.words import sizes_to_offsets

_LEAF = -1
# Pruning tolerance relative to the largest coordinate, well above a distance's rounding error.
_MARGIN = 1e-9


def to_exact_integers(values: np.ndarray) -> np.ndarray:
    """Cast integral values to int64, or to Python ints if squared distances could overflow."""
    if np.abs(values).max(initial=0) < 2**30 / math.sqrt(values.shape[-1]):
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.vecdot(vectors, vectors))


def _grow_anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select anchors and return their pivots, their radii and each point's anchor index.

    The point farthest from its anchor becomes the next pivot. By the triangle inequality, a point
    can be reassigned only if its distance to its pivot exceeds half the distance from that pivot
    to the new one, so all other points are skipped.
    """
    pivots = [0]
    labels = np.zeros(len(points), np.intp)
    distances = _norms(points - points[0])
    while (
        len(pivots) ** 2 < len(points) and distances[farthest := distances.argmax()] > 0
    ):
        thresholds = _norms(points.take(pivots, 0) - points[farthest]) / 2
        (candidates,) = (distances > thresholds.take(labels)).nonzero()
        new_distances = _norms(points.take(candidates, 0) - points[farthest])
        is_closer = new_distances < distances[candidates]
        reassigned = candidates[is_closer]
        labels[reassigned], distances[reassigned] = (
            len(pivots),
            new_distances[is_closer],
        )
        pivots.append(farthest)
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, labels, distances)
    return points[pivots], radii, labels


def _agglomerate_balls(centres: np.ndarray, radii: np.ndarray) -> list[tuple[int, int]]:
    """Repeatedly merge the pair with the smallest enclosing ball, reusing the first one's index."""
    diameters = _norms(centres[:, None] - centres) + radii[:, None] + radii
    np.fill_diagonal(diameters, np.inf)
    merges = []
    for _ in range(len(radii) - 1):
        i, j = divmod(int(diameters.argmin()), len(radii))
        merges.append((i, j))
        radius = max(diameters[i, j] / 2, radii[i], radii[j])
        distance = diameters[i, j] - radii[i] - radii[j]
        if distance > 0:
            centres[i] += (centres[j] - centres[i]) * min(
                1, (radius - radii[i]) / distance
            )
        radii[i], radii[j] = radius, np.inf
        diameters[i] = diameters[:, i] = _norms(centres - centres[i]) + radii + radius
        diameters[j] = diameters[:, j] = diameters[i, i] = np.inf
    return merges


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - sizes_to_offsets(counts)[:-1], counts
    )


def _build_middle_out(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a point order that keeps nodes contiguous, and their starts, counts and children."""
    members = {0: np.arange(len(points))}
    children = [(_LEAF, _LEAF)]
    counts, stack = [len(points)], [0]
    while stack:
        node = stack.pop()
        if counts[node] <= leaf_size:
            continue
        pivots, radii, labels = _grow_anchors(points[members[node]])
        if len(pivots) == 1:
            continue
        rows = members.pop(node)
        subtrees = list(range(len(counts), len(counts) + len(pivots)))
        sizes = np.bincount(labels)
        members.update(
            zip(subtrees, np.split(rows[labels.argsort()], sizes.cumsum()[:-1]))
        )
        counts += sizes.tolist()
        children += [(_LEAF, _LEAF)] * len(subtrees)
        stack += subtrees
        *merges, (final_i, final_j) = _agglomerate_balls(pivots, radii)
        for i, j in merges:
            children.append((subtrees[i], subtrees[j]))
            counts.append(counts[subtrees[i]] + counts[subtrees[j]])
            subtrees[i] = len(counts) - 1
        children[node] = subtrees[final_i], subtrees[final_j]

    order = np.empty(len(points), np.intp)
    starts = [0] * len(counts)
    queue = [0]
    for node in queue:
        left, right = children[node]
        if left == _LEAF:
            order[starts[node] : starts[node] + counts[node]] = members[node]
        else:
            starts[left], starts[right] = starts[node], starts[node] + counts[left]
            queue += left, right
    return order, np.column_stack([starts, counts, children])


@dataclass(frozen=True)
class ClusterAssignment:
    """Centroid assignments for whole nodes (``balls``) and for the remaining ``points``."""

    balls: np.ndarray
    ball_entries: np.ndarray
    points: np.ndarray
    point_entries: np.ndarray


@dataclass(frozen=True)
class AnchorTree:
    """A ball tree in which node ``b`` holds ``counts[b]`` points from offset ``starts[b]``.

    Node 0 is the root. ``points[i]`` is the input point at index ``order[i]``.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> "AnchorTree":
        """Build a tree from a non-empty float array of points with integral coordinates."""
        order, nodes = _build_middle_out(points, leaf_size)
        points, (starts, counts) = points[order], nodes.T[:2]
        int_points = to_exact_integers(points)
        prefix_sums = np.concatenate([int_points[:1] * 0, int_points.cumsum(axis=0)])
        sums = prefix_sums[starts + counts] - prefix_sums[starts]
        centres = sums.astype(float) / counts[:, None]
        radii = [
            _norms(points[start : start + count] - centre).max()
            for start, count, centre in zip(starts.tolist(), counts.tolist(), centres)
        ]
        return cls(
            int_points, order, starts, counts, nodes[:, 2:], sums, np.array(radii)
        )

    def ownership(self, centroids: np.ndarray) -> ClusterAssignment:
        """Find each point's nearest centroid, breaking ties by lowest index."""
        coords = centroids.astype(float)
        pairwise_distances = _norms(coords[:, None] - coords)
        tol = _MARGIN * max(np.abs(coords).max(), np.abs(self.points).max())
        is_duplicate = np.tril((centroids[:, None] == centroids).all(axis=2), -1).any(
            axis=1
        )
        nodes = np.zeros(1, np.intp)
        candidates = ~is_duplicate[None]
        terminals = []
        while len(nodes):
            centres = self.sums[nodes].astype(float) / self.counts[nodes, None]
            distances = _norms(centres[:, None] - coords)
            radii = self.radii[nodes, None]
            best = np.where(candidates, distances, np.inf).argmin(axis=1)
            min_dist = np.take_along_axis(distances, best[:, None], axis=1)
            # Positive if the whole ball lies on the best centroid's side of the bisecting plane.
            bound = distances**2 - min_dist**2 - 2 * radii * pairwise_distances[best]
            candidates = candidates & (
                bound <= tol * (distances + min_dist + 2 * radii + tol)
            )
            is_terminal = (candidates.sum(axis=1) == 1) | (
                self.children[nodes, 0] == _LEAF
            )
            terminals.append((nodes[is_terminal], candidates[is_terminal]))
            nodes = self.children[nodes[~is_terminal]].ravel()
            candidates = candidates[~is_terminal].repeat(2, axis=0)

        nodes, candidates = map(np.concatenate, zip(*terminals))
        owned = candidates.sum(axis=1) == 1
        leaves = nodes[~owned]
        rows = _concat_ranges(self.starts[leaves], self.counts[leaves])
        point_candidates = candidates[~owned].repeat(self.counts[leaves], axis=0)
        labels = _find_nearest_entries(
            self.points.take(rows, 0), centroids, point_candidates
        )
        return ClusterAssignment(
            nodes[owned], candidates[owned].argmax(axis=1), rows, labels
        )

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of its assigned points, followed by their count."""
        assignment = self.ownership(centroids)
        sums = np.concatenate(
            [self.sums[assignment.balls], self.points.take(assignment.points, 0)]
        )
        counts = np.concatenate(
            [self.counts[assignment.balls], np.ones_like(assignment.points)]
        )
        labels = np.concatenate([assignment.ball_entries, assignment.point_entries])
        totals = np.zeros((sums.shape[1] + 1, len(centroids)), sums.dtype)
        for total, values in zip(totals, [*sums.T, counts]):
            np.add.at(total, labels, values)
        return totals.T

    def assign(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, in input order."""
        result = self.ownership(centroids)
        counts = self.counts[result.balls]
        labels = np.empty(len(self.points), np.intp)
        labels[_concat_ranges(self.starts[result.balls], counts)] = (
            result.ball_entries.repeat(counts)
        )
        labels[result.points] = result.point_entries
        inverse = self.order.argsort()
        return (
            labels[inverse],
            ((self.points - centroids[labels]) ** 2).sum(axis=1)[inverse],
        )


def _find_nearest_entries(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Find each point's nearest candidate in exact arithmetic, breaking ties by lowest index."""
    labels = np.full(len(points), -1)
    min_sq_dist = np.zeros(len(points), np.result_type(points, centroids))
    for index, centroid in enumerate(centroids):
        (rows,) = candidates[:, index].nonzero()
        diffs = points.take(rows, 0) - centroid
        sq_dist = np.vecdot(diffs, diffs)
        (closer,) = ((labels[rows] < 0) | (sq_dist < min_sq_dist[rows])).nonzero()
        labels[rows[closer]], min_sq_dist[rows[closer]] = index, sq_dist[closer]
    return labels
