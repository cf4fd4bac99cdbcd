"""NumPy distance and partitioning routines for the nearest-neighbour search.

A point is a row of numeric coordinates followed by the codes of its active indicators, sorted
by descending weight and zero-padded. The distance between two points is the sum of their squared
numeric differences and the weights of their unshared indicators. All distances here are squared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Relative tolerance that prevents floating-point error from pruning a true neighbour.
ROUNDING_MARGIN = 1e-10


@dataclass(frozen=True)
class Metric:
    """Squared Euclidean distance over numeric coordinates and indicator codes.

    `weights[code]` is an indicator's squared norm, ascending from 0. None means unit weights.
    """

    n_numeric: int
    n_codes: int
    weights: np.ndarray | None

    @property
    def width(self) -> int:
        return self.n_numeric + self.n_codes

    def weight(self, codes: np.ndarray) -> np.ndarray:
        return (
            (codes > 0).astype(float)
            if self.weights is None
            else self.weights.take(codes)
        )

    def parts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, : self.n_numeric], points[:, self.n_numeric :].astype(np.intp)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute row-wise distances, summing terms in ascending order so that ties are exact."""
        (a_numeric, a_codes), (b_numeric, b_codes) = self.parts(a), self.parts(b)
        matches = a_codes[:, :, None] == b_codes[:, None, :]
        unshared_codes = np.hstack(
            [a_codes * ~matches.any(axis=2), b_codes * ~matches.any(axis=1)]
        )
        terms = np.hstack(
            [np.square(a_numeric - b_numeric), self.weight(unshared_codes)]
        )
        return np.sort(terms, axis=1).cumsum(axis=1)[:, -1]

    def all_distances(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise distances between the rows of `a` and `b` with one matrix product.

        Also returns the squared norms of the rows of `a`, since rounding error scales with them.
        """
        centre = np.median(self.parts(b)[0], axis=0)
        shared_codes = np.intersect1d(self.parts(a)[1], self.parts(b)[1])

        def to_dense(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            numeric, codes = self.parts(points)
            indicators = (codes[:, :, None] == shared_codes).any(axis=1) * np.sqrt(
                self.weight(shared_codes)
            )
            sq_norms = np.square(numeric - centre).sum(axis=1) + self.weight(codes).sum(
                axis=1
            )
            return np.hstack([numeric - centre, indicators]), sq_norms

        (a_dense, a_sq_norms), (b_dense, b_sq_norms) = to_dense(a), to_dense(b)
        distances = a_dense @ (-2 * b_dense.T)
        distances += b_sq_norms
        distances += a_sq_norms[:, None]
        return distances, a_sq_norms

    def nearest(
        self,
        queries: np.ndarray,
        references: np.ndarray,
        k: int,
        radius: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's `k` nearest reference points within its radius.

        Returns query indices, reference indices and distances. Candidates are selected with a
        matrix product, then re-ranked by exact distance. Ties go to the lower reference index.
        """
        estimates, sq_norms = self.all_distances(queries, references)
        radius = np.broadcast_to(radius, len(queries))
        # Prune early: outside its home cell, a query rarely has any points within its radius.
        padded_radius = radius + ROUNDING_MARGIN * (radius + sq_norms)
        active_idx = np.flatnonzero(~(estimates.min(axis=1) > padded_radius))
        estimates = estimates[active_idx]
        kth = min(k, len(references)) - 1
        upper_bound = np.minimum(
            np.partition(estimates, kth, axis=1)[:, kth], radius[active_idx]
        )
        cutoff = upper_bound + ROUNDING_MARGIN * (
            np.abs(upper_bound) + sq_norms[active_idx]
        )
        active_pos, ref_idx = np.divmod(
            np.flatnonzero(~(estimates > cutoff[:, None])), len(references)
        )
        query_idx = active_idx[active_pos]

        distances = self.between(queries[query_idx], references[ref_idx])
        order = np.lexsort((ref_idx, distances, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[top_k], ref_idx[top_k], distances[top_k]

    def to_boxes(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each query to any point in each bounding box."""
        numeric, codes = self.parts(queries)
        low_codes = self.parts(low)[1]
        high_codes = self.parts(high)[1]
        # Nearby queries usually share indicators, so deduplicate the combinations first.
        codes, inverse_idx = np.unique(codes, axis=0, return_inverse=True)
        query_codes = codes[:, None, :, None]
        may_match = (low_codes[:, None, :] <= query_codes) & (
            query_codes <= high_codes[:, None, :]
        )
        query_only_weight = (
            self.weight(codes)[:, None, :] * ~may_match.any(axis=3)
        ).sum(axis=2)
        box_only_weight = (self.weight(low_codes) * ~may_match.any(axis=2)).sum(axis=2)
        lower_bound = (query_only_weight + box_only_weight)[inverse_idx]
        for values, axis_min, axis_max in zip(
            numeric.T[:, :, None], low.T.copy(), high.T.copy()
        ):
            lower_bound += np.square(
                values - np.minimum(np.maximum(values, axis_min), axis_max)
            )
        return lower_bound * (1 - ROUNDING_MARGIN)

    def cuts(
        self, sample: np.ndarray, max_rows: int, min_rows: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield splits that divide a sample into partitions of `min_rows` to about `max_rows`.

        All points start in partition 0. Split i (1-based) is (partition, axis, threshold) and
        moves that partition's points above the threshold to the new partition i.
        """
        pending, n_partitions = [(0, sample)], 1
        while pending:
            partition_id, points = pending.pop()
            if (
                len(points) <= max_rows
                or (split := self._best_cut(points, min_rows)) is None
            ):
                continue
            is_above = points[:, split[0]] > split[1]
            pending += [
                (partition_id, points[~is_above]),
                (n_partitions, points[is_above]),
            ]
            n_partitions += 1
            yield partition_id, *split

    def _best_cut(self, points: np.ndarray, min_rows: int) -> tuple[int, float] | None:
        """Find the axis and threshold that reduce variance most, favouring balanced splits."""
        n = len(points)
        sorted_coords = np.sort(points, axis=0)
        numeric, codes = self.parts(sorted_coords)
        n_below = np.arange(1, n)[:, None]
        n_above = n - n_below

        cum_deviation = np.cumsum(numeric - numeric.mean(axis=0), axis=0)[:-1]
        cum_weight = np.zeros(codes.shape)
        for axis, column in enumerate(codes.T):
            code_counts = np.searchsorted(column, column, "right") - np.searchsorted(
                column, column
            )
            cum_weight[:, axis] = np.cumsum(self.weight(column) * code_counts)
        gain = np.hstack(
            [
                np.square(cum_deviation) * n / (n_below * n_above),
                cum_weight[:-1] / n_below
                + (cum_weight[-1] - cum_weight[:-1]) / n_above
                - cum_weight[-1] / n,
            ]
        )
        is_valid = (sorted_coords[1:] > sorted_coords[:-1]) & (
            np.minimum(n_below, n_above) >= min_rows
        )
        if not is_valid.any():
            return None
        scores = np.where(is_valid, gain * np.sqrt(n_below * n_above), -np.inf)
        row, axis = np.unravel_index(scores.argmax(), scores.shape)
        return int(axis), float(sorted_coords[row, axis])


def assign_partitions(
    points: np.ndarray, splits: Iterable[tuple[int, int, float]]
) -> np.ndarray:
    """Apply the splits in order and return each point's partition id."""
    partition_ids = np.zeros(len(points), dtype=np.int64)
    for new_id, (parent_id, axis, threshold) in enumerate(splits, start=1):
        partition_ids[(partition_ids == parent_id) & (points[:, axis] > threshold)] = (
            new_id
        )
    return partition_ids
