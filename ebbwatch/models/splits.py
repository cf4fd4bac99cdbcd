"""Histogram aggregation and split finding for one level of a decision tree.

Rows are passed as `bins` and `indicators`, the two arrays returned by `Binning.compact`. Splits
minimise the squared error of the target, which for a binary target also minimises Gini impurity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# A row matches a split if its bin for `feature` is at most `limit`, or if that indicator is 1.
# Matching rows go to `child + 1` and the rest to `child`. A leaf has limit -1 and is its own child.
SPLIT_FIELDS = [("feature", "<i4"), ("limit", "<i2"), ("child", "<i4")]
NODE_DTYPE = np.dtype(
    [*SPLIT_FIELDS, ("depth", "<i2"), ("weight", "<f8"), ("total", "<f8")]
)

# Nodes with at least this fraction of a block's rows use a boolean mask; smaller ones use indices.
_MASKED_SHARE = 1 / 4


def init_tree(depth: int = 0) -> np.ndarray:
    """Create a tree with a single leaf."""
    return np.array([(0, -1, 0, depth, 0, 0)], NODE_DTYPE)


def rows_of(
    tree: np.ndarray,
    leaves: np.ndarray,
    bins: np.ndarray,
    indicators: np.ndarray,
    mask: np.ndarray,
) -> Iterator[np.ndarray]:
    """Return the indices of the rows in `mask` that reach each of `leaves` in a small tree."""
    splits = tree[["feature", "limit", "child"]].tolist()
    required = set(leaves.tolist())
    for node, (_, threshold, child) in reversed(list(enumerate(splits))):
        if threshold >= 0 and (child in required or child + 1 in required):
            required.add(node)
    rows_by_node = {0: mask}
    for node in sorted(required):
        feature, threshold, child = splits[node]
        rows = rows_by_node.pop(node)
        if rows.dtype == bool and (
            threshold < 0 or np.count_nonzero(rows) < _MASKED_SHARE * len(rows)
        ):
            rows = rows.nonzero()[0]
        if threshold < 0:
            rows_by_node[node] = rows
            continue
        is_mask = rows.dtype == bool
        is_numeric = feature < len(bins)
        values = bins[feature] if is_numeric else indicators
        values = values if is_mask else values.take(rows, axis=-1)
        matches = values <= threshold if is_numeric else (values == feature).any(axis=0)
        for branch in required & {child, child + 1}:
            in_branch = matches if branch > child else ~matches
            rows_by_node[branch] = (
                rows & in_branch if is_mask else rows.compress(in_branch)
            )
    return map(rows_by_node.get, leaves.tolist())


def route_to_children(
    nodes: np.ndarray,
    node_idx: np.ndarray,
    bins: np.ndarray,
    indicators: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the child node for each of `rows`, given its current index `node_idx` in `nodes`."""
    feature = nodes["feature"].astype(np.intp)
    is_numeric = feature < len(bins)
    offsets = feature * is_numeric * bins.shape[1]
    matches = bins.take(offsets.take(node_idx) + rows) <= nodes["limit"].take(node_idx)
    non_numeric = np.flatnonzero((~is_numeric).take(node_idx))
    indicator = feature.astype(indicators.dtype).take(node_idx.take(non_numeric))
    matches[non_numeric] = (
        indicators.take(rows.take(non_numeric), axis=1) == indicator
    ).any(axis=0)
    return nodes["child"].astype(np.intp).take(node_idx) + matches


@dataclass(frozen=True)
class SplitRule:
    """Split search over `n_drawn` random features per node. `sizes` is the bin count per feature.

    Zero-gain splits can enable useful splits deeper down, so they are allowed unless `needs_gain`.
    """

    sizes: np.ndarray
    n_drawn: int
    max_depth: int
    min_leaf_rows: int
    needs_gain: bool = False

    def draw(self, n_nodes: int, rng: np.random.Generator | None = None) -> np.ndarray:
        """Sample each node's candidate features without replacement, in ascending order."""
        n_features = len(self.sizes)
        if self.n_drawn >= n_features:
            return np.broadcast_to(np.arange(n_features), (n_nodes, n_features))
        sampled = np.sort(rng.integers(n_features, size=(n_nodes, self.n_drawn)))
        while (is_duplicate := sampled[:, 1:] == sampled[:, :-1]).any():
            sampled[:, 1:][is_duplicate] = rng.integers(
                n_features, size=is_duplicate.sum()
            )
            sampled.sort()
        return sampled

    def sums(
        self,
        features: np.ndarray,
        bins: np.ndarray,
        indicators: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        stats: np.ndarray,
    ) -> np.ndarray:
        """Aggregate the `stats` of `rows` into histograms. See `node_sums` for their encoding.

        `node_idx` maps each row to its node in `features`. The result has one column per node,
        then one per (node, sampled feature, bin). Its two rows hold the weight and target sums.
        """
        (offsets, n_cells), n_nodes = self._cells(features), len(features)
        hist = np.zeros(n_cells, complex)
        np.add.at(hist, node_idx, stats)
        # Numeric features sort first, so the set of active rows can only shrink with each column.
        active = rows, node_idx, stats
        for feature, offset in zip(features.T[: len(bins)], offsets.T):
            if feature.min() >= len(bins):
                break
            if feature.max() >= len(bins):
                numeric_idx = np.flatnonzero((feature < len(bins)).take(active[1]))
                active = [array.take(numeric_idx, axis=-1) for array in active]
            if feature.min() == feature.max():
                bin_idx = bins[feature[0]].take(active[0])
            else:
                bin_idx = bins.take(
                    (feature * bins.shape[1]).take(active[1]) + active[0]
                )
            np.add.at(hist, offset.take(active[1]) + bin_idx, active[2])

        cell_lookup = np.zeros((n_nodes, len(self.sizes) + 1), np.int32)
        np.put_along_axis(cell_lookup, features, offsets, axis=1)
        node_offsets = node_idx * cell_lookup.shape[1]
        for indicator_idx in indicators:
            cells = cell_lookup.take(node_offsets + indicator_idx.take(rows))
            sampled_idx = np.flatnonzero(cells > 0)
            np.add.at(hist, cells.take(sampled_idx), stats.take(sampled_idx))
        return np.array([hist.real, hist.imag])

    def node_sums(
        self, bins: np.ndarray, indicators: np.ndarray, stats: np.ndarray
    ) -> np.ndarray:
        """Return one node's histogram: the total of its rows' `stats`, then the sum for each bin.

        Each row is encoded as `weight + 1j * weighted_target`, so one addition accumulates both.
        """
        *offsets, end = accumulate(self.sizes[: len(bins)].tolist(), initial=1)
        # Indicator padding accumulates in an extra trailing column, which is dropped.
        hist = np.zeros(self.sizes.sum() + 2, complex)
        hist[0] = stats.sum()
        for offset, idx in zip(
            offsets + [end - len(bins)] * len(indicators), [*bins, *indicators]
        ):
            np.add.at(hist[offset:], idx.astype(np.intp), stats)
        return hist[:-1]

    def split(
        self,
        tree: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        hist: np.ndarray,
    ) -> np.ndarray:
        """Return a copy of the tree with two new leaves for each of `nodes` that can be split.

        Ties are broken by lowest feature index, then by lowest threshold.
        """
        tree = tree.copy()
        n_nodes = len(nodes)
        offsets = self._cells(features)[0].ravel()
        tree["weight"][nodes], tree["total"][nodes] = hist[:, :n_nodes]
        cells = np.flatnonzero(hist[0, n_nodes:] > 0) + n_nodes
        feature_idx = offsets.searchsorted(cells, "right") - 1
        node_idx = feature_idx // features.shape[1]
        cumulative = np.cumulative_sum(
            hist.take(cells, axis=1), axis=1, include_initial=True
        )
        matched = cumulative[:, 1:] - cumulative.take(
            feature_idx.searchsorted(feature_idx), axis=1
        )
        unmatched = hist.take(node_idx, axis=1) - matched

        is_valid = np.minimum(matched[0], unmatched[0]) >= max(self.min_leaf_rows, 1)
        is_valid &= (tree["depth"][nodes] < self.max_depth).take(node_idx)
        squared_diff = np.square(matched[1] * unmatched[0] - unmatched[1] * matched[0])
        gain = is_valid * squared_diff / np.maximum(matched[0] * unmatched[0], 1)
        max_gain = np.zeros(n_nodes)
        np.maximum.at(max_gain, node_idx, gain)
        is_eligible = gain > 0 if self.needs_gain else is_valid
        best = np.flatnonzero(is_eligible & (gain == max_gain.take(node_idx)))
        best = best[np.diff(node_idx[best], prepend=-1) > 0]

        parents = nodes[node_idx[best]]
        children = init_tree().repeat(2 * len(best))
        children["child"] = len(tree) + np.arange(len(children))
        children["depth"] = tree["depth"][parents].repeat(2) + 1
        child_stats = np.stack([unmatched[:, best], matched[:, best]], axis=2)
        children["weight"], children["total"] = child_stats.reshape(2, len(children))
        tree["feature"][parents] = features.ravel()[feature_idx[best]]
        tree["limit"][parents] = cells[best] - offsets[feature_idx[best]]
        tree["child"][parents] = children["child"][::2]
        return np.concatenate([tree, children])

    def mixed_leaves(self, tree: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of impure nodes from `start` onwards that can still be split."""
        nodes = tree[start:]
        can_split = (nodes["depth"] < self.max_depth) & (
            nodes["weight"] >= 2 * self.min_leaf_rows
        )
        is_impure = (nodes["total"] > 0) & (nodes["total"] < nodes["weight"])
        return start + np.flatnonzero(can_split & is_impure)

    def _cells(self, features: np.ndarray) -> tuple[np.ndarray, int]:
        """Return each sampled feature's column offset in the histogram, and the column count."""
        sizes = self.sizes.take(features)
        ends = len(features) + sizes.cumsum().reshape(sizes.shape)
        return ends - sizes, ends[-1, -1]
