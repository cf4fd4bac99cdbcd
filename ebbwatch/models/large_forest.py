"""Gini trees for large training sets, with shuffle size at most linear in the row count.

Spark ML shuffles the statistics of every node from every partition. For an unpruned tree both
counts grow with the data, so the shuffle scales with their product. Here only the few large nodes
are split using histograms aggregated across partitions. The rows are then shuffled once, by tree
and node, and each group grows its subtree locally (Panda, Herbach, Basu and Bayardo, "PLANET",
2009).

A shallow tree has few nodes regardless of the row count, so it is grown without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark import RDD

from ebbwatch.models.base import TrainingData
from ebbwatch.models.binning import binned_blocks
from ebbwatch.models.row_blocks import sum_arrays
from ebbwatch.models.splits import SplitRule, rows_of, init_tree, route_to_children
from ebbwatch.models.tree_scorer import TreeScorer, gain_importances, serialize_tree

# Per-task limits: rows in a locally grown subtree, and histogram cells held in memory at once.
MAX_BRANCH_ROWS, MAX_CELLS = 500_000, 2_000_000

# Trees are grown in batches sized to this limit on their combined row count.
MAX_SHUFFLED_ROWS = 120_000_000

# Trees up to this depth use aggregated histograms only, with about this many cells per pass.
SHALLOW_DEPTH, MAX_PASS_CELLS = 12, 500_000

# Blocks concatenated before routing through a tree, to amortise the per-node overhead.
_JOINED_BLOCKS = 5

# Lookup table from a 16-bit random value to a row's Poisson count in a bootstrap sample.
_POISSON_THRESHOLDS = np.cumsum(
    [2**16 / math.e / math.factorial(count) for count in range(8)]
).round()
_POISSON_COUNTS = np.arange(9, dtype=np.int8).repeat(
    np.diff([0, *map(int, _POISSON_THRESHOLDS), 2**16])
)


def fit_gini_trees(
    data: TrainingData,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    n_bins: int,
    max_features: int,
    seed: int,
) -> TreeScorer:
    """Fit trees on `max_features` per split. As in Spark ML, a single tree is not bootstrapped."""
    return fit_nested_trees(
        data, n_trees, [max_depth], min_leaf_rows, n_bins, max_features, seed
    )[0]


def fit_nested_trees(
    data: TrainingData,
    n_trees: int,
    depths: Sequence[int],
    min_leaf_rows: int,
    n_bins: int,
    max_features: int,
    seed: int,
) -> list[TreeScorer]:
    """Fit one forest per depth limit.

    A limit does not affect the splits above it, so the trees are grown once and then truncated.
    """
    n_rows = data.n_rows
    forests = [[] for _ in depths]
    max_subtree_rows = min(MAX_BRANCH_ROWS, n_rows // 2, n_rows * n_trees // 16)
    n_batches = (
        1
        if max(depths) <= SHALLOW_DEPTH
        else math.ceil(n_rows * n_trees / MAX_SHUFFLED_ROWS)
    )
    with binned_blocks(data, n_bins) as (binning, blocks):
        rule = SplitRule(
            np.diff(binning.starts), max_features, max(depths), min_leaf_rows
        )
        sampling_args = (seed % 2**64, n_trees > 1)
        importances = np.zeros((len(depths), len(rule.sizes)))
        for tree_ids in batched(range(n_trees), math.ceil(n_trees / n_batches)):
            top_trees, subtree_roots = _grow_top_levels(
                blocks, rule, tree_ids, max_subtree_rows, *sampling_args
            )
            subtrees = _grow_subtrees(
                blocks, rule, top_trees, subtree_roots, *sampling_args
            )
            for tree_id, top_tree in top_trees.items():
                tree = _attach_subtrees(
                    top_tree,
                    {
                        root: subtrees.pop((tree_id, root))
                        for root in subtree_roots[tree_id]
                    },
                )
                for depth_idx, depth in enumerate(depths):
                    truncated = _truncate_tree(tree, depth)
                    forests[depth_idx].append(serialize_tree(truncated))
                    importances[depth_idx] += gain_importances(
                        truncated, len(rule.sizes)
                    )
    return [
        TreeScorer(binning, forest, gain / (gain.sum() or 1))
        for forest, gain in zip(forests, importances)
    ]


def _weights(block: tuple, tree_id: int, seed: int, bootstrap: bool) -> np.ndarray:
    """Return how many times each row of the block appears in this tree's sample."""
    key, *_, churn = block
    if not bootstrap:
        return np.ones(len(churn), np.int8)
    rng = np.random.default_rng([seed, 0, tree_id, *key])
    return _POISSON_COUNTS.take(rng.integers(2**16, size=len(churn), dtype=np.uint16))


def _grow_top_levels(
    blocks: RDD,
    rule: SplitRule,
    tree_ids: tuple,
    max_subtree_rows: int,
    seed: int,
    bootstrap: bool,
) -> tuple[dict[int, np.ndarray], dict[int, list[int]]]:
    """Split large nodes level by level. Return each tree's top levels and unsplit subtree roots.

    Shallow trees have no such roots: their subtrees are grown here, using the same random feature
    sampling as `_grow_subtrees`.
    """
    top_trees = {t: init_tree() for t in tree_ids}
    subtree_roots = {t: [] for t in tree_ids}
    # Per tree: the nodes to split, and the subtree root of each (0 for nodes in the top levels).
    frontier = {t: (np.array([0]), np.array([0])) for t in tree_ids}
    rngs = {(t, 0): np.random.default_rng([seed, 1, t]) for t in tree_ids}
    top_tree_sizes = dict.fromkeys(tree_ids, 1)

    def sample_features(tree_id: int, root_ids: np.ndarray) -> np.ndarray:
        root_counts = zip(*np.unique(root_ids, return_counts=True))
        sampled = np.vstack(
            [rule.draw(n_nodes, rngs[tree_id, root]) for root, n_nodes in root_counts]
        )
        return sampled[root_ids.argsort(stable=True).argsort()]

    while requests := [
        (t, top_trees[t], nodes, sample_features(t, root_ids))
        for t, (nodes, root_ids) in frontier.items()
        if len(nodes)
    ]:
        level_histograms = _level_histograms(blocks, rule, requests, seed, bootstrap)
        for (tree_id, top_tree, nodes, features), histograms in zip(
            requests, level_histograms
        ):
            top_trees[tree_id] = updated_tree = rule.split(
                top_tree, nodes, features, histograms
            )
            leaves = rule.mixed_leaves(updated_tree, len(top_tree))
            root_ids = frontier[tree_id][1][updated_tree["limit"][nodes] >= 0].repeat(2)
            # A subtree root's ID is its index in the top levels, not counting subtree descendants.
            node_ids = top_tree_sizes[tree_id] + np.cumsum(root_ids == 0) - 1
            top_tree_sizes[tree_id] += np.count_nonzero(root_ids == 0)
            root_ids, node_ids = (
                root_ids[leaves - len(top_tree)],
                node_ids[leaves - len(top_tree)],
            )
            is_subtree_root = (root_ids == 0) & (
                updated_tree["weight"][leaves] <= max_subtree_rows
            )
            new_roots = node_ids[is_subtree_root].tolist()
            if rule.max_depth <= SHALLOW_DEPTH:
                rngs |= {
                    (tree_id, root): _subtree_rng(seed, tree_id, root)
                    for root in new_roots
                }
                frontier[tree_id] = leaves, np.where(
                    is_subtree_root, node_ids, root_ids
                )
            else:
                subtree_roots[tree_id] += new_roots
                frontier[tree_id] = leaves[~is_subtree_root], root_ids[~is_subtree_root]
    return top_trees, subtree_roots


def _level_histograms(
    blocks: RDD, rule: SplitRule, requests: list[tuple], seed: int, bootstrap: bool
) -> Iterator[np.ndarray]:
    """Aggregate histograms for each (tree_id, top_tree, nodes, features) in size-limited passes."""

    def aggregate_blocks(block_group: tuple) -> np.ndarray:
        bins, indicators, churn = (
            np.concatenate(arrays, axis=-1) for arrays in list(zip(*block_group))[1:]
        )
        histograms = np.empty(len(batch), object)
        row_stats = 1 + 1j * churn
        for index, (tree_id, top_tree, nodes, features) in enumerate(batch):
            weights = np.concatenate(
                [_weights(block, tree_id, seed, bootstrap) for block in block_group]
            )
            rows_by_node = list(rows_of(top_tree, nodes, bins, indicators, weights > 0))
            rows = np.concatenate(rows_by_node)
            node_idx = np.arange(len(rows_by_node)).repeat(list(map(len, rows_by_node)))
            weighted_stats = row_stats.take(rows) * weights.take(rows)
            histograms[index] = rule.sums(
                features, bins, indicators, rows, node_idx, weighted_stats
            )
        return histograms

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        return map(aggregate_blocks, batched(partition, _JOINED_BLOCKS))

    pass_ids = (
        np.cumsum([rule.sizes.take(features).sum() for *_, features in requests])
        // MAX_PASS_CELLS
    )
    for current_pass in np.unique(pass_ids):
        batch = [
            request
            for request, pass_id in zip(requests, pass_ids)
            if pass_id == current_pass
        ]
        yield from sum_arrays(blocks.mapPartitions(aggregate_partition))


def _subtree_rng(seed: int, tree_id: int, root: int) -> np.random.Generator:
    return np.random.default_rng([seed, 2, tree_id, root])


def _grow_subtrees(
    blocks: RDD,
    rule: SplitRule,
    top_trees: dict,
    subtree_roots: dict,
    seed: int,
    bootstrap: bool,
) -> dict[tuple[int, int], np.ndarray]:
    """Shuffle rows by (tree ID, subtree root) and return the subtree grown for each key."""
    sizes = {
        (t, root): top_trees[t]["weight"][root]
        for t in top_trees
        for root in subtree_roots[t]
    }
    if not sizes:
        return {}

    def key_by_subtree(block: tuple) -> Iterator[tuple]:
        _, bins, indicators, churn = block
        for tree_id, top_tree in top_trees.items():
            weights, nodes = _weights(block, tree_id, seed, bootstrap), np.array(
                subtree_roots[tree_id]
            )
            rows_by_node = rows_of(top_tree, nodes, bins, indicators, weights > 0)
            for root, rows in zip(subtree_roots[tree_id], rows_by_node):
                yield (tree_id, root), [
                    a.take(rows, axis=-1) for a in (bins, indicators, churn, weights)
                ]

    def grow_subtree(group: tuple) -> tuple:
        (tree_id, root), parts = group
        columns = [np.concatenate(arrays, axis=-1) for arrays in zip(*parts)]
        subtree = init_tree(top_trees[tree_id]["depth"][root])
        rng = _subtree_rng(seed, tree_id, root)
        return (tree_id, root), _finish_subtree(subtree, rule, rng, *columns)

    # Assign subtrees to partitions round-robin in order of size to limit skew.
    ranks = {
        key: rank for rank, key in enumerate(sorted(sizes, key=sizes.get, reverse=True))
    }
    target_partitions = max(
        sum(sizes.values()) / (4 * MAX_BRANCH_ROWS),
        2 * blocks.context.defaultParallelism,
    )
    groups = blocks.flatMap(key_by_subtree).groupByKey(
        min(math.ceil(target_partitions), len(sizes)), ranks.get
    )
    subtrees = dict(groups.map(grow_subtree).collect())
    # Otherwise Spark keeps the shuffle files of all trees until the next JVM garbage collection.
    groups.cleanShuffleDependencies(blocking=True)
    return subtrees


def _finish_subtree(
    subtree: np.ndarray, rule: SplitRule, rng: np.random.Generator, *columns: np.ndarray
) -> np.ndarray:
    bins, indicators, churn, weights = columns
    row_stats = weights * (1 + 1j * churn)
    rows = np.arange(len(churn))
    cells_per_node = len(rule.sizes) + rule.n_drawn * rule.sizes.mean()
    pending = [(np.array([0]), rows, np.zeros_like(rows))]
    while pending:
        nodes, rows, node_idx = pending.pop()
        if len(nodes) > max(MAX_CELLS / cells_per_node, 1):
            half = len(nodes) // 2
            in_first_half = node_idx < half
            pending.append((nodes[:half], rows[in_first_half], node_idx[in_first_half]))
            pending.append(
                (nodes[half:], rows[~in_first_half], node_idx[~in_first_half] - half)
            )
            continue
        features = rule.draw(len(nodes), rng)
        prev_n_nodes = len(subtree)
        histograms = rule.sums(
            features, bins, indicators, rows, node_idx, row_stats.take(rows)
        )
        subtree = rule.split(subtree, nodes, features, histograms)
        if len(leaves := rule.mixed_leaves(subtree, prev_n_nodes)):
            leaf_positions = np.full(len(subtree), -1)
            leaf_positions[leaves] = np.arange(len(leaves))
            node_idx = leaf_positions.take(
                route_to_children(subtree[nodes], node_idx, bins, indicators, rows)
            )
            active_idx = np.flatnonzero(node_idx >= 0)
            pending.append((leaves, rows.take(active_idx), node_idx.take(active_idx)))
    return subtree


def _attach_subtrees(
    top_tree: np.ndarray, subtrees: dict[int, np.ndarray]
) -> np.ndarray:
    """Merge the subtrees into one tree, replacing each placeholder leaf with its subtree's root."""
    parts, n_nodes = [top_tree.copy()], len(top_tree)
    for root, subtree in subtrees.items():
        reindexed = subtree.copy()
        reindexed["child"] += n_nodes - 1
        if len(reindexed) > 1:
            parts[0][root] = reindexed[0]
        parts.append(reindexed[1:])
        n_nodes += len(reindexed) - 1
    return np.concatenate(parts)


def _truncate_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Truncate the tree at `depth`, turning the nodes at that depth into leaves."""
    within_depth = tree["depth"] <= depth
    if within_depth.all():
        return tree
    truncated = tree[within_depth]
    truncated["child"] = within_depth.cumsum()[truncated["child"]] - 1
    leaves = np.flatnonzero(truncated["depth"] == depth)
    (
        truncated["feature"][leaves],
        truncated["limit"][leaves],
        truncated["child"][leaves],
    ) = (0, -1, leaves)
    return truncated
