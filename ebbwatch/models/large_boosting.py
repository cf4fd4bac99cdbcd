"""Gradient boosting for large training sets, matching Spark ML's update steps and leaf values.

Spark ML scans every feature of every row at each level, including hundreds of zero indicators.
Here each level is one aggregation over the numeric bins and the active indicators. Only the smaller
of two sibling nodes is aggregated; the other's histogram is derived by subtraction from the parent.

Several models can be trained together, sharing one pass over the data per tree level.
"""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

import numpy as np
from pyspark import RDD, StorageLevel

from ebbwatch.models.base import TrainingData
from ebbwatch.models.binning import binned_blocks
from ebbwatch.models.row_blocks import sum_arrays
from ebbwatch.models.splits import SplitRule, rows_of, init_tree
from ebbwatch.models.tree_scorer import (
    SERIALIZED_NODE_DTYPE,
    TreeScorer,
    gain_importances,
    serialize_tree,
)

# Targets are rounded to multiples of this, so their sums don't depend on summation order.
_TARGET_QUANTISATION_STEP = 2.0**-24

# Each tree's margins derive from the previous tree's. Checkpoint this often to truncate lineage.
_CHECKPOINT_TREES = 20


class BoostingConfig(Protocol):
    """The hyperparameters of one boosted model."""

    n_trees: int
    max_depth: int
    min_leaf_rows: int
    learning_rate: float


def fit_boosted_trees(
    data: TrainingData, models: Sequence[BoostingConfig], n_bins: int
) -> list[TreeScorer]:
    """Fit each model: the first tree on -1/1 labels without shrinkage, the rest on the gradient."""
    trees, cached_rdds = [[] for _ in models], []
    with binned_blocks(data, n_bins) as (binning, blocks):
        bin_counts = np.diff(binning.starts)
        importances = np.zeros((len(models), len(bin_counts)))
        make_rule = partial(SplitRule, bin_counts, len(bin_counts), needs_gain=True)
        train_rdd = blocks.map(partial(_init_margins, len(models)))
        try:
            for iteration in range(max(model.n_trees for model in models)):
                cached_rdds.append(train_rdd.persist(StorageLevel.MEMORY_AND_DISK))
                if iteration and iteration % _CHECKPOINT_TREES == 0:
                    train_rdd.checkpoint()
                rules = {
                    model_idx: make_rule(model.max_depth, model.min_leaf_rows)
                    for model_idx, model in enumerate(models)
                    if iteration < model.n_trees
                }
                for model_idx, tree in _grow_next_trees(
                    train_rdd, rules, scale=4 if iteration else 2
                ).items():
                    learning_rate = (
                        models[model_idx].learning_rate if iteration else 1.0
                    )
                    trees[model_idx].append(serialize_tree(tree, learning_rate))
                    importances[model_idx] += gain_importances(tree, len(bin_counts))
                latest_trees = {model_idx: trees[model_idx][-1] for model_idx in rules}
                train_rdd = train_rdd.map(partial(_update_margins, latest_trees))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
    return [
        TreeScorer(binning, ensemble, gain / (gain.sum() or 1), boosted=True)
        for ensemble, gain in zip(trees, importances)
    ]


def _grow_next_trees(
    train_rdd: RDD, rules: dict[int, SplitRule], scale: int
) -> dict[int, np.ndarray]:
    """Grow the next tree of each model, keyed by the model's index in the margins array."""
    trees = {model_idx: init_tree() for model_idx in rules}
    # Per model: the nodes to aggregate, their siblings, and their parents' histograms.
    frontier = {model_idx: (np.array([0]), None, None) for model_idx in rules}
    while frontier:
        requests = {
            model_idx: (rules[model_idx], trees[model_idx], state[0])
            for model_idx, state in frontier.items()
        }
        for model_idx, histograms in zip(
            requests,
            sum_arrays(train_rdd.map(partial(_level_histograms, requests, scale))),
        ):
            (nodes, siblings, parent_histograms), rule = (
                frontier.pop(model_idx),
                rules[model_idx],
            )
            if siblings is not None:
                nodes = np.concatenate([nodes, siblings])
                histograms = np.concatenate(
                    [histograms, parent_histograms - histograms], axis=1
                )
            prev_n_nodes = len(trees[model_idx])
            flattened = np.hstack(
                [histograms[:, :, 0], histograms[:, :, 1:].reshape(2, -1)]
            )
            trees[model_idx] = tree = rule.split(
                trees[model_idx], nodes, rule.draw(len(nodes)), flattened
            )
            if len(tree) == prev_n_nodes or tree["depth"][-1] == rule.max_depth:
                continue
            is_split = tree["limit"][nodes] >= 0
            left = tree["child"][nodes[is_split]]
            right_is_smaller = tree["weight"][left + 1] < tree["weight"][left]
            smaller = left + right_is_smaller
            larger = left + ~right_is_smaller
            frontier[model_idx] = smaller, larger, histograms[:, is_split]
    return trees


def _level_histograms(asked: dict[int, tuple], scale: int, block: tuple) -> np.ndarray:
    *columns, margins = block
    histograms = np.empty(len(asked), object)
    for index, (model_idx, (rule, tree, nodes)) in enumerate(asked.items()):
        histograms[index] = _node_histograms(
            rule, scale, tree, nodes, (*columns, margins[model_idx])
        )
    return histograms


def _node_histograms(
    rule: SplitRule, scale: int, tree: np.ndarray, nodes: np.ndarray, block: tuple
) -> np.ndarray:
    """Return row counts and target sums, each with one row per node: the total, then every bin."""
    bins, indicators, labels, margins = block

    def build_histogram(rows: np.ndarray) -> np.ndarray:
        node_labels = labels.take(rows)
        target = (
            scale * node_labels / (1 + np.exp(2 * node_labels * margins.take(rows)))
        )
        node_features = [
            a if len(rows) == len(labels) else a.take(rows, axis=1)
            for a in (bins, indicators)
        ]
        return rule.node_sums(
            *node_features,
            1
            + 1j
            * _TARGET_QUANTISATION_STEP
            * np.rint(target / _TARGET_QUANTISATION_STEP)
        )

    rows_by_node = rows_of(tree, nodes, bins, indicators, np.ones(len(labels), bool))
    histograms = np.array(list(map(build_histogram, rows_by_node)))
    return np.array([histograms.real, histograms.imag])


def _init_margins(n_models: int, block: tuple) -> tuple:
    _, bins, indicators, churn = block
    return bins, indicators, 2 * churn - 1, np.zeros((n_models, len(churn)))


def _update_margins(newest: dict[int, bytes], block: tuple) -> tuple:
    bins, indicators, labels, margins = block
    deltas = np.zeros_like(margins)
    all_rows = np.ones(len(labels), bool)
    for model_idx, serialized in newest.items():
        tree = np.frombuffer(serialized, SERIALIZED_NODE_DTYPE)
        leaves = np.flatnonzero(tree["limit"] < 0)
        for leaf, rows in zip(
            leaves, rows_of(tree, leaves, bins, indicators, all_rows)
        ):
            deltas[model_idx][rows] = tree["value"][leaf]
    return bins, indicators, labels, margins + deltas
