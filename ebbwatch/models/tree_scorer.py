"""Scoring for tree ensembles stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import logistic
from ebbwatch.functions.scores import predict
from ebbwatch.models.binning import Binning
from ebbwatch.models.splits import SPLIT_FIELDS
from ebbwatch.operators.vectors import numeric_feature_array
from ebbwatch.sources.workspace import materialize

SERIALIZED_NODE_DTYPE = np.dtype([*SPLIT_FIELDS, ("value", "<f8")])

# Approximate memory budget for trees per task. Larger ensembles are scored in several passes.
MAX_PASS_BYTES = 128 * 2**20

_CHUNK_ROWS = 5_000


def serialize_tree(tree: np.ndarray, scale: float = 1.0) -> bytes:
    """Serialize the fields needed for scoring. A leaf's value is `scale` times its mean target."""
    nodes = np.empty(len(tree), SERIALIZED_NODE_DTYPE)
    fields = [name for name, _ in SPLIT_FIELDS]
    nodes[fields] = tree[fields]
    nodes["value"] = scale * tree["total"] / np.maximum(tree["weight"], 1)
    return nodes.tobytes()


@dataclass(frozen=True)
class TreeScorer:
    """Ensemble scorer that averages leaf values, or applies `logistic(2 * sum)` if `boosted`."""

    binning: Binning
    trees: Sequence[bytes]
    importances: np.ndarray
    boosted: bool = False

    def score(self, encoded: DataFrame) -> DataFrame:
        df = self.binning.space.with_slots(encoded).withColumn("_sum", F.lit(0.0))
        total = F.col("_sum")
        pass_ids = np.cumsum(list(map(len, self.trees))) // MAX_PASS_BYTES
        for pass_id in np.unique(pass_ids):
            trees = [
                tree
                for tree, tree_pass in zip(self.trees, pass_ids)
                if tree_pass == pass_id
            ]
            df = df if pass_id == pass_ids[0] else materialize(df)
            df = df.withColumn(
                "_sum", total + self._leaf_sum(encoded.sparkSession, trees)
            )
        score = logistic(2 * total) if self.boosted else total / len(self.trees)
        scored = df.withColumns({"score": score, "prediction": predict(score)})
        return scored.drop("_sum", "_slots")

    def _leaf_sum(self, spark: SparkSession, trees: Sequence[bytes]) -> Column:
        arrays = [np.frombuffer(tree, SERIALIZED_NODE_DTYPE) for tree in trees]
        columns = [
            [nodes[name].copy() for name in SERIALIZED_NODE_DTYPE.names]
            for nodes in arrays
        ]
        broadcast_trees = spark.sparkContext.broadcast(columns)
        compact = self.binning.compact
        n_features = len(self.binning.space.names)

        @F.arrow_udf("double")
        def leaf_sum(numeric: pa.Array, slots: pa.Array) -> pa.Array:
            bins, indicators = compact(
                pa.chunked_array([numeric]), pa.chunked_array([slots])
            )
            offsets = range(_CHUNK_ROWS, len(numeric), _CHUNK_ROWS)
            chunks = zip(
                np.split(bins, offsets, axis=1), np.split(indicators, offsets, axis=1)
            )
            sums = [
                _sum_leaf_values(broadcast_trees.value, n_features, *chunk)
                for chunk in chunks
            ]
            return pa.array(np.concatenate(sums))

        return leaf_sum(numeric_feature_array(self.binning.space.numeric), "_slots")


def _sum_leaf_values(
    trees: list, n_features: int, bins: np.ndarray, indicators: np.ndarray
) -> np.ndarray:
    """Sum leaf values per row. Indicators are treated as binned features, with 1 as bin 0."""
    (n_numeric, n_rows), present = bins.shape, np.union1d(
        np.arange(len(bins)), indicators
    )
    feature_idx = np.full(n_features + 1, len(present))
    feature_idx[present] = np.arange(len(present))
    dense_bins = np.ones((len(present) + 1, n_rows), bins.dtype)
    rows = np.arange(n_rows)
    dense_bins[:n_numeric], dense_bins[feature_idx[indicators], rows] = bins, 0
    offsets = feature_idx * n_rows
    total = np.zeros(n_rows)
    for feature, threshold, child, value in trees:
        node = np.zeros(n_rows, np.intp)
        while (row_thresholds := threshold.take(node)).max() >= 0:
            matches = (
                dense_bins.take(offsets.take(feature.take(node)) + rows)
                <= row_thresholds
            )
            node = np.add(child.take(node), matches, dtype=np.intp)
        total += value.take(node)
    return total


def gain_importances(tree: np.ndarray, n_features: int) -> np.ndarray:
    """Return each feature's normalised, row-weighted impurity decrease in a fitted tree."""
    internal_nodes = tree[tree["limit"] >= 0]
    left = tree[internal_nodes["child"]]
    right = tree[internal_nodes["child"] + 1]
    squared_diff = np.square(
        left["total"] / left["weight"] - right["total"] / right["weight"]
    )
    gains = squared_diff * left["weight"] * right["weight"] / internal_nodes["weight"]
    return np.bincount(internal_nodes["feature"], gains, n_features) / (
        gains.sum() or 1
    )
