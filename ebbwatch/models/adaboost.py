"""Boosted decision stumps (SAMME: Zhu, Zou, Rosset and Hastie, 2009), which Spark ML lacks.

Rows are binned once. Each stump then needs one aggregation: the total sample weight per class and
bin. The stumps fitted so far reduce to one value per bin, from which sample weights are derived,
so no rows are rewritten and the query plan doesn't grow between iterations.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import double_array_literal, logistic
from ebbwatch.functions.scores import predict
from ebbwatch.models.base import TrainingData
from ebbwatch.models.binning import Binning, binned_blocks
from ebbwatch.models.row_blocks import sum_arrays

# Weighted errors are sums of doubles, so comparisons with 0 and 0.5 use this tolerance.
_ERROR_MARGIN = 1e-12


@dataclass(frozen=True)
class Stump:
    """Predicts `labels[1]` if the bin of `feature` is at least `first_bin`, else `labels[0]`."""

    feature: int
    first_bin: int
    labels: Sequence[int]
    error: float

    @property
    def say(self) -> float:
        return (
            math.log((1 - self.error) / self.error)
            if self.error > _ERROR_MARGIN
            else 1.0
        )


@dataclass(frozen=True)
class StumpScorer:
    """Scores rows by applying a logistic function to the stumps' weighted mean vote."""

    binning: Binning
    stumps: Sequence[Stump]

    def votes_by_bin(self) -> tuple[float, np.ndarray]:
        """Return the base vote for a row below every threshold, and the vote delta of each bin."""
        starts = self.binning.starts
        base_vote, bin_deltas = 0.0, np.zeros(starts[-1])
        for stump in self.stumps:
            vote_below, vote_above = (
                stump.say * (2 * label - 1) for label in stump.labels
            )
            base_vote += vote_below
            bin_deltas[stump.first_bin : starts[stump.feature + 1]] += (
                vote_above - vote_below
            )
        return base_vote, bin_deltas

    def votes(self) -> Column:
        """Compute a row's net vote from `bins`: the stump weight for churn minus that against."""
        base_vote, bin_deltas = self.votes_by_bin()
        deltas_col = double_array_literal(bin_deltas)
        return F.aggregate(
            "bins", F.lit(base_vote), lambda acc, bin_idx: acc + deltas_col[bin_idx]
        )

    def score(self, encoded: DataFrame) -> DataFrame:
        total_stump_weight = sum(stump.say for stump in self.stumps) or 1.0
        return (
            self.binning.with_bins(encoded)
            .withColumn("score", logistic(2 * self.votes() / total_stump_weight))
            .withColumn("prediction", predict(F.col("score")))
            .drop("bins")
        )


@dataclass(frozen=True)
class AdaBoost:
    """Fits up to `n_stumps` stumps by weighted Gini impurity, upweighting misclassified rows."""

    n_stumps: int = 50
    n_bins: int = 64

    def fit(self, data: TrainingData) -> StumpScorer:
        stumps = []
        with binned_blocks(data, self.n_bins) as (binning, binned):
            while len(stumps) < self.n_stumps:
                stump = _find_best_stump(
                    _weighted_class_histogram(binned, StumpScorer(binning, stumps)),
                    binning,
                )
                if stump.error >= 0.5 - _ERROR_MARGIN:
                    break
                stumps.append(stump)
                if stump.error <= _ERROR_MARGIN:
                    break
        return StumpScorer(binning, stumps)

    def sharing_key(self, data: TrainingData) -> Hashable:
        """Return a key that ignores `n_stumps`, as a smaller model is a prefix of a larger one."""
        return replace(self, n_stumps=0)

    @classmethod
    def fit_together(
        cls, variants: Sequence[Self], data: TrainingData
    ) -> list[StumpScorer]:
        largest_model = max(variants, key=lambda variant: variant.n_stumps).fit(data)
        return [
            replace(largest_model, stumps=largest_model.stumps[: variant.n_stumps])
            for variant in variants
        ]


def _weighted_class_histogram(binned: RDD, ensemble: StumpScorer) -> np.ndarray:
    """Return the summed sample weights, with one row per bin and one column per class."""
    starts, (base_vote, bin_deltas) = (
        np.array(ensemble.binning.starts),
        ensemble.votes_by_bin(),
    )
    # Indicator padding maps to an extra bin that contributes nothing to the vote.
    bin_deltas = np.append(bin_deltas, 0)

    def compute_block_histogram(block: tuple) -> np.ndarray:
        _, bins, active_indicators, churn = block
        global_bins = [
            *(start + local_bins for start, local_bins in zip(starts, bins)),
            *starts.take(active_indicators),
        ]
        # Equivalent, up to a common factor, to multiplying by exp(stump weight) per misclassification.
        sample_weights = np.exp(
            (0.5 - churn) * sum(map(bin_deltas.take, global_bins), base_vote)
        )
        return sum(
            np.bincount(2 * bin_idx + churn, sample_weights, 2 * len(bin_deltas))
            for bin_idx in global_bins
        )

    return sum_arrays(binned.map(compute_block_histogram)).reshape(-1, 2)[:-1]


def _find_best_stump(histogram: np.ndarray, binning: Binning) -> Stump:
    """Return the stump with the lowest weighted Gini impurity.

    Each bin is a candidate split: that bin and the feature's higher bins versus all other rows.
    """
    feature_histograms = np.split(histogram, binning.starts[1:-1])
    weights_above = np.vstack(
        [hist[::-1].cumsum(axis=0)[::-1] for hist in feature_histograms]
    )
    class_totals = weights_above[0]
    split_weights = (
        np.stack([np.maximum(class_totals - weights_above, 0), weights_above], axis=1)
        / class_totals.sum()
    )
    impurity = split_weights.prod(axis=2) / np.maximum(
        split_weights.sum(axis=2), np.finfo(float).tiny
    )
    best_bin = int(impurity.sum(axis=1).argmin())
    feature = int(np.searchsorted(binning.starts, best_bin, side="right")) - 1
    labels = split_weights[best_bin].argmax(axis=1).tolist()
    error = float(split_weights[best_bin].min(axis=1).sum())
    return Stump(feature, best_bin, labels, error)
