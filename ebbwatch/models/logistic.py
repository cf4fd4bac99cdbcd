"""L2-penalised logistic regression, converged tightly enough to interpret its coefficients.

With collinear features and rare levels, Spark ML's L-BFGS takes hundreds of passes over the
data to converge. Newton's method takes about ten, each aggregating a Hessian with one row and
column per feature, so it is used whenever that matrix is small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import public_name
from ebbwatch.functions.numbers import double_array_literal, logistic
from ebbwatch.functions.scores import predict
from ebbwatch.models.base import TrainingData, fit_slot
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.newton import NewtonOptimizer
from ebbwatch.operators.scaling import ScalingParams
from ebbwatch.operators.vectors import numeric_feature_array


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with standardised `weights`; `intercept` is the average customer's log odds."""

    space: FeatureSpace
    scaling: ScalingParams
    weights: np.ndarray
    intercept: float

    def score(self, encoded: DataFrame) -> DataFrame:
        effects = F.array(*self._effects().values())
        log_odds = F.aggregate(
            effects, F.lit(self.intercept), lambda acc, effect: acc + effect
        )
        scored_df = self.space.with_slots(encoded).withColumn(
            "score", logistic(log_odds)
        )
        return scored_df.withColumn("prediction", predict(F.col("score"))).drop(
            "_slots"
        )

    def explain(self, encoded: DataFrame) -> DataFrame:
        """Add `effects`, pairing each `column_name` with its additive `effect` on the log odds."""
        entries = [
            F.struct(effect.alias("effect"), F.lit(name).alias("column_name"))
            for name, effect in self._effects().items()
        ]
        explained_df = self.space.with_slots(encoded).withColumn(
            "effects", F.array(*entries)
        )
        return explained_df.drop("_slots")

    def _effects(self) -> dict[str, Column]:
        space = self.space
        scaling = self.scaling
        n_numeric = len(self.space.numeric)
        indicator_weights = self.weights[n_numeric:] / [
            scaling.divisor(name) for name in space.indicators
        ]
        means = [scaling.means[name] for name in space.indicators]

        def build_categorical_effect(name: str) -> Column:
            level_weights = indicator_weights * [
                source == name for source in space.source_columns[n_numeric:]
            ]
            weights_col = double_array_literal(level_weights)
            return F.aggregate(
                "_slots",
                F.lit(-level_weights @ means),
                lambda acc, i: acc + weights_col[i],
            )

        weights = zip(space.numeric, self.weights)
        numeric_effects = {
            public_name(name): scaling.standardised(name) * w for name, w in weights
        }
        return numeric_effects | {
            name: build_categorical_effect(name) for name in space.levels
        }


@dataclass(frozen=True)
class LogisticRegression:
    """Minimises `c` times the summed log loss plus half the squared standardised weights."""

    c: float = 1.0
    max_newton_features: int = 2048

    def fit(self, data: TrainingData) -> LinearScorer:
        data.require_both_classes()
        space, scaling = data.space, data.scaling
        use_newton = len(space.names) <= self.max_newton_features
        with fit_slot(data.spark):
            intercept, weights = (
                self._by_newton(data) if use_newton else self._by_spark_ml(data)
            )
        # Both solvers use scaled but uncentred indicators to keep rows sparse; adjust the intercept.
        offsets = [
            scaling.means[name] / scaling.divisor(name) for name in space.indicators
        ]
        intercept += weights[len(space.numeric) :] @ offsets
        return LinearScorer(space, scaling, weights, float(intercept))

    def _by_spark_ml(self, data: TrainingData) -> tuple[float, np.ndarray]:
        # The default tolerance stops early, leaving rare levels' weights wrong in the second digit.
        model = classification.LogisticRegression(
            regParam=1 / (self.c * data.n_rows),
            standardization=False,
            maxIter=1000,
            tol=1e-12,
        ).fit(data.vectors(scaled=True))
        return model.intercept, model.coefficients.toArray()

    def _by_newton(self, data: TrainingData) -> tuple[float, np.ndarray]:
        space, scaling, (n_retained, n_churned) = (
            data.space,
            data.scaling,
            data.class_sizes,
        )
        numeric_col = F.array_prepend(
            numeric_feature_array(space.numeric, scaling), 1.0
        ).alias("numbers")
        train_df = space.with_slots(data.rows).select("churn", numeric_col, "_slots")
        scales = np.ones(1 + len(space.names))
        scales[1 + len(space.numeric) :] /= [
            scaling.divisor(name) for name in space.indicators
        ]
        penalty = np.append(0.0, np.full(len(space.names), 1 / self.c))

        optimizer = NewtonOptimizer(
            np.append(math.log(n_churned / n_retained), np.zeros(len(space.names)))
        )
        train_df.persist()
        try:
            while not optimizer.done:
                weights = optimizer.trial
                loss, gradient, hessian = _log_loss(train_df, weights * scales)
                optimizer.advance(
                    loss + penalty @ np.square(weights) / 2,
                    gradient * scales + penalty * weights,
                    hessian * np.outer(scales, scales) + np.diag(penalty),
                )
        finally:
            train_df.unpersist()
        return optimizer.trial[0], optimizer.trial[1:]


def _log_loss(
    df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum the loss, gradient and Hessian over all rows. Numeric weights precede indicator weights."""
    n = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n + n * n)
        for batch in batches:
            sums += _batch_loss_terms(batch, weights)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch([nonzero_idx, sums[nonzero_idx]], ["entry", "amount"])

    partial_sums_df = df.mapInArrow(aggregate_partition, "entry long, amount double")
    indices, values = partial_sums_df.groupBy("entry").sum("amount").toArrow().columns
    totals = np.bincount(indices, values, 1 + n + n * n)
    lower_triangle = totals[1 + n :].reshape(n, n)
    return totals[0], totals[1 : 1 + n], lower_triangle + np.tril(lower_triangle, -1).T


def _batch_loss_terms(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    """Return one batch's loss, gradient and lower-triangular Hessian as a single flat array."""
    churn, n = batch["churn"].to_numpy(), len(weights)
    numeric = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
    n_numeric = numeric.shape[1]
    # The row index and weight index of every active indicator.
    row_idx = batch["_slots"].value_parent_indices().to_numpy()
    weight_idx = batch["_slots"].flatten().to_numpy() + n_numeric

    z = numeric @ weights[:n_numeric] + np.bincount(
        row_idx, weights[weight_idx], len(batch)
    )
    softplus = np.logaddexp(0, z)
    residual = np.exp(z - softplus) - churn
    variance = np.exp(z - 2 * softplus)
    gradient = np.append(
        residual @ numeric, np.bincount(weight_idx, residual[row_idx], n)[n_numeric:]
    )

    hessian = np.zeros((n, n))
    weighted = numeric * variance[:, None]
    for col_idx, values in enumerate(weighted.T):
        hessian[:, col_idx] = np.bincount(weight_idx, values[row_idx], n)
    hessian[:n_numeric, :n_numeric] = np.tril(weighted.T @ numeric)
    for offset in range(np.bincount(row_idx).max(initial=0)):
        pair_starts = np.flatnonzero(
            row_idx[offset:] == row_idx[: len(row_idx) - offset]
        )
        np.add.at(
            hessian,
            (weight_idx[pair_starts + offset], weight_idx[pair_starts]),
            variance[row_idx[pair_starts]],
        )
    return np.concatenate([[(softplus - churn * z).sum()], gradient, hessian.ravel()])
