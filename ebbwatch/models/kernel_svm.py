"""An RBF-kernel support vector classifier that trains in time linear in the row count.

An exact solver needs the kernel of every pair of rows. Here each row is compared with a fixed
number of landmark rows instead (the Nystrom method: Williams and Seeger, 2001). Inner products
of the resulting features approximate the kernel, so a linear SVM can train on them.

Landmarks cannot represent a row that is far from all of them, such as one with a rare level, so
random Fourier features (Rahimi and Recht, 2007) are added, minus their projection onto the
landmarks. The combined approximation is exact at the landmarks, with an error of about
1 / sqrt(2 * n_waves) at the farthest rows, where `n_waves` is the number of random frequencies.

These features are about twenty times the size of the input, so they are never materialized. Each
iteration recomputes them, in one pass shared by the final model and all calibration fold models.
"""

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.functions.draws import random_int, random_bits
from ebbwatch.models.base import TrainingData, fit_slot
from ebbwatch.models.row_blocks import sum_arrays, cached_blocks, pack_blocks
from ebbwatch.operators.calibration import CalibrationCurve, fit_curve
from ebbwatch.operators.neighbours import Embedding, as_matrix
from ebbwatch.operators.neighbours.geometry import Metric

# Eigenvalues of the landmark kernel below this fraction of the largest are dropped as noise.
_RANK_TOLERANCE = 1e-10

N_FOURIER_FEATURES = 128

# Rows per cached block, and rows whose kernel features are held in memory at once.
_BLOCK_ROWS, _CHUNK_ROWS = 16_384, 128

# L-BFGS needs a differentiable loss, so the hinge is smoothed within this distance of its kink.
_HINGE_SMOOTHING = 0.05

# The features' second moments only precondition the optimizer, so a sample of about this size is
# enough. The loss and gradient, which determine the minimum, are computed over all rows.
_MOMENT_ROWS = 50_000


@dataclass(frozen=True)
class KernelMap:
    """Maps a point to Nystrom features (landmark kernel @ `projection`) and Fourier features."""

    embedding: Embedding
    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray
    n_waves: int
    seed: int

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        n_landmarks: int,
        seed: int,
        n_waves: int = N_FOURIER_FEATURES,
    ) -> Self:
        embedding = Embedding(data.space, data.scaling)
        # gamma = 1 / (n_features * overall variance); a standardised feature has variance 1 or 0.
        gamma = 1 / max(len(data.scaling.varying), 1)
        sample_df = data.rows.orderBy(random_bits("id", "landmarks", seed), "id").limit(
            n_landmarks
        )
        landmarks = as_matrix(
            embedding.with_points(sample_df).select("point").toArrow()["point"]
        )
        kernel = np.exp(
            -gamma * embedding.metric.all_distances(landmarks, landmarks)[0]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(kernel)
        is_significant = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
        projection = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        return cls(embedding, gamma, landmarks, projection, n_waves, seed)

    @property
    def raw_values(self) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """A serializable function that yields [kernel values, Fourier features, 1] in chunks."""
        metric = self.embedding.metric
        return partial(
            _raw_kernel_features,
            metric,
            self.gamma,
            self.landmarks,
            self.n_waves,
            self.seed,
        )

    @cached_property
    def basis(self) -> np.ndarray:
        """The matrix that maps raw values to the final features, followed by a constant 1."""
        n_landmarks, rank = self.projection.shape
        fourier_features = np.vstack(list(self.raw_values(self.landmarks)))[
            :, n_landmarks:-1
        ]
        n_extra = fourier_features.shape[1] + 1
        basis = np.zeros((n_landmarks + n_extra, rank + n_extra))
        basis[:n_landmarks, :rank] = self.projection
        basis[:n_landmarks, rank:-1] = -self.projection @ (
            self.projection.T @ fourier_features
        )
        basis[n_landmarks:, rank:] = np.eye(n_extra)
        return basis

    def with_features(self, encoded: DataFrame) -> DataFrame:
        """Add the `features` vector."""
        mapped_df = self.with_margins(encoded, np.eye(self.basis.shape[1])[:-1])
        return mapped_df.withColumn("features", array_to_vector("_margins")).drop(
            "_margins"
        )

    def with_margins(self, encoded: DataFrame, weights: np.ndarray) -> DataFrame:
        """Add `_margins`, one per row of `weights`. The last entry of each row is the intercept."""
        raw_values = self.raw_values
        raw_weights = self.basis @ weights.T

        @F.arrow_udf("array<double>")
        def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                points = as_matrix(pa.chunked_array([batch]))
                values = np.vstack([raw @ raw_weights for raw in raw_values(points)])
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.ListArray.from_arrays(offsets, values.ravel())

        points_df = self.embedding.with_points(encoded)
        return points_df.withColumn("_margins", margins("point")).drop("point")


def _raw_kernel_features(
    metric: Metric,
    gamma: float,
    landmarks: np.ndarray,
    n_waves: int,
    seed: int,
    points: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield landmark kernel values, Fourier features and a constant 1 for each chunk of points.

    The Fourier features are cosines and sines of random projections, whose inner product estimates
    the kernel. Their phases and the kernel exponents are sums of one term per numeric feature and
    per indicator.
    """
    (numeric, codes), (landmark_numeric, landmark_codes) = metric.parts(
        points
    ), metric.parts(landmarks)
    unique_codes, n = np.unique(codes), len(landmarks)
    weight = metric.weight(unique_codes)[:, None]
    in_landmark = (unique_codes[:, None, None] == landmark_codes).any(axis=2)
    # Seed each indicator's frequencies with its code, so they don't need to be stored.
    code_freqs = [
        np.random.default_rng([seed, code]).normal(size=n_waves)
        for code in unique_codes
    ]
    code_freqs = np.reshape(code_freqs, (len(unique_codes), n_waves))
    code_coefs = np.hstack(
        [2 * gamma * weight * in_landmark, np.sqrt(2 * gamma * weight) * code_freqs]
    )
    numeric_freqs = np.random.default_rng(seed).normal(size=(metric.n_numeric, n_waves))
    numeric_coefs = np.hstack(
        [2 * gamma * landmark_numeric.T, np.sqrt(2 * gamma) * numeric_freqs]
    )
    sq_norms = gamma * (
        np.square(numeric).sum(axis=1) + metric.weight(codes).sum(axis=1)
    )
    landmark_sq_norms = gamma * (
        np.square(landmark_numeric).sum(axis=1)
        + metric.weight(landmark_codes).sum(axis=1)
    )

    for start in range(0, len(points), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        sums = numeric[chunk] @ numeric_coefs
        for column in codes[chunk].T:
            rows = np.flatnonzero(column)
            sums[rows] += code_coefs[unique_codes.searchsorted(column[rows])]
        sums[:, :n] -= landmark_sq_norms + sq_norms[chunk, None]
        raw = np.empty((len(sums), n + 2 * n_waves + 1))
        phases = sums[:, n:].astype(np.float32)
        np.exp(sums[:, :n], out=raw[:, :n])
        raw[:, n : n + n_waves] = np.cos(phases) / math.sqrt(n_waves)
        raw[:, n + n_waves : -1], raw[:, -1] = np.sin(phases) / math.sqrt(n_waves), 1
        yield raw


class _LbfgsOptimizer:
    """L-BFGS (Liu and Nocedal, 1989), starting from an estimate of the inverse Hessian.

    Until `done`: aggregate the hinge loss and its gradient at `trial`, then call `advance`.
    """

    def __init__(self, inverse_hessian: np.ndarray, c: float, tolerance: float):
        self._inverse = inverse_hessian
        self._c = c
        self._tolerance = tolerance
        self.weights = self.trial = self._gradient = np.zeros(len(inverse_hessian))
        self.done = False
        self._loss = math.inf
        self._length = 1.0
        self._history = []

    def advance(self, hinge_loss: float, hinge_gradient: np.ndarray) -> None:
        """Accept the trial point if it lowers the loss, else backtrack, and set the next trial."""
        penalised = np.append(self.trial[:-1], 0)
        loss = self._c * hinge_loss + penalised @ penalised / 2
        gradient = self._c * hinge_gradient + penalised
        weight_delta = self.trial - self.weights
        grad_delta = gradient - self._gradient
        if weight_delta @ grad_delta > 0:
            self._history.append((weight_delta, grad_delta))
        self._length /= 2
        if loss < self._loss:
            self.weights, self._loss, self._gradient, self._length = (
                self.trial,
                loss,
                gradient,
                1.0,
            )
        step = self._step()
        self.trial = self.weights - self._length * step
        self.done = self._gradient @ step <= self._tolerance * self._loss

    def _step(self) -> np.ndarray:
        residual, alphas = self._gradient, []
        for weight_delta, grad_delta in reversed(self._history):
            alphas.append(weight_delta @ residual / (weight_delta @ grad_delta))
            residual = residual - alphas[-1] * grad_delta
        step = self._inverse @ residual
        for weight_delta, grad_delta in self._history[-1:]:
            step *= (
                weight_delta @ grad_delta / (grad_delta @ self._inverse @ grad_delta)
            )
        for (weight_delta, grad_delta), alpha in zip(self._history, reversed(alphas)):
            step += weight_delta * (
                alpha - grad_delta @ step / (weight_delta @ grad_delta)
            )
        return step


def _second_moments(blocks: RDD, n_rows: int, kernel: KernelMap) -> np.ndarray:
    """Estimate the features' Gram matrix over all rows from a sample."""
    raw_values = kernel.raw_values
    stride = math.ceil(n_rows / _MOMENT_ROWS)

    def aggregate_block(block: tuple) -> np.ndarray:
        raw = np.vstack(list(raw_values(block[1][::stride])))
        return raw.T @ raw * (len(block[1]) / len(raw))

    return kernel.basis.T @ sum_arrays(blocks.map(aggregate_block)) @ kernel.basis


def _hinge_losses(
    blocks: RDD, kernel: KernelMap, optimizer_folds: dict[_LbfgsOptimizer, int]
) -> Iterator[tuple[float, np.ndarray]]:
    """Sum the hinge loss and gradient at each optimizer's trial, excluding its held-out fold."""
    raw_values = kernel.raw_values
    held_out = np.array(list(optimizer_folds.values()))
    weights = kernel.basis @ np.transpose(
        [optimizer.trial for optimizer in optimizer_folds]
    )

    def aggregate_block(block: tuple) -> np.ndarray:
        _, points, labels, folds = block
        sums = np.zeros((len(held_out), 1 + len(weights)))
        train_mask = folds[:, None] != held_out
        for start, raw in zip(range(0, len(points), _CHUNK_ROWS), raw_values(points)):
            chunk = slice(start, start + _CHUNK_ROWS)
            slack = (
                1 + _HINGE_SMOOTHING - labels[chunk, None] * (raw @ weights)
            ) * train_mask[chunk]
            slope = np.clip(slack / (2 * _HINGE_SMOOTHING), 0, 1)
            sums[:, 0] += (slope * (slack - slope * _HINGE_SMOOTHING)).sum(axis=0)
            sums[:, 1:] -= (slope * labels[chunk, None]).T @ raw
        return sums

    totals = sum_arrays(blocks.map(aggregate_block))
    return zip(totals[:, 0], totals[:, 1:] @ kernel.basis)


def _pack_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        as_matrix(rows["point"]),
        2.0 * rows["churn"].to_numpy() - 1,
        rows["fold"].to_numpy(),
    )


@dataclass(frozen=True)
class MarginScorer:
    """Adds `margin`, a `prediction` from its sign, and a `score` from the calibration curve."""

    kernel: KernelMap
    weights: np.ndarray
    curve: CalibrationCurve

    def score(self, encoded: DataFrame) -> DataFrame:
        margin = F.col("_margins")[0]
        margins_df = self.kernel.with_margins(encoded, self.weights[None]).withColumn(
            "margin", margin
        )
        return margins_df.withColumns(
            {
                "score": self.curve.probability(margin),
                "prediction": (margin > 0).cast("int"),
            }
        ).drop("_margins")


@dataclass(frozen=True)
class KernelSvm:
    """A soft-margin SVM with cost `c` on standardised features, calibrated on held-out margins."""

    c: float = 1.0
    n_landmarks: int = 256
    n_waves: int = N_FOURIER_FEATURES
    calibrated: bool = True
    n_folds: int = 5
    max_iterations: int = 100
    tolerance: float = 1e-3
    seed: int = SEED

    def for_ranking(self) -> Self:
        """Return a copy that skips the calibration fits, since they do not affect AUC."""
        return replace(self, calibrated=False)

    def fit(self, data: TrainingData) -> MarginScorer:
        return self._fit_each([self.c], data)[0]

    def sharing_key(self, data: TrainingData) -> Hashable:
        """Return a key grouping models that differ only in `c`, so a pass computes features once."""
        return replace(self, c=0.0)

    @classmethod
    def fit_together(
        cls, variants: Sequence[Self], data: TrainingData
    ) -> list[MarginScorer]:
        return variants[0]._fit_each([variant.c for variant in variants], data)

    def _fit_each(
        self, costs: Sequence[float], data: TrainingData
    ) -> list[MarginScorer]:
        kernel = KernelMap.fit(data, self.n_landmarks, self.seed, self.n_waves)
        fold = random_int(self.n_folds, "id", "margin folds", self.seed).alias("fold")
        points_df = kernel.embedding.with_points(data.rows).select(
            "point", "churn", fold
        )
        packed_df = pack_blocks(points_df, _pack_rows, _BLOCK_ROWS)
        with fit_slot(data.spark), cached_blocks(
            packed_df, data.n_rows, _BLOCK_ROWS
        ) as blocks:
            moments = _second_moments(blocks, data.n_rows, kernel)
            optimizer_groups = []
            # Fold 0 is empty, so each model's first optimizer trains on all rows.
            folds = range(self.n_folds + 1 if self.calibrated else 1)
            for c in costs:
                inverse_hessian = np.linalg.inv(c * moments / 2 + np.eye(len(moments)))
                optimizer_groups.append(
                    [_LbfgsOptimizer(inverse_hessian, c, self.tolerance) for _ in folds]
                )
            for _ in range(self.max_iterations):
                if not (
                    active := {
                        group[f]: f
                        for group in optimizer_groups
                        for f in folds
                        if not group[f].done
                    }
                ):
                    break
                for optimizer, loss_and_gradient in zip(
                    active, _hinge_losses(blocks, kernel, active)
                ):
                    optimizer.advance(*loss_and_gradient)

        def build_scorer(optimizers: list[_LbfgsOptimizer]) -> MarginScorer:
            weights = np.array([optimizer.weights for optimizer in optimizers])
            if not self.calibrated:
                return MarginScorer(
                    kernel, weights[0], CalibrationCurve(slope=1.0, intercept=0.0)
                )
            held_out_margin = F.col("_margins")[fold.cast("int")].alias("score")
            margins_df = kernel.with_margins(data.rows, weights).select(
                "churn", held_out_margin
            )
            return MarginScorer(kernel, weights[0], fit_curve(margins_df))

        return list(map(build_scorer, optimizer_groups))
