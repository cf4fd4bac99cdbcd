"""Probability calibration with Platt scaling (Platt, 1999).

Many models are fitted together: each Newton step is one aggregation over their distinct scores.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import logistic
from ebbwatch.operators.newton import NewtonOptimizer
from ebbwatch.operators.small_tables import from_rows
from ebbwatch.sources.workspace import materialize

# Approximate number of models whose optimizer state is held on the driver and broadcast per batch.
MODEL_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class CalibrationCurve:
    """Mapping from a score to the probability `logistic(slope * score + intercept)`."""

    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return logistic(self.slope * score + self.intercept)


class _CurveOptimizer(NewtonOptimizer):
    """Newton optimizer for one model's calibration curve, on centred and scaled scores."""

    def __init__(self, summary: Row):
        super().__init__(np.array([0.0, math.log((summary.p + 1) / (summary.n + 1))]))
        self.centre = summary.centre
        self.scale = summary.scale
        # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        self.targets = ((summary.p + 1) / (summary.p + 2), 1 / (summary.n + 2))

    def curve(self) -> CalibrationCurve:
        slope, intercept = self.trial.tolist()
        return CalibrationCurve(
            slope / self.scale, intercept - slope * self.centre / self.scale
        )


def _count_classes(scored: DataFrame) -> DataFrame:
    """Count the positives `p` and negatives `n` per model and distinct score."""
    churn = F.col("churn")
    return materialize(
        scored.groupBy("model", "score").agg(
            F.sum(churn).alias("p"), F.sum(1 - churn).alias("n")
        )
    )


def _fit_curves(counts: DataFrame) -> dict[str, CalibrationCurve]:
    score = F.col("score")
    summaries = counts.groupBy("model").agg(
        F.sum("p").alias("p"),
        F.sum("n").alias("n"),
        F.avg(score).alias("centre"),
        (F.max(score) - F.min(score)).alias("scale"),
    )
    valid_summaries = summaries.filter("p > 0 and n > 0 and scale > 0").collect()
    optimizers = {
        summary.model: _CurveOptimizer(summary) for summary in valid_summaries
    }
    while active := {model: opt for model, opt in optimizers.items() if not opt.done}:
        for model, *loss_and_derivatives in _evaluate_losses(counts, active):
            active[model].advance(*loss_and_derivatives)
    return {model: opt.curve() for model, opt in optimizers.items()}


def _evaluate_losses(
    counts: DataFrame, optimizers: Mapping[str, _CurveOptimizer]
) -> list[Row]:
    """Compute each model's cross-entropy loss, gradient and Hessian at its trial point."""
    trial_params = from_rows(
        counts.sparkSession,
        [
            (model, o.centre, o.scale, *o.targets, *o.trial)
            for model, o in optimizers.items()
        ],
        "model string, centre double, scale double, high double, low double, a double, b double",
    )
    loss_inputs = counts.join(F.broadcast(trial_params), "model").selectExpr(
        "model",
        "p + n as rows",
        "p * high + n * low as target",
        "(score - centre) / scale as x",
        "a * ((score - centre) / scale) + b as z",
    )
    n, target, x, z = map(F.col, ("rows", "target", "x", "z"))
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    residual = n * logistic(z) - target
    weight = n * logistic(z) * logistic(-z)
    terms = (x, F.lit(1.0))
    hessian = [F.array(*[F.sum(weight * a * b) for b in terms]) for a in terms]
    sums = loss_inputs.groupBy("model").agg(
        F.sum(n * softplus - target * z).alias("loss"),
        F.array(*[F.sum(residual * term) for term in terms]).alias("gradient"),
        F.array(*hessian).alias("curvature"),
    )
    return sums.collect()


def fit_curve(scored: DataFrame) -> CalibrationCurve:
    """Fit one model's curve, using the smoothed churn rate if scores or labels are constant."""
    curves = _fit_curves(_count_classes(scored.withColumn("model", F.lit(""))))
    if curves:
        return curves[""]
    odds = (F.count_if(F.col("churn") == 1) + 1) / (F.count_if(F.col("churn") == 0) + 1)
    return CalibrationCurve(0.0, scored.agg(F.log(odds)).first()[0])


def calibration_report(
    scored: DataFrame, batch_size: int = MODEL_BATCH_SIZE
) -> DataFrame:
    """Report the curve of every `model` that has both classes and at least two distinct scores.

    `brier_before` and `brier_after` are the Brier scores before and after calibration.
    Models are processed in batches by a hash of their name, so any number of them is supported.
    """
    counts = _count_classes(scored)
    n_batches = max(
        math.ceil(counts.select("model").distinct().count() / batch_size), 1
    )
    batch_id = F.pmod(F.xxhash64("model"), n_batches)
    reports = (
        materialize(_build_report(counts.filter(batch_id == i)))
        for i in range(n_batches)
    )
    return reduce(DataFrame.unionByName, reports)


def _build_report(counts: DataFrame) -> DataFrame:
    curves = from_rows(
        counts.sparkSession,
        [
            (model, curve.slope, curve.intercept)
            for model, curve in _fit_curves(counts).items()
        ],
        "model string, slope double, intercept double",
    )
    n_pos, n_neg, score = map(F.col, ("p", "n", "score"))

    def brier_score(probability: Column) -> Column:
        return F.sum(n_pos * (1 - probability) ** 2 + n_neg * probability**2) / F.sum(
            n_pos + n_neg
        )

    return (
        counts.join(F.broadcast(curves), "model")
        .groupBy("model")
        .agg(
            F.sum(n_pos + n_neg).alias("n_scored"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            brier_score(score).alias("brier_before"),
            brier_score(logistic(F.col("slope") * score + F.col("intercept"))).alias(
                "brier_after"
            ),
        )
    )
