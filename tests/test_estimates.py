"""Tests for the error bounds of approximate jobs and the convergence of calibration."""

import numpy as np
import pytest

from ebbwatch.operators.calibration import fit_curve
from ebbwatch.operators.newton import NewtonOptimizer
from ebbwatch.operators.profiling import estimate_text_cardinality
from tests import brute_force


def assert_near_rank(values, estimate: float, quantile: float) -> None:
    tolerance = 1e-9 * abs(estimate)
    assert values.min() - tolerance <= estimate <= values.max() + tolerance
    assert (values < estimate - tolerance).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate + tolerance).sum() <= (1 - quantile + 0.001) * len(
        values
    ) + 1


def test_high_cardinality_estimates_ignore_duplicates_and_order(spark):
    base_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id) as many", "string(null) as none"
    )
    baseline, with_duplicates = (
        dict(estimate_text_cardinality(df).select("column_name", "n_levels").collect())
        for df in (base_df, base_df.union(base_df).repartition(7))
    )
    assert (
        baseline
        == with_duplicates
        == {"many": pytest.approx(200_000, rel=0.05), "none": 0}
    )


def test_newton_optimizer_converges_when_full_steps_would_diverge():
    optimizer = NewtonOptimizer(np.array([3.0, 0.5]))
    n_steps = 0
    while not optimizer.done:
        x, n_steps = optimizer.trial, n_steps + 1
        optimizer.advance(
            np.logaddexp(x, -x).sum(), np.tanh(x), np.diag(np.cosh(x) ** -2)
        )
    assert optimizer.trial == pytest.approx([0, 0], abs=1e-9)
    assert n_steps < 15


def test_constant_scores_calibrate_to_smoothed_churn_rate(spark):
    curve = fit_curve(
        spark.createDataFrame([(0.9, 1)] + [(0.9, 0)] * 7, "score double, churn int")
    )
    assert (curve.slope, brute_force.sigmoid(curve.intercept)) == (
        0,
        pytest.approx(0.2),
    )
