import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from ebbwatch.models import (
    AdaBoost,
    KernelSvm,
    LogisticRegression,
    TrainingData,
)
from ebbwatch.models.adaboost import Binning
from ebbwatch.models.base import CONCURRENT_FITS_SETTING, fit_slot
from ebbwatch.models.kernel_svm import KernelMap
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.metrics import leaderboard
from ebbwatch.session import run_in_parallel
from tests import brute_force
from tests.support import assert_same_rows

PLANE_FEATURE_SPACE = FeatureSpace(["x", "y"], [], {"tier": ["a", "b", "c"]})


def make_plane_data(spark, label_fn, n: int = 600, seed: int = 0):
    """Return Spark and pandas DataFrames of 2D grid points labelled by `label_fn`."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"id": [f"p{i}" for i in range(n)], "tier": rng.choice(list("abc"), n)}
    )
    pdf[["x", "y"]] = rng.integers(-10, 11, (n, 2)) / 5
    pdf["churn"] = label_fn(pdf, rng).astype("int32")
    return spark.createDataFrame(pdf), pdf


def noisy(table, rng):
    return table.x + (table.tier == "b") + rng.normal(size=len(table)) > 1


def test_logistic_regression_wide_and_narrow_solvers_match(plane_data):
    narrow, wide = (LogisticRegression(0.5, limit).fit(plane_data) for limit in (4, 3))
    assert [wide.intercept, *wide.weights] == pytest.approx(
        [narrow.intercept, *narrow.weights], abs=1e-5
    )


def test_adaboost_matches_exhaustive_threshold_search(spark):
    df, pdf = make_plane_data(spark, noisy)
    encoded_df = PLANE_FEATURE_SPACE.encode(df)
    scored_df = (
        AdaBoost(n_stumps=8)
        .fit(TrainingData(encoded_df, PLANE_FEATURE_SPACE))
        .score(encoded_df)
    )

    splits = [
        pdf[axis] >= threshold
        for axis in "xy"
        for threshold in sorted(set(pdf[axis]))[1:]
    ]
    splits += [pdf.tier == tier for tier in "bc"]
    weights, votes, alpha_sum = pd.Series(1.0, pdf.index), 0, 0
    for _ in range(8):
        churn_weights = weights * pdf.churn
        leaf_probs = [
            churn_weights.groupby(split).transform("sum")
            / weights.groupby(split).transform("sum")
            for split in splits
        ]
        predicted = min(leaf_probs, key=lambda p: (weights * p * (1 - p)).sum()) > 0.5
        misclassified = predicted != pdf.churn
        alpha = np.log(weights[~misclassified].sum() / weights[misclassified].sum())
        weights *= np.exp(alpha * misclassified)
        votes += alpha * (2 * predicted - 1)
        alpha_sum += alpha
    assert_same_rows(
        scored_df.select("id", "score"),
        zip(pdf.id, brute_force.sigmoid(2 * votes / alpha_sum)),
    )


def test_adaboost_stops_early_on_perfect_or_chance_level_stump(spark):
    encoded_df = PLANE_FEATURE_SPACE.encode(
        make_plane_data(spark, lambda table, _: table.tier == "c")[0]
    )
    (stump,) = AdaBoost().fit(TrainingData(encoded_df, PLANE_FEATURE_SPACE)).stumps
    assert (PLANE_FEATURE_SPACE.names[stump.feature], stump.say) == ("tier_c", 1.0)

    conflicting_df = encoded_df.union(
        encoded_df.withColumn("churn", 1 - F.col("churn"))
    )
    scored_df = (
        AdaBoost()
        .fit(TrainingData(conflicting_df, PLANE_FEATURE_SPACE))
        .score(encoded_df)
    )
    assert_same_rows(scored_df.select("score", "prediction").distinct(), [(0.5, 0)])


TIED_FEATURES = {
    "rare_flag": "double(id % 100 = 0)",
    "mostly_zero": "if(id % 20 < 17, 0, sqrt(id))",
    "constant": "7d",
    "few_values": "double(floor(log2(id + 1)))",
    "two_heavy_values": "double(if(id < 40, id, 100 + id % 2))",
}


def make_tied_data(spark, churn_expr: str) -> TrainingData:
    features = [f"{expr} as {name}" for name, expr in TIED_FEATURES.items()]
    df = spark.range(2000).selectExpr("id", *features, f"int({churn_expr}) as churn")
    return TrainingData(df, FeatureSpace(list(TIED_FEATURES)))


def test_tied_values_do_not_reduce_bin_count(spark):
    data = make_tied_data(spark, "id % 2")
    binned_pdf = Binning.fit(data, 32).with_bins(data.rows).toPandas()
    for index, name in enumerate(TIED_FEATURES):
        assert binned_pdf.bins.str[index].nunique() >= min(
            32, binned_pdf[name].nunique()
        )


@pytest.mark.parametrize("feature", ["rare_flag", "mostly_zero"])
def test_single_stump_separates_zero_from_nonzero(spark, feature):
    data = make_tied_data(spark, f"{feature} > 0")
    (stump,) = AdaBoost().fit(data).stumps
    assert (data.space.names[stump.feature], stump.error) == (feature, 0)


def test_kernel_approximation_error_is_bounded_for_rare_categories(spark):
    pdf = make_plane_data(spark, noisy)[1]
    pdf.loc[:199, "tier"] = [f"rare {i // 2}" for i in range(200)]
    df = spark.createDataFrame(pdf)
    space = FeatureSpace.fit(df)
    data = TrainingData(space.encode(df), space)
    features_df = (
        KernelMap.fit(data, 32, seed=1)
        .with_features(data.rows)
        .select("id", "features")
    )
    features = np.array(
        [v.toArray() for v in pdf.id.map(dict(features_df.collect()).get)]
    )

    x = pd.get_dummies(pdf[["x", "y", "tier"]], drop_first=True).to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    squared_norms = np.square(x).sum(axis=1)
    kernel = np.exp(
        -(squared_norms[:, None] + squared_norms - 2 * x @ x.T) / x.shape[1]
    )
    error = np.abs(features @ features.T - kernel)[:200]
    assert error.max() < 0.3 and error.diagonal().max() < 0.15 and error.mean() < 0.03


def test_kernel_features_match_exact_kernel_on_landmarks(spark):
    df, pdf = make_plane_data(spark, noisy, n=40)
    data = TrainingData(PLANE_FEATURE_SPACE.encode(df), PLANE_FEATURE_SPACE)
    features_by_id = dict(
        KernelMap.fit(data, 40, seed=1)
        .with_features(data.rows)
        .select("id", "features")
        .collect()
    )
    features = np.array([features_by_id[key].toArray() for key in pdf.id])

    x = np.column_stack([pdf.x, pdf.y, pdf.tier == "b", pdf.tier == "c"])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    kernel = np.exp(-np.square(x[:, None] - x).sum(axis=2) / (x.shape[1] * x.var()))
    np.testing.assert_allclose(features @ features.T, kernel, atol=1e-7)


def test_kernel_svm_learns_circular_decision_boundary(spark):
    def is_outside_circle(table, _):
        return np.hypot(table.x, table.y) > 1.5

    train_df, test_df = (
        PLANE_FEATURE_SPACE.encode(
            make_plane_data(spark, is_outside_circle, seed=seed)[0]
        )
        for seed in (1, 2)
    )
    model = KernelSvm().fit(TrainingData(train_df, PLANE_FEATURE_SPACE))
    scored_pdf = model.score(test_df).toPandas().sort_values("margin")
    assert brute_force.auc(scored_pdf.churn, scored_pdf.score) > 0.98
    assert scored_pdf.score.is_monotonic_increasing
    assert (scored_pdf.prediction == (scored_pdf.margin > 0)).all()
    ranked_df = (
        KernelSvm()
        .for_ranking()
        .fit(TrainingData(train_df, PLANE_FEATURE_SPACE))
        .score(test_df)
    )
    assert_same_rows(
        ranked_df.select("id", "margin"), zip(scored_pdf.id, scored_pdf.margin)
    )


def test_downsampling_is_stratified_and_deterministic(plane_data):
    sample, same_seed, other_seed = (
        plane_data.at_most(100, seed) for seed in (1, 1, 2)
    )
    assert sample.n_rows == 100
    assert sample.class_sizes == pytest.approx(
        np.divide(plane_data.class_sizes, 2), abs=0.5
    )
    assert (
        sample.rows.collect() == same_seed.rows.collect() != other_seed.rows.collect()
    )


def test_nested_pools_share_fit_concurrency_limit(spark):
    active_fits, active_counts = set(), []

    def fit(fit_id):
        with fit_slot(spark):
            active_fits.add(fit_id)
            time.sleep(0.05)
            active_counts.append(len(active_fits))
            active_fits.remove(fit_id)

    spark.conf.set(CONCURRENT_FITS_SETTING, 2)
    try:
        run_in_parallel(
            spark,
            lambda start: run_in_parallel(spark, fit, range(start, 9, 3)),
            range(3),
        )
    finally:
        spark.conf.unset(CONCURRENT_FITS_SETTING)
    assert (len(active_counts), max(active_counts)) == (9, 2)


@pytest.fixture(scope="module")
def plane_data(spark):
    return TrainingData(
        PLANE_FEATURE_SPACE.encode(make_plane_data(spark, noisy, n=200)[0]),
        PLANE_FEATURE_SPACE,
    )
