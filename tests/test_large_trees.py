"""Tests for large-dataset tree training, with size limits lowered so small tables trigger it."""

from dataclasses import replace

import numpy as np
import pytest

from ebbwatch.models import CLASSIFIERS, TrainingData, spark_ml, tree_scorer
from ebbwatch.models.splits import SplitRule
from tests.test_models import PLANE_FEATURE_SPACE, noisy, make_plane_data


@pytest.fixture(scope="module")
def data(spark):
    return TrainingData(
        PLANE_FEATURE_SPACE.encode(make_plane_data(spark, noisy, n=4000)[0]),
        PLANE_FEATURE_SPACE,
    )


def fit_as_large_dataset(
    name: str, data: TrainingData, **params
) -> tree_scorer.TreeScorer:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark_ml, "MAX_SPARK_ML_ROWS", 0)
        scorer = replace(CLASSIFIERS[name], **params).fit(data)
    assert isinstance(scorer, tree_scorer.TreeScorer)
    return scorer


def scores(scorer, data: TrainingData):
    return scorer.score(data.rows).select("id", "score", "prediction")


def test_split_features_are_sampled_uniformly_without_replacement():
    subsets = SplitRule(np.ones(25, int), 5, 30, 1).draw(
        20_000, np.random.default_rng(0)
    )
    assert subsets.shape == (20_000, 5) and (np.diff(subsets) > 0).all()
    np.testing.assert_allclose(np.bincount(subsets.ravel()), 4000, rtol=0.06)


@pytest.mark.parametrize("n_rows", [0, 500])
def test_node_sums_returns_row_count_and_target_sum_per_bin(n_rows):
    rng = np.random.default_rng(0)
    bins = rng.integers(4, size=(2, n_rows), dtype=np.uint8)
    target = rng.integers(-9, 9, n_rows)
    active_indices = np.array(
        [rng.choice([2, 3, 5], n_rows), rng.choice([4, 5], n_rows)], np.uint8
    )
    sums = SplitRule(np.array([4, 4, 1, 1, 1]), 5, 5, 1).node_sums(
        bins, active_indices, 1 + 1j * target
    )
    masks = [
        np.ones(n_rows, bool),
        *(bin_ids == i for bin_ids in bins for i in range(4)),
    ]
    masks += [(active_indices == indicator).any(axis=0) for indicator in (2, 3, 4)]
    assert list(sums) == [complex(mask.sum(), target[mask].sum()) for mask in masks]
