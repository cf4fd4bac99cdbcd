"""Tests that model training and neighbour search limit the data they write to disk."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from ebbwatch.models import TrainingData
from ebbwatch.operators.neighbours import Layout, NeighbourSearch
from ebbwatch.operators.training_sets import prepare_training_sets
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_models import noisy, make_plane_data
from tests.test_neighbours import SPACE, make_grid_rows


@pytest.fixture
def stored(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame checkpointed during the test."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def test_large_search_does_not_checkpoint_rows_per_probe_or_level(spark, stored):
    df, pdf = make_grid_rows(spark, 700, seed=7)
    layout = Layout(cell_rows=20, fan_out=6, bundle_step=200)
    actual = (
        NeighbourSearch(SPACE, layout=layout)
        .within(df, carry=["x"])
        .drop("neighbour_x")
    )
    assert_same_rows(actual, brute_force.nearest(pdf, pdf, 5, skip_self=True))
    assert max(checkpoint_df.count() for checkpoint_df in stored) == len(pdf)
    assert sum("x" in checkpoint_df.columns for checkpoint_df in stored) == 2


def test_training_data_prunes_unused_columns_before_shuffle(spark):
    training_sets = prepare_training_sets(make_plane_data(spark, noisy)[0])
    data = TrainingData.from_sets(training_sets)
    assert data.rows.columns == ["id", "churn", "x", "y", "indicators"]
    assert data.rows.count() == training_sets.train.count()
