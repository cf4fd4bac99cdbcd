"""Tests that jobs expressible in SQL match their reference queries."""

import pytest

from ebbwatch.plans import (
    evaluation,
    features,
)
from ebbwatch.plans.sql import load_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job", [features.customer_features, evaluation.model_leaderboard]
)
def test_job_matches_sql_on_supplied_tables(spark, supplied_dir, job):
    assert_matches_sql(
        job(spark, supplied_dir), load_statement(job.__name__), supplied_dir
    )
