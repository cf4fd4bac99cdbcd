from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.neighbours import (
    APPROXIMATE,
    Embedding,
    Layout,
    NeighbourSearch,
)
from ebbwatch.operators.neighbours.cells import Cells
from ebbwatch.operators.neighbours.geometry import Metric
from tests import brute_force
from tests.support import assert_same_rows

SPACE = FeatureSpace(["x", "y"], [], {"c": list("abcd")})

# Force the large-table code paths: two levels of tiny cells, skewed nodes and no broadcasting.
HUGE_TABLE_LAYOUT = Layout(
    cell_rows=20, fan_out=6, max_visitors=60, max_broadcast_values=0
)


def make_grid_rows(spark, n: int, seed: int):
    """Generate coarse grid points with tied distances, one-third duplicates and one outlier."""
    rng = np.random.default_rng(seed)
    values = np.column_stack(
        [rng.integers(0, 25, (n, 2)), np.eye(4)[rng.integers(0, 4, n), 1:]]
    )
    values[: n // 3] = values[0]
    values[-1, 0] = 1e9
    pdf = pd.DataFrame(values, [f"r{i}" for i in rng.permutation(n)], SPACE.names)
    rows = [
        (
            key,
            float(row.x),
            float(row.y),
            [name for name in SPACE.indicators if row[name]],
        )
        for key, row in pdf.iterrows()
    ]
    schema = "id string, x double, y double, indicators array<string>"
    return spark.createDataFrame(rows, schema), pdf


@pytest.mark.parametrize("layout", [Layout(cell_rows=40), HUGE_TABLE_LAYOUT])
def test_search_within_table_matches_brute_force(spark, layout):
    df, pdf = make_grid_rows(spark, 700, seed=1)
    actual = NeighbourSearch(SPACE, layout=layout).within(df)
    assert_same_rows(actual, brute_force.nearest(pdf, pdf, 5, skip_self=True))


def test_search_between_tables_matches_brute_force_with_passthrough_columns(spark):
    (query_df, query_pdf), (index_df, index_pdf) = make_grid_rows(
        spark, 200, 2
    ), make_grid_rows(spark, 700, 3)
    search = NeighbourSearch(SPACE, k=3, layout=Layout(cell_rows=20, fan_out=6))
    expected = [
        (key, rank, neighbour_id, index_pdf.x[neighbour_id], distance)
        for key, rank, neighbour_id, distance in brute_force.nearest(
            query_pdf, index_pdf, 3
        )
    ]
    assert_same_rows(search.between(query_df, index_df, carry=["x"]), expected)


def test_stretch_bounds_distance_approximation_ratio(spark):
    df, pdf = make_grid_rows(spark, 700, seed=4)
    actual = (
        NeighbourSearch(SPACE, stretch=1.5, layout=Layout(cell_rows=20))
        .within(df)
        .collect()
    )
    exact_distances = {
        (key, rank): d
        for key, rank, _, d in brute_force.nearest(pdf, pdf, 5, skip_self=True)
    }
    assert len(actual) == len(exact_distances)
    assert all(
        row.distance <= 1.5 * exact_distances[row.id, row.position] + 1e-9
        for row in actual
    )


@pytest.mark.parametrize("fan_out", [1024, 32])
def test_approximate_search_probes_small_fraction_of_cells(spark, monkeypatch, fan_out):
    values = np.random.default_rng(0).normal(size=(30_600, 16))
    pdf = pd.DataFrame(values, columns=[f"x{axis}" for axis in range(16)])
    df = spark.createDataFrame(pdf.reset_index(names="id"))
    query_df = df.where("id < 600")
    index_df = df.where("id >= 600")
    probe_dfs, within_reach = [], Cells.within_reach

    def within_reach_spy(*args):
        probe_dfs.append(within_reach(*args))
        return probe_dfs[-1]

    monkeypatch.setattr(Cells, "within_reach", within_reach_spy)
    exact = NeighbourSearch(FeatureSpace(list(pdf)), layout=Layout(100, fan_out))
    exact.between(query_df, index_df)
    approximate = replace(exact, recall=APPROXIMATE, recall_sample=200)
    actual = {
        (row.id, row.neighbour_id)
        for row in approximate.between(query_df, index_df).collect()
    }

    expected = {
        (key, neighbour_id)
        for key, _, neighbour_id, _ in brute_force.nearest(pdf[:600], pdf[600:], 5)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert probe_dfs[0].count() > 200 * 600
    assert probe_dfs[-1].count() < probe_dfs[0].count() / 5


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_other_rows_when_fewer_than_k(spark, n_rows):
    df, pdf = make_grid_rows(spark, 6, seed=5)
    subset_pdf = pdf.head(n_rows)
    actual = NeighbourSearch(SPACE).within(
        df.where(F.col("id").isin(list(subset_pdf.index)))
    )
    assert_same_rows(
        actual, brute_force.nearest(subset_pdf, subset_pdf, 5, skip_self=True)
    )


def test_cell_sizes_and_probes_per_query_are_bounded(spark):
    df = spark.range(20_000).select("id", F.rand(1).alias("x"), F.rand(2).alias("y"))
    embedding = Embedding(FeatureSpace(["x", "y"]))
    cells = Cells(embedding.with_points(df), embedding.metric, 5, Layout(cell_rows=200))
    sizes_df = cells.points.groupBy("node").count()
    n_cells, max_cell_rows = sizes_df.agg(F.count("*"), F.max("count")).first()
    query_df = cells.points.withColumns(
        {"home": F.col("node"), "reach": F.lit(0.01**2)}
    )
    assert n_cells > 100
    assert max_cell_rows < 400
    assert cells.within_reach(query_df).count() < 2 * 20_000


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 12))
def test_bounding_box_distance_is_lower_bound_on_point_distance(seed, n_points):
    rng = np.random.default_rng(seed)
    metric = Metric(2, 3, np.append(0, np.sort(rng.exponential(9, 6))))
    codes = [
        -np.sort(-rng.permutation([0, 0, 0, *range(1, 7)])[:3])
        for _ in range(n_points + 1)
    ]
    query, *points = np.column_stack([rng.normal(size=(n_points + 1, 2)), codes])
    points = np.array(points)
    bound = metric.to_boxes(
        query[None], points.min(axis=0)[None], points.max(axis=0)[None]
    )
    assert bound.item() <= metric.between(np.tile(query, (n_points, 1)), points).min()


@pytest.mark.parametrize("layout", [Layout(cell_rows=20), HUGE_TABLE_LAYOUT])
def test_batching_cells_reduces_shuffled_rows_and_preserves_result(
    spark, monkeypatch, layout
):
    df, pdf = make_grid_rows(spark, 700, seed=6)
    probe_dfs, within_reach = [], Cells.within_reach

    def within_reach_spy(*args):
        probe_dfs.append(within_reach(*args))
        return probe_dfs[-1]

    monkeypatch.setattr(Cells, "within_reach", within_reach_spy)
    actual = NeighbourSearch(SPACE, layout=replace(layout, bundle_step=50)).within(df)
    assert_same_rows(actual, brute_force.nearest(pdf, pdf, 5, skip_self=True))
    n_shuffled, n_cells_probed = (
        probe_dfs[0].agg(F.count("*"), F.sum(F.size("cells"))).first()
    )
    assert n_shuffled < 0.8 * n_cells_probed
