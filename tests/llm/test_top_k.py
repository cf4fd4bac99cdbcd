import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.errors import InputError
from ebbwatch.llm import top_k
from ebbwatch.llm.top_k import quantise, top_inner_products
from tests.llm import brute_force, corpus
from tests.llm.corpus import table

DDL = "vec_id long, vector array<long>"


def make_clustered_vectors(n, norm_sigma):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(20, 16))[rng.integers(20, size=n)]
    directions += rng.normal(scale=0.05, size=directions.shape)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * 200 * rng.lognormal(0, norm_sigma, (n, 1))).astype(int)


def search(spark, queries, vectors, k, **options):
    dfs = (
        corpus.with_clashing_columns(table(spark, rows, DDL))
        for rows in (queries, vectors)
    )
    return sorted(map(tuple, top_inner_products(*dfs, k, True, **options).collect()))


@pytest.mark.parametrize(
    "spread_of_lengths, k, tile_rows", [(0, 5, 16_384), (1, 5, 100), (1, 9, 7)]
)
def test_matches_brute_force(spark, spread_of_lengths, k, tile_rows):
    rows = make_clustered_vectors(min(30 * tile_rows, 2500), spread_of_lengths).tolist()
    vectors = dict(enumerate([*rows, *[rows[0]] * 80, *[[0] * 16] * 45]))
    queries = {i: vector for i, vector in vectors.items() if i % 20 == 0}
    actual = search(
        spark, list(queries.items()), list(vectors.items()), k, tile_rows=tile_rows
    )
    assert actual == brute_force.top_k_matches(queries, vectors, k)


def test_handles_edge_case_vectors(spark):
    valid = {1: [-3, -4], 2: [5, 1], 3: [], 4: [1, 1, 9]}
    valid |= {5: [2**40, 1], 6: [2**62, 0], 7: [2**14, 3]}
    rows = [
        *valid.items(),
        (2, [5, 1]),
        (2, [6, 6]),
        (None, [9, 9]),
        (8, None),
        (9, [1, None]),
    ]
    assert search(spark, rows, rows, 10, tile_rows=3) == brute_force.top_k_matches(
        valid, valid, 10
    )


def test_handles_empty_tables_and_rejects_float_vectors(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []
    float_df = table(spark, [(1, [0.5])], "vec_id long, vector array<double>")
    with pytest.raises(InputError, match="integers"):
        top_inner_products(float_df, float_df, 1)


def test_quantise_scales_values_and_nulls_invalid_vectors(spark):
    rows = [[0.5, -0.001], [float("nan")], [1, float("-inf")], [None, 1], None, []]
    vectors_df = table(spark, list(enumerate(rows)), "n int, v array<float>").orderBy(
        "n"
    )
    actual = [row[0] for row in vectors_df.select(quantise("v", 256)).collect()]
    assert actual == [[128, -1], None, None, None, None, []]


@pytest.mark.parametrize("spread_of_lengths", [0, 1.5])
def test_prunes_most_candidates_by_coordinates_or_norm(monkeypatch, spread_of_lengths):
    matrix = make_clustered_vectors(12_000, spread_of_lengths)
    pair_counts = []
    verify = top_k._verify

    def verify_spy(queries, rows, bucket, columns, thresholds):
        pair_counts.append(len(rows) * len(columns))
        return verify(queries, rows, bucket, columns, thresholds)

    monkeypatch.setattr(top_k, "_verify", verify_spy)
    norms = np.linalg.norm(matrix, axis=1)
    vectors = pa.table(
        {"vec_id": range(len(matrix)), "vector": list(matrix), "length": norms}
    )
    matches = top_k._search_tile(
        vectors[:1].append_column("floor", [[0]]), vectors, 5, False
    )
    assert matches["score"].to_pylist() == sorted(matrix @ matrix[0], reverse=True)[:5]
    assert sum(pair_counts) < len(matrix) / 4
