import random
from collections import defaultdict
from itertools import combinations

import pytest

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm import brute_force, corpus
from tests.llm.corpus import generate_text, table


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, spread_out):
    long_text = generate_text(3, 40_000)
    near_duplicates = [
        f"{generate_text(seed % 3, 600)} {generate_text(seed, seed % 9)}"
        for seed in range(40)
    ]
    rows = corpus.generate_docs_with_duplicates(1) + list(
        enumerate([*near_duplicates, near_duplicates[0].upper(), long_text], 20_000)
    )
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in rows}
    distinct_fingerprints = set(fingerprints.values())
    groups = brute_force.components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 4)
    )
    assert max(map(len, groups)) > 5
    component_ids = {
        fp: min(i for i in fingerprints if fingerprints[i] in group)
        for group in groups
        for fp in group
    }

    result = near_duplicate_groups(
        corpus.with_clashing_columns(table(spark, rows))
    ).collect()
    actual = sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == sorted(
        (i, fp, component_ids[fp]) for i, fp in fingerprints.items()
    )


@pytest.mark.parametrize(
    "distance, segments, tile_rows", [(4, 3, 512), (4, 3, 8), (5, 2, 30), (3, 6, 8)]
)
def test_edges_yield_same_components_as_all_pairs_search(
    spark, spread_out, distance, segments, tile_rows
):
    rng, fingerprints = random.Random(distance), set()

    def flip_random_bits(fp, n_bits):
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(150):
        fp = rng.getrandbits(64)
        fingerprints |= {
            fp,
            flip_random_bits(fp, distance),
            flip_random_bits(fp, distance + 1),
        }
    fingerprints |= {flip_random_bits(fp, rng.randrange(2, 7)) for _ in range(300)}
    fingerprints = [fp - 2**64 * (fp >> 63) for fp in fingerprints]

    config = SimHashConfig(
        max_distance=distance, segments=segments, tile_rows=tile_rows
    )
    edges = find_near_duplicate_edges(
        table(spark, [(fp,) for fp in fingerprints], "fingerprint long"), config
    ).collect()
    expected = brute_force.components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert brute_force.components(fingerprints, edges) == expected


def test_dense_group_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [(1 << a) | (1 << b) for a, b in combinations(range(50), 2)]
    edges = find_near_duplicate_edges(
        table(spark, list(zip(fingerprints)), "fingerprint long"), SimHashConfig()
    ).collect()
    assert len(brute_force.components(fingerprints, edges)) == 1
    assert len(edges) < 10 * len(fingerprints)


def test_connected_components_handles_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-(10**12), 10**12), 500)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *[(nodes[200], node) for node in nodes[200:400]],
    ]
    edges += zip(nodes[400::2], nodes[401::2])
    groups = defaultdict(set)
    for node, root in connected_components(
        table(spark, edges, "a long, b long"), 10
    ).collect():
        groups[root].add(node)
    assert set(map(frozenset, groups.values())) == brute_force.components(nodes, edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 300) for seed in range(4))
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (8, c), (8, d)]
    docs = table(spark, [*rows, (10, None), (11, ""), (12, " ")])
    deduped_rows = drop_near_duplicates(corpus.with_clashing_columns(docs)).collect()
    assert len(deduped_rows) == 5
    assert {row[:2] for row in deduped_rows} == {
        (3, a),
        (None, b),
        (8, c),
        (8, d),
        (10, None),
    }
    corpus.assert_clashing_columns_unchanged(deduped_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
