"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.scratch import persist_table, temporary

MAX_EDGES_PER_TASK = 200_000


class UnionFind:
    """Disjoint sets over `range(size)`. `root` maps each element to the minimum of its set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (roots_differ := self.root[a] != self.root[b]).any():
            a = self.root[a[roots_differ]]
            b = self.root[b[roots_differ]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a persisted table mapping each `node` in `edges` (`a`, `b`) to its component's `root`.

    Uses randomised graph contraction: each node maps to the node with the smallest hash among
    itself and its neighbours. Each step shrinks any graph, even a long chain, by a constant
    fraction. Once at most `max_task_edges` edges remain, the rest is solved in a single task.
    """
    return _contract_graph(edges, max_task_edges, step=0)


def _contract_graph(edges: DataFrame, max_task_edges: int, step: int) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    with temporary(canonical_edges.filter("a != b").distinct(), "links") as edges:
        if edges.count() <= max_task_edges:
            return persist_table(
                edges.coalesce(1).mapInArrow(
                    _find_local_components, "node long, root long"
                ),
                "roots",
            )

        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        priority = partial(F.xxhash64, F.lit(step))
        candidate = F.when(priority("a") < priority("b"), F.col("a")).otherwise(
            F.col("b")
        )
        aggs = F.min_by(candidate, priority(candidate)).alias("to"), F.count("*").alias(
            "count"
        )
        with temporary(endpoints.groupBy("node").agg(*aggs), "moves") as node_mapping:
            edges = edges.withColumn("salt", F.xxhash64("a", "b"))
            for endpoint in ("a", "b"):
                endpoint_mapping = node_mapping.withColumnRenamed("node", endpoint)
                joined = salted_join(edges, endpoint_mapping, [endpoint], F.col("salt"))
                edges = joined.drop(endpoint).withColumnRenamed("to", endpoint)
            contracted_roots = _contract_graph(
                edges, max_task_edges, step + 1
            ).withColumnRenamed("node", "to")

            # A contracted group with no remaining edges is a complete component.
            groups = (
                node_mapping.groupBy("to").count().join(contracted_roots, "to", "left")
            )
            with temporary(
                groups.withColumn("root", F.coalesce("root", "to")), "groups"
            ) as groups:
                roots = salted_join(
                    node_mapping.drop("count"), groups, ["to"], F.xxhash64("node")
                )
                return persist_table(roots.select("node", "root"), "roots")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.link(*node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[union_find.root]})
