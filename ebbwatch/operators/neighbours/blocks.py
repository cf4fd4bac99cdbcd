"""Co-locate query rows with their tree node's data and process them in blocks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.operators.small_tables import broadcast_if_small, collect_if_small
from ebbwatch.sources.workspace import materialize

# Takes a block of a node's queries and all of that node's data; returns the output columns.
Task = Callable[[pa.Table, pa.Table], list]

# Query rows per block, which bounds the size of the matrices inside a task.
BLOCK_ROWS = 512

# Sampling one in this many queries is enough to detect hot nodes.
SAMPLE_STEP = 32


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a two-dimensional array."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def apply_cogrouped(
    queries: DataFrame,
    node_data: DataFrame,
    task: Task,
    schema: StructType,
    max_visitors: int,
    block_rows: int = BLOCK_ROWS,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Cogroup `queries` and `node_data` by `node` and apply `task` to each group.

    A node with more than `max_visitors` queries is replicated, and its queries are salted by id.
    Queries are materialized for counting, unless a 1-in-`SAMPLE_STEP` `sample` is given to
    estimate the counts. All queries are processed either way.
    """
    rows_to_count, scale_factor = sample, SAMPLE_STEP
    if sample is None:
        queries = materialize(queries)
        rows_to_count, scale_factor = queries, 1
    replicas_expr = F.ceil(F.count("*") * scale_factor / max_visitors).alias("_copies")
    hot_nodes = broadcast_if_small(
        rows_to_count.groupBy("node").agg(replicas_expr).where("_copies > 1")
    )
    n_replicas = F.coalesce("_copies", F.lit(1))

    def group_by_salted_node(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(hot_nodes, "node", "left").select(*df.columns, salt)
        # Re-alias the columns to avoid ambiguous references when both sides share a source.
        return salted.toDF(*df.columns, "_copy").groupBy("node", "_copy")

    arrow_schema = to_arrow_schema(schema)

    def process_group(query_rows: pa.Table, node_rows: pa.Table) -> pa.Table:
        batches = _apply_in_blocks(
            task, query_rows, node_rows, arrow_schema, block_rows
        )
        return pa.Table.from_batches(batches, arrow_schema)

    query_groups = group_by_salted_node(queries, F.pmod(F.xxhash64("id"), n_replicas))
    node_groups = group_by_salted_node(
        node_data, F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    return query_groups.cogroup(node_groups).applyInArrow(process_group, schema)


class NodeLookup:
    """A lookup table of per-node metadata, such as splits. Broadcast if small, else shuffled."""

    def __init__(self, entries: DataFrame, max_broadcast_rows: int, max_visitors: int):
        self._max_visitors = max_visitors
        spark = entries.sparkSession
        rows = collect_if_small(entries, max_broadcast_rows)
        if rows is None:
            self.entries = materialize(entries)
            self._broadcast = None
        else:
            self.entries = spark.createDataFrame(rows, entries.schema)
            self._broadcast = spark.sparkContext.broadcast(rows)

    def consult(self, queries: DataFrame, task: Task, schema: StructType) -> DataFrame:
        """Apply `task` to each node's queries and lookup entries."""
        if self._broadcast is None:
            return apply_cogrouped(
                queries, self.entries, task, schema, self._max_visitors
            )
        broadcast = self._broadcast
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = dict(_group_by_node(broadcast.value))
            empty = broadcast.value.schema.empty_table()
            for batch in batches:
                for node, query_rows in _group_by_node(pa.Table.from_batches([batch])):
                    yield from _apply_in_blocks(
                        task, query_rows, entries.get(node, empty), arrow_schema
                    )

        return queries.sortWithinPartitions("node").mapInArrow(
            process_partition, schema
        )


def _group_by_node(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    sorted_table = table.sort_by("node")
    groups = np.unique(
        sorted_table["node"].to_numpy(), return_index=True, return_counts=True
    )
    for node, start, length in zip(*groups):
        yield int(node), sorted_table.slice(start, length)


def _apply_in_blocks(
    task: Task,
    query_rows: pa.Table,
    node_rows: pa.Table,
    schema: pa.Schema,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(query_rows), block_rows):
        columns = task(query_rows.slice(start, block_rows), node_rows)
        yield from pa.table(columns, schema=schema).to_batches()
