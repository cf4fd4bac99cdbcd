"""Distributed k-nearest-neighbour (kNN) join of encoded rows.

1. Partition the reference rows into cells of nearby points.
2. Search each query's home cell. The k-th distance there is an upper bound on the true one.
3. Probe only the cells whose bounding box is within that distance of the query.
4. Select the k nearest candidates from the probed cells.

Pruning never discards a true neighbour, so the result is exact, and a query typically probes
only a few cells. The method follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest
Neighbor Joins using MapReduce" (2012), with bounding boxes in place of their Voronoi cells.

With many independent features, almost no cells can be pruned, although few contain a true
neighbour. The approximate search therefore probes cells nearest first up to a probe budget: the
smallest number of cells per query that achieves the target recall on a sample of the queries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.domain import SEED
from ebbwatch.functions.draws import uniform
from ebbwatch.operators.encoding import Encoding
from ebbwatch.operators.neighbours.blocks import (
    BLOCK_ROWS,
    SAMPLE_STEP,
    as_matrix,
    apply_cogrouped,
)
from ebbwatch.operators.neighbours.cells import Cells, Layout
from ebbwatch.operators.neighbours.embedding import Embedding
from ebbwatch.operators.neighbours.geometry import Metric
from ebbwatch.operators.ordering import first_n_per_key, top_n_per_key
from ebbwatch.operators.scaling import ScalingParams
from ebbwatch.sources.workspace import materialize

N_NEIGHBOURS = 5

# Presets for `recall`. APPROXIMATE targets 90% recall plus a margin for sampling error.
EXACT, APPROXIMATE = 1.0, 0.95

_UNLIMITED_BUDGET = 2**31 - 1


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each row's `k` nearest neighbours, on standardised features if `scaling` is set.

    A `recall` below 1 returns about that fraction of the true neighbours, using a probe budget
    estimated from about `recall_sample` queries.

    A `stretch` above 1 prunes cells that could improve a distance by less than that factor, so a
    returned neighbour is at most `stretch` times as far as the true one (Arya et al., 1998).

    Results contain `id`, a 1-based `position`, `neighbour_id` and the exact `distance`. Ties go
    to the smaller id. Each `carry` column of the neighbour is included as `neighbour_<name>`,
    which avoids a potentially skewed join on neighbour ids.
    """

    space: Encoding
    scaling: ScalingParams | None = None
    k: int = N_NEIGHBOURS
    recall: float = EXACT
    recall_sample: int = 2000
    stretch: float = 1.0
    layout: Layout = Layout()

    def between(
        self, query_df: DataFrame, reference_df: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Find the nearest reference rows for each query. Ids must be unique in each input."""
        candidates_df = self._candidates(
            self._points(query_df), self._points(reference_df, carry), self.k
        )
        return self._best(candidates_df)

    def within(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Find each row's nearest neighbours in the same DataFrame, excluding self-matches."""
        points_df = self._points(df, carry)
        candidates_df = self._candidates(points_df.drop(*carry), points_df, self.k + 1)
        return self._best(candidates_df.filter(F.col("id") != F.col("neighbour_id")))

    @cached_property
    def _embedding(self) -> Embedding:
        return Embedding(self.space, self.scaling)

    def _points(self, encoded_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        return self._embedding.with_points(encoded_df).select("id", "point", *carry)

    def _candidates(
        self, query_df: DataFrame, reference_df: DataFrame, k: int
    ) -> DataFrame:
        # Among duplicate points, only the k with the smallest ids can be selected.
        # Sorting by hash first avoids comparing full point arrays.
        hashed_df = reference_df.withColumn("_hash", F.xxhash64("point"))
        eligible_df = first_n_per_key(hashed_df, ["_hash", "point"], ["id"], k).drop(
            "_hash"
        )
        cells = Cells(eligible_df, self._embedding.metric, k, self.layout)
        assigned_df = cells.home_of(query_df)
        if cells.is_single:
            return self._nearest_per_cell(
                assigned_df.withColumn("radius", F.lit(np.inf)), cells, k
            )
        probe_radius = F.col("radius") / self.stretch**2
        bounded_df = self._with_radius(assigned_df, cells, k).withColumn(
            "reach", probe_radius
        )
        if self.recall >= EXACT and cells.bundle_cells == 1:
            return self._nearest_per_cell(cells.within_reach(bounded_df), cells, k)
        # Each probe duplicates its query row, so with many probes materialize only the queries.
        bounded_df = materialize(bounded_df)
        budget = (
            self._probe_budget(bounded_df, cells, k) if self.recall < EXACT else None
        )
        query_sample_df = bounded_df.filter(
            uniform("id", "crowding", SEED) < 1 / SAMPLE_STEP
        )
        probes_df = cells.within_reach(bounded_df, budget)
        probe_sample_df = cells.within_reach(query_sample_df, budget)
        return self._nearest_per_cell(probes_df, cells, k, sample=probe_sample_df)

    def _probe_budget(self, bounded_df: DataFrame, cells: Cells, k: int) -> int:
        """Estimate the probes per query for the target recall from an exact search on a sample."""
        fraction = self.recall_sample / max(bounded_df.count(), 1)
        sample_df = bounded_df.filter(uniform("id", "recall", SEED) < fraction)
        candidates_df = self._nearest_per_cell(
            cells.within_reach(sample_df, _UNLIMITED_BUDGET), cells, k, "probe"
        )
        exact_df = top_n_per_key(
            candidates_df, ["id"], ["squared", "probe"], k, "position"
        )
        # In a self-join each row matches itself first, so exclude that match from the estimate.
        probes_df = exact_df.filter(F.col("position") > k - self.k)
        budget_df = probes_df.selectExpr(
            f"percentile_disc({self.recall}) within group (order by probe)"
        )
        return int(budget_df.first()[0] or 1)

    def _with_radius(self, assigned_df: DataFrame, cells: Cells, k: int) -> DataFrame:
        metric = self._embedding.metric

        def compute_kth_distance(block: pa.Table, cell: pa.Table) -> list:
            *_, distances = metric.nearest(
                as_matrix(block["point"]), as_matrix(cell["point"]), k, np.inf
            )
            return [
                block["id"],
                block["point"],
                block["node"],
                distances.reshape(len(block), k)[:, -1],
            ]

        schema = StructType.fromDDL(
            "id string, point array<double>, home long, radius double"
        )
        schema["id"].dataType = assigned_df.schema["id"].dataType
        reference_df = cells.points.select("node", "point")
        return apply_cogrouped(
            assigned_df,
            reference_df,
            compute_kth_distance,
            schema,
            self.layout.max_visitors,
        )

    def _nearest_per_cell(
        self,
        probes_df: DataFrame,
        cells: Cells,
        k: int,
        *extra_cols: str,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        metric = self._embedding.metric
        query_cols = ["id", *extra_cols]
        neighbour_fields = [
            field
            for field in cells.points.schema
            if field.name not in ("point", "node")
        ]
        reference_df = cells.points
        max_queries = self.layout.max_visitors
        query_df = probes_df.select(
            *query_cols, "point", "node", "radius", *{"cells"} & set(probes_df.columns)
        )

        def find_nearest(block: pa.Table, cell: pa.Table) -> list:
            cell = cell.sort_by("id")
            if "cells" in block.column_names:
                query_idx, ref_idx, distances = _nearest_in_probed_cells(
                    metric, block, cell, k
                )
            else:
                points = as_matrix(block["point"]), as_matrix(cell["point"])
                query_idx, ref_idx, distances = metric.nearest(
                    *points, k, block["radius"].to_numpy()
                )
            return [
                *(block[name].take(query_idx) for name in query_cols),
                distances,
                *(cell[field.name].take(ref_idx) for field in neighbour_fields),
            ]

        schema = StructType([probes_df.schema[name] for name in query_cols]).add(
            "squared", "double"
        )
        for field in neighbour_fields:
            schema.add(f"neighbour_{field.name}", field.dataType)
        if "cells" not in query_df.columns:
            return apply_cogrouped(
                query_df, reference_df, find_nearest, schema, max_queries, sample=sample
            )
        bundle_id = F.expr(f"node div {cells.bundle_cells}")
        reference_df = reference_df.withColumns(
            {"_cell": F.col("node"), "node": bundle_id}
        )
        # Each replica of a bundle should serve at least as many queries as it has points.
        max_queries = max(max_queries, cells.bundle_cells * self.layout.cell_rows)
        return apply_cogrouped(
            query_df,
            reference_df,
            find_nearest,
            schema,
            max_queries,
            2 * max_queries,
            sample,
        )

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        top_k_df = top_n_per_key(
            candidates_df, ["id"], ["squared", "neighbour_id"], self.k, "position"
        )
        neighbour_cols = [
            name for name in candidates_df.columns if name.startswith("neighbour_")
        ]
        return top_k_df.select(
            "id", "position", *neighbour_cols, F.sqrt("squared").alias("distance")
        )


def _nearest_in_probed_cells(
    metric: Metric, query_table: pa.Table, reference_table: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `Metric.nearest`, restricting each query to the reference points in its `cells`."""
    queries = as_matrix(query_table["point"])
    references = as_matrix(reference_table["point"])
    radius = query_table["radius"].to_numpy()
    ref_cell_ids = reference_table["_cell"].to_numpy()
    cell_lists = query_table["cells"].combine_chunks()
    probe_query_idx = cell_lists.value_parent_indices().to_numpy()
    probe_cell_ids = cell_lists.flatten().to_numpy()
    candidates = []
    for cell_id in np.unique(probe_cell_ids):
        cell_queries = probe_query_idx[probe_cell_ids == cell_id]
        cell_refs = np.flatnonzero(ref_cell_ids == cell_id)
        for block in np.split(
            cell_queries, range(BLOCK_ROWS, len(cell_queries), BLOCK_ROWS)
        ):
            query_idx, match_idx, block_distances = metric.nearest(
                queries[block], references[cell_refs], k, radius[block]
            )
            candidates.append((block[query_idx], cell_refs[match_idx], block_distances))
    query_idx, ref_idx, distances = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ref_idx, distances, query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx[order], query_idx[order])
        < k
    ]
    return query_idx[top_k], ref_idx[top_k], distances[top_k]
