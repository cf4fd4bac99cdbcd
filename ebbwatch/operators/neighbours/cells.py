"""Spatially partition points into cells and find the candidate cells for each query.

All points start in the root, node 0. Each tree level splits every node into up to a few hundred
children, using a small sample of that node, until the leaves (cells) hold about `Layout.cell_rows`
points. One level supports a quarter of a million points and each further level 256 times as many,
so neither per-task work nor broadcast size grows with the data.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.functions.draws import uniform
from ebbwatch.operators.neighbours.blocks import NodeLookup, as_matrix
from ebbwatch.operators.neighbours.geometry import Metric, assign_partitions
from ebbwatch.operators.ordering import top_n_per_key
from ebbwatch.sources.workspace import materialize

# Points sampled per child node; enough to keep node sizes within about 50% of the target.
_SAMPLE_PER_CHILD = 64

_SPLIT_SCHEMA = pa.schema(
    {
        "node": "int64",
        "step": "int64",
        "part": "int64",
        "axis": "int64",
        "threshold": "double",
    }
)


@dataclass(frozen=True)
class Layout:
    """Settings for distributing the search across tasks. They never affect exact search results.

    A query probes more cells as the data grows. Adjacent cells are therefore bundled, with one
    more cell per bundle for every `bundle_step` points, and a query is sent once per bundle.
    """

    cell_rows: int = 1024
    fan_out: int = 256
    max_visitors: int = 8192
    max_broadcast_values: int = 2_000_000
    bundle_step: int = 40_000
    max_bundle_cells: int = 128


class Cells:
    """A spatial index of points (`id`, `point` and any payload), with their cell ID in `node`."""

    def __init__(
        self, points: DataFrame, metric: Metric, min_rows: int, layout: Layout
    ):
        self._metric, self._layout = metric, layout
        self._sample_per_child = max(_SAMPLE_PER_CHILD, 4 * min_rows)
        # Child ID = parent ID * stride + the child's index within its parent.
        self._stride = 2 * layout.fan_out * _SAMPLE_PER_CHILD

        points = materialize(points)
        self._cuts: list[NodeLookup] = []
        n_points = points.count()
        self.bundle_cells = min(
            max(n_points // layout.bundle_step, 1), layout.max_bundle_cells
        )
        for child_rows in self._level_sizes(n_points):
            self._cuts.append(self._learn_cuts(points, child_rows, min_rows))
        assigned = self.home_of(points)
        self.points = assigned if self.is_single else materialize(assigned)

    @property
    def is_single(self) -> bool:
        return not self._cuts

    def home_of(self, queries: DataFrame) -> DataFrame:
        """Add `node`, the leaf cell that each query falls into."""
        routed = queries.withColumn("node", F.lit(0).cast("long"))
        for splits in self._cuts:
            routed = self._descend(routed, splits)
        return routed

    def within_reach(
        self, queries: DataFrame, max_probes: int | None = None
    ) -> DataFrame:
        """Return one row per query and candidate cell.

        Candidates are the query's `home` cell and any cell that may hold a point within its search
        radius, `reach`. If cells are bundled, an exact search returns one row per query and bundle
        instead, listing the candidates in `cells`.

        With `max_probes`, a query keeps at most that many nodes per level, home first and then by
        distance. `probe` is then a probe limit sufficient for the query to reach this cell.
        """
        candidates = queries.withColumn("node", F.lit(0).cast("long"))
        if max_probes:
            candidates = candidates.withColumns({"probe": F.lit(1), "gap": F.lit(0.0)})
        levels = list(enumerate(self._boxes_from_cells_up))
        for height, boxes in reversed(levels):
            candidates = self._enter_children(
                candidates, boxes, self._stride**height, max_probes
            )
            # Below the top level, children are only ranked within each parent, so re-rank per query.
            if max_probes and height < len(levels) - 1:
                ranked = top_n_per_key(
                    candidates, ["id"], ["gap", "node"], max_probes, "_place"
                )
                candidates = ranked.withColumn(
                    "probe", F.greatest("probe", "_place")
                ).drop("_place")
        return candidates.drop("gap")

    def _level_sizes(self, n_points: int) -> list[int]:
        sizes, rows_per_node = [], self._layout.cell_rows
        while rows_per_node < n_points:
            sizes.insert(0, rows_per_node)
            rows_per_node *= self._layout.fan_out
        if self._stride ** len(sizes) >= 2**63:
            raise ValueError(
                f"{self._layout} needs too many levels for {n_points:,} points"
            )
        return sizes

    def _directory(self, entries: DataFrame, values_per_row: int) -> NodeLookup:
        max_rows = self._layout.max_broadcast_values // values_per_row
        return NodeLookup(entries, max_rows, self._layout.max_visitors)

    def _learn_cuts(
        self, points: DataFrame, child_rows: int, min_rows: int
    ) -> NodeLookup:
        metric = self._metric
        max_splits = self._stride - 1
        sample_rows = min(self._sample_per_child, child_rows)

        def fit_splits(sample: pa.Table) -> pa.Table:
            splits = metric.cuts(as_matrix(sample["point"]), sample_rows, min_rows)
            node = sample["node"][0].as_py()
            rows = [
                (node, step, *split)
                for step, split in enumerate(islice(splits, max_splits))
            ]
            return pa.Table.from_pylist(
                [dict(zip(_SPLIT_SCHEMA.names, r)) for r in rows], _SPLIT_SCHEMA
            )

        sample = self.home_of(
            points.filter(uniform("id", "cells", SEED) < sample_rows / child_rows)
        )
        schema = "node long, step long, part long, axis long, threshold double"
        splits = (
            sample.select("node", "point")
            .groupBy("node")
            .applyInArrow(fit_splits, schema)
        )
        return self._directory(splits, len(_SPLIT_SCHEMA))

    def _descend(self, df: DataFrame, splits: NodeLookup) -> DataFrame:
        stride, columns = self._stride, df.columns

        def route_to_child(block: pa.Table, entries: pa.Table) -> list:
            steps = entries.sort_by("step").select(["part", "axis", "threshold"])
            partitions = assign_partitions(
                as_matrix(block["point"]), zip(*map(np.asarray, steps.columns))
            )
            child_ids = block["node"].to_numpy() * stride + partitions
            return [child_ids if name == "node" else block[name] for name in columns]

        return splits.consult(df, route_to_child, df.schema)

    @cached_property
    def _boxes_from_cells_up(self) -> list[NodeLookup]:
        """The bounding box of each `child`, keyed by parent `node`, per level from the leaves up."""
        n_dims, levels = self._metric.width, []
        bounds = self.points.select(
            "node", F.col("point").alias("low"), F.col("point").alias("high")
        )
        for _ in self._cuts:
            boxes = bounds.groupBy(F.col("node").alias("child")).agg(
                F.array(*[F.expr(f"min(low[{axis}])") for axis in range(n_dims)]).alias(
                    "low"
                ),
                F.array(
                    *[F.expr(f"max(high[{axis}])") for axis in range(n_dims)]
                ).alias("high"),
            )
            boxes_by_parent = boxes.withColumn(
                "node", F.expr(f"child div {self._stride}")
            )
            levels.append(self._directory(boxes_by_parent, 2 * n_dims))
            bounds = levels[-1].entries
        return levels

    def _enter_children(
        self,
        candidates: DataFrame,
        boxes: NodeLookup,
        cells_per_child: int,
        max_probes: int | None,
    ) -> DataFrame:
        metric = self._metric
        columns = candidates.columns
        bundle_cells = self.bundle_cells
        is_bundled = bundle_cells > 1 and cells_per_child == 1 and not max_probes

        def select_children(block: pa.Table, entries: pa.Table) -> list:
            entries = entries.sort_by("child")
            children = entries["child"].to_numpy()
            distances = metric.to_boxes(
                *map(as_matrix, (block["point"], entries["low"], entries["high"]))
            )
            distances[
                block["home"].to_numpy()[:, None] // cells_per_child == children
            ] = -1
            is_candidate, updates = (
                ~(distances > block["reach"].to_numpy()[:, None]),
                {},
            )
            if max_probes:
                rank = (
                    distances.argsort(axis=1, stable=True)
                    .argsort(axis=1)
                    .astype(np.int32)
                    + 1
                )
                is_candidate &= rank <= max_probes
                probe = np.maximum(rank, block["probe"].to_numpy()[:, None])
                updates = {"probe": probe[is_candidate], "gap": distances[is_candidate]}
            row_idx, child_idx = np.nonzero(is_candidate)
            updates["node"], extra_cols = children[child_idx], []
            if is_bundled:
                bundles = updates["node"] // bundle_cells
                offsets = np.flatnonzero(
                    np.diff(row_idx, prepend=-1) | np.diff(bundles, prepend=-1)
                )
                extra_cols = [
                    pa.ListArray.from_arrays(
                        np.append(offsets, len(row_idx)), updates["node"]
                    )
                ]
                row_idx, updates["node"] = row_idx[offsets], bundles[offsets]
            return [
                updates[n] if n in updates else block[n].take(row_idx) for n in columns
            ] + extra_cols

        with_cells = candidates.withColumn("cells", F.lit(None).cast("array<long>"))
        return boxes.consult(
            candidates,
            select_children,
            (with_cells if is_bundled else candidates).schema,
        )
