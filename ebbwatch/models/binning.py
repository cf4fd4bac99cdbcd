"""Quantile binning of numeric features, and training rows packed into blocks of bin indices."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.models.base import TrainingData, fit_slot
from ebbwatch.models.row_blocks import cached_blocks, pack_blocks
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.neighbours import as_matrix
from ebbwatch.operators.vectors import numeric_feature_array
from ebbwatch.sources.workspace import materialize

_BLOCK_ROWS = 65_536

# Each feature is range-partitioned for sorting: the target rows per range, and the number of
# values sampled per range to estimate the boundaries.
RANGE_ROWS, _SAMPLE_PER_RANGE = 500_000, 100


@dataclass(frozen=True)
class Binning:
    """A global bin index: the bins defined by each numeric feature's `edges`, then indicators."""

    space: FeatureSpace
    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, data: TrainingData, n_bins: int) -> Self:
        """Fit edges on all rows, giving each feature at least `n_bins` bins or one per value.

        Edges follow the quantiles of both the rows and the distinct values, so ties cannot collapse
        the bins. A frequent value gets its own bin, and edges lie midway between adjacent values.
        """
        ranges = _bin_ranges(data, n_bins)

        def compute_edges(feature: int) -> list[float]:
            gaps = (
                (lower, upper) for (_, lower), (upper, _) in pairwise(ranges[feature])
            )
            # Spark's Bucketizer requires at least one edge, even for a constant feature.
            return [max(a / 2 + b / 2, math.nextafter(a, b)) for a, b in gaps] or [0.0]

        return cls(
            data.space,
            [compute_edges(feature) for feature in range(len(data.space.numeric))],
        )

    @cached_property
    def starts(self) -> list[int]:
        """The offset of each feature's first bin, followed by the total number of bins."""
        sizes = [len(edges) + 1 for edges in self.edges] + [1] * len(
            self.space.indicators
        )
        return np.cumsum([0, *sizes]).tolist()

    @property
    def compact(self) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
        """A serializable function that maps numeric values and indicator slots to two arrays.

        Both have one column per input row. The first holds each numeric feature's zero-based bin.
        The second holds the feature indices of active indicators, padded with the feature count.
        """
        return partial(
            _bin_features, list(map(np.array, self.edges)), len(self.space.names)
        )

    def with_bins(self, encoded: DataFrame) -> DataFrame:
        """Add `bins`, with one global bin index per numeric feature and per active indicator."""
        value_cols = {
            f"_value_{index}": column(name)
            for index, name in enumerate(self.space.numeric)
        }
        bucket_cols = [f"{name}_bucket" for name in value_cols]
        bucketizer = Bucketizer(
            splitsArray=[[-math.inf, *edges, math.inf] for edges in self.edges],
            inputCols=list(value_cols),
            outputCols=bucket_cols,
        )
        numeric_bins = [
            F.expr(f"int({name}) + {start}")
            for name, start in zip(bucket_cols, self.starts)
        ]
        indicator_bins = F.transform(
            "_slots", lambda slot: slot + self.starts[len(bucket_cols)]
        )
        input_df = self.space.with_slots(encoded).withColumns(value_cols)
        binned_df = bucketizer.transform(input_df).withColumn(
            "bins", F.concat(F.array(*numeric_bins), indicator_bins)
        )
        return binned_df.drop("_slots", *value_cols, *bucket_cols)


def _bin_ranges(
    data: TrainingData, n_bins: int
) -> dict[int, list[tuple[float, float]]]:
    """Return the (min, max) of each bin in ascending order, keyed by numeric feature index."""
    n_rows = data.n_rows
    n_ranges = math.ceil(data.n_rows / RANGE_ROWS) + 1
    numeric_df = data.rows.select(
        numeric_feature_array(data.space.numeric).alias("numbers")
    )
    packed_df = pack_blocks(
        numeric_df, lambda table: (as_matrix(table["numbers"]),), _BLOCK_ROWS
    )
    stride = max(n_rows // (n_ranges * _SAMPLE_PER_RANGE), 1)

    def count_values_by_range(block: tuple) -> Iterator[tuple]:
        for feature, feature_values in enumerate(block[1].T):
            values, counts = np.unique(feature_values, return_counts=True)
            split_indices = values.searchsorted(bounds[:, feature])
            parts = zip(
                np.split(values, split_indices),
                np.split(counts.astype(np.int32), split_indices),
            )
            yield from (
                ((feature, range_idx), part) for range_idx, part in enumerate(parts)
            )

    def merge_counts(parts: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        values, counts = map(np.concatenate, zip(*parts))
        distinct, inverse = np.unique(values, return_inverse=True)
        return distinct, np.bincount(inverse, counts).astype(np.int64)

    def compute_bin_bounds(item: tuple) -> Iterator[tuple]:
        (feature, range_idx), (values, counts) = item
        value_offset, row_offset = sizes[feature, :range_idx].sum(axis=0)
        value_quantiles = (
            n_bins
            * (value_offset + np.arange(len(values)))
            // sizes[feature, :, 0].sum()
        )
        row_quantiles = n_bins * (row_offset + counts.cumsum() - counts) // n_rows
        bins = 2 * (value_quantiles * n_bins + row_quantiles) + (
            n_bins * counts >= n_rows
        )
        for bin_id, start, length in zip(
            *np.unique(bins, return_index=True, return_counts=True)
        ):
            yield (feature, int(bin_id)), values[[start, start + length - 1]].tolist()

    with cached_blocks(packed_df, n_rows, _BLOCK_ROWS) as blocks:
        sample = np.sort(
            np.vstack(blocks.map(lambda block: block[1][::stride]).collect()), axis=0
        )
        bounds = sample[np.arange(1, n_ranges) * len(sample) // n_ranges]
        sizes = np.zeros((sample.shape[1], n_ranges, 2), dtype=np.int64)
        n_partitions = math.ceil(len(sizes) * n_ranges / 4)
        value_counts = (
            blocks.flatMap(count_values_by_range)
            .groupByKey(n_partitions)
            .mapValues(merge_counts)
        )
        for key, size in value_counts.mapValues(
            lambda part: (len(part[1]), part[1].sum())
        ).collect():
            sizes[key] = size
        endpoints = defaultdict(list)
        ranges = defaultdict(list)
        for key, values in value_counts.flatMap(compute_bin_bounds).collect():
            endpoints[key] += values
    for (feature, _), values in sorted(endpoints.items()):
        ranges[feature].append((min(values), max(values)))
    return ranges


def _bin_features(
    edges: list[np.ndarray],
    n_features: int,
    numbers: pa.ChunkedArray,
    slots: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    bins = [
        splits.searchsorted(values, "right")
        for splits, values in zip(edges, as_matrix(numbers).T)
    ]
    slot_lists = slots.combine_chunks()
    lengths = slot_lists.value_lengths().to_numpy()
    indicators = np.full(
        (lengths.max(), len(slot_lists)), n_features, np.min_scalar_type(n_features)
    )
    indicators.T[np.arange(len(indicators)) < lengths[:, None]] = (
        slot_lists.flatten().to_numpy() + len(edges)
    )
    return np.array(bins, np.min_scalar_type(max(map(len, edges)))), indicators


def _materialize_binned_blocks(
    data: TrainingData, n_bins: int
) -> tuple[Binning, DataFrame]:
    binning = Binning.fit(data, n_bins)
    bin_features = binning.compact
    numeric_col = numeric_feature_array(data.space.numeric).alias("numbers")

    def pack(table: pa.Table) -> tuple:
        return *bin_features(table["numbers"], table["_slots"]), table[
            "churn"
        ].to_numpy().astype(np.int8)

    train_df = data.space.with_slots(data.rows).select(numeric_col, "_slots", "churn")
    return binning, materialize(pack_blocks(train_df, pack, _BLOCK_ROWS))


@contextmanager
def binned_blocks(data: TrainingData, n_bins: int) -> Iterator[tuple[Binning, RDD]]:
    """Yield the binning and an RDD of (key, bins, indicators, churn) blocks, cached for one fit."""
    with fit_slot(data.spark):
        binning, packed_df = data.derived(_materialize_binned_blocks, n_bins)
        with cached_blocks(packed_df, data.n_rows, _BLOCK_ROWS) as blocks:
            yield binning, blocks
