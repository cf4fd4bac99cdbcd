"""Embed encoded rows as compact fixed-width vectors, regardless of the number of indicators."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import double_array_literal
from ebbwatch.operators.encoding import Encoding
from ebbwatch.operators.neighbours.geometry import Metric
from ebbwatch.operators.scaling import ScalingParams
from ebbwatch.operators.vectors import numeric_feature_array

# Codes of this many bits are exactly representable as doubles.
_HASH_BITS = 52


@dataclass(frozen=True)
class Embedding:
    """Maps rows to points whose `metric` is Euclidean distance on raw or standardised features.

    Unscaled indicators have equal weights, so they are encoded by hashing their names and the
    levels need not be enumerated. With `scaling`, `space` must be a `FeatureSpace`.
    """

    space: Encoding
    scaling: ScalingParams | None = None

    @cached_property
    def _weights(self) -> np.ndarray:
        """The squared norm of each standardised indicator."""
        return np.array(
            [self.scaling.divisor(name) ** -2 for name in self.space.indicators]
        )

    @cached_property
    def metric(self) -> Metric:
        # Reserve two codes per categorical column: synthetic rows inherit both parents' indicators.
        n_codes = 2 * len(self.space.levels)
        weights = np.append(0.0, np.sort(self._weights)) if self.scaling else None
        return Metric(len(self.space.numeric), n_codes, weights)

    def with_points(self, encoded_df: DataFrame) -> DataFrame:
        """Add the `point` column. The input must have no missing feature values."""
        if self.scaling:
            encoded_df = self.space.with_slots(encoded_df)
        return encoded_df.withColumn("point", self._point).drop("_slots")

    @cached_property
    def _point(self) -> Column:
        numeric = numeric_feature_array(self.space.numeric, self.scaling)
        if not self.space.levels:
            return numeric
        if self.scaling:
            slot_codes = double_array_literal(
                np.argsort(np.argsort(self._weights, stable=True)) + 1
            )
            active_col = "_slots"
            encode = lambda slot: slot_codes[slot]
        else:
            active_col = "indicators"
            encode = lambda name: F.pmod(F.xxhash64(name), 2**_HASH_BITS) + 1.0
        padding = F.array_repeat(F.lit(0.0), self.metric.n_codes - F.size(active_col))
        return F.concat(
            numeric, F.sort_array(F.transform(active_col, encode), asc=False), padding
        )
