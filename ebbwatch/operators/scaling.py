"""Feature standardisation using the mean and population standard deviation.

Spark's `StandardScaler` uses the sample standard deviation and zeroes constant features, which
gives different distances and penalties. Here a constant feature is centred and divided by 1.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.functions.numbers import mean, stable_dispersion
from ebbwatch.operators.small_tables import from_rows
from ebbwatch.operators.summaries import stack_indicators, summarise_features


@dataclass(frozen=True)
class ScalingParams:
    """Mean and population standard deviation (0 for a constant feature) by feature name."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        indicators: Sequence[str] = (),
    ) -> Self:
        """Fit on rows with no missing values. Indicator statistics are derived from counts."""
        value = F.col("value")
        moments = summarise_features(
            train_df,
            numeric_cols,
            mean=mean(value),
            deviation=stable_dispersion(F.stddev_pop, value),
        ).collect()
        means = {row.feature: row.mean for row in moments}
        stddevs = {row.feature: row.deviation for row in moments}
        if indicators:
            n = train_df.count()
            counts_df = stack_indicators(train_df).groupBy("feature").count()
            requested_df = from_rows(
                train_df.sparkSession, zip(indicators), "feature string"
            )
            indicator_counts = dict(counts_df.join(requested_df, "feature").collect())
            for name in indicators:
                count = indicator_counts.get(name, 0)
                means[name], stddevs[name] = (
                    count / n,
                    math.sqrt(count * (n - count)) / n,
                )
        return cls(means, stddevs)

    @property
    def varying(self) -> set[str]:
        """The names of the features with non-zero variance."""
        return {name for name, stddev in self.deviations.items() if stddev}

    def divisor(self, name: str) -> float:
        return self.deviations[name] or 1.0

    def standardised(self, name: str) -> Column:
        return (column(name) - self.means[name]) / self.divisor(name)

    def apply(self, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Replace `numeric_cols` with their standardised values."""
        return df.withColumns({name: self.standardised(name) for name in numeric_cols})
