"""Exact quantiles of many series at once, without sorting or shuffling the values.

Spark's `median` keeps all of a column's distinct values in one task. Here each scan uses a
quantile sketch to narrow the interval containing a target rank, until it is small enough to
collect. A million rows take two scans, and a trillion take five.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import double_array_literal

# Collect an interval to the driver once it is known to contain at most this many values.
MAX_COLLECTED_VALUES = 10_000

# Each scan estimates quantiles at this many equal rank steps, accurate to within half a step.
_GRID_STEPS = 500
_SKETCH_ACCURACY = 2 * _GRID_STEPS


class _Interval(NamedTuple):
    """An open interval of one series. Its values are collected if `listed`, otherwise sketched."""

    series: Hashable
    low: float = -math.inf
    high: float = math.inf
    listed: bool = False


class _Run(NamedTuple):
    """A run of consecutive values in sort order, with its count.

    A run represents duplicates of one `value`, all values below or above an interval (`value` is
    infinite), or all values inside a sketched interval (`grid` holds their approximate quantiles).
    """

    value: float
    count: int
    grid: list[float] | None = None


class RankedSeries[Name: Hashable]:
    """Named column expressions over a DataFrame, whose values can be looked up by rank.

    Only finite values are ranked, and `counts` holds their number per series. The DataFrame is
    scanned several times, so it should be materialized first.
    """

    def __init__(
        self,
        df: DataFrame,
        series: Mapping[Name, Column],
        max_collected: int = MAX_COLLECTED_VALUES,
    ):
        self._df, self._max_listed = df, max_collected
        self._series = {name: values.cast("double") for name, values in series.items()}
        self._runs = self._scan([_Interval(name) for name in series])
        self.counts = {
            i.series: sum(run.count for run in runs) for i, runs in self._runs.items()
        }

    def values_at(
        self, ranks: Iterable[tuple[Name, int]]
    ) -> dict[tuple[Name, int], float]:
        """Return the value for each series and 0-based rank, or -inf/inf if out of range."""
        results, searches = {}, {}
        for name, rank in ranks:
            if 0 <= rank < self.counts[name]:
                searches[name, rank] = _Interval(name)
            else:
                results[name, rank] = math.copysign(math.inf, rank)
        while searches:
            for key, interval in list(searches.items()):
                if interval in self._runs:
                    searches[key] = self._narrow(interval, key[1])
                    if not isinstance(searches[key], _Interval):
                        results[key] = searches.pop(key)
            # Defer collection until sketching is done: doing both in one scan makes Spark sort.
            pending = list(dict.fromkeys(searches.values()))
            self._runs |= self._scan([i for i in pending if not i.listed] or pending)
        return results

    def _scan(self, intervals: Sequence[_Interval]) -> dict[_Interval, list[_Run]]:
        """For each interval, summarise its entire series as runs in ascending order."""
        if not intervals:
            return {}
        names, lows, highs, collect_flags = zip(*intervals)
        values = F.array(*[self._series[name] for name in names])
        low, high = (
            double_array_literal(bounds)[F.col("interval")] for bounds in (lows, highs)
        )
        value = F.col("value")
        is_sketched = F.lit(False)
        aggregates = [F.count("*")]
        if not all(collect_flags):
            is_sketched = (value > low) & (value < high)
            probabilities = double_array_literal(
                step / _GRID_STEPS for step in range(_GRID_STEPS + 1)
            )
            aggregates.append(
                F.percentile_approx(
                    F.when(is_sketched, value), probabilities, _SKETCH_ACCURACY
                )
            )
        bucket_key = (
            F.when(value < low, -math.inf)
            .when(value > high, math.inf)
            .when(is_sketched, low)
        )
        run_table = (
            self._df.select(F.posexplode(values).alias("interval", "value"))
            .filter(F.abs(value) < math.inf)
            .groupBy(
                "interval",
                is_sketched.alias("sketched"),
                bucket_key.otherwise(value).alias("at"),
            )
            .agg(*[agg.alias(name) for agg, name in zip(aggregates, ("count", "grid"))])
            .toArrow()
            .sort_by([("at", "ascending"), ("sketched", "ascending")])
        )
        runs = {interval: [] for interval in intervals}
        for index, _, *run in zip(*run_table.to_pydict().values()):
            runs[intervals[index]].append(_Run(*run))
        return runs

    def _narrow(self, interval: _Interval, rank: int) -> float | _Interval:
        """Return the value at `rank` if the scan resolved it, otherwise the next interval to scan."""
        for run in self._runs[interval]:
            if rank < run.count:
                break
            rank -= run.count
        if run.grid:
            step = rank * _GRID_STEPS // run.count
            margin = math.ceil(_GRID_STEPS / run.count)
            low_idx = max(step - margin, 0)
            high_idx = min(step + 1 + margin, _GRID_STEPS)
            # Bounds are exclusive, so duplicates of a bound are only counted, even under heavy skew.
            can_collect = (
                high_idx - low_idx + 1
            ) * run.count / _GRID_STEPS <= self._max_listed
            return _Interval(
                interval.series, run.grid[low_idx], run.grid[high_idx], can_collect
            )
        # The sketch only guides the search. If exact counts show a miss, search outside the interval.
        if run.value == -math.inf:
            return _Interval(interval.series, high=interval.low)
        if run.value == math.inf:
            return _Interval(interval.series, low=interval.high)
        return run.value


def exact_quantiles[Name: Hashable](
    df: DataFrame,
    series: Mapping[Name, Column],
    probabilities: Sequence[float],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> dict[Name, list[float]]:
    """Compute exact quantiles with linear interpolation, omitting series with no finite values."""
    ranked = RankedSeries(df, series, max_collected)
    positions = {
        name: [(count - 1) * probability for probability in probabilities]
        for name, count in ranked.counts.items()
        if count
    }
    values_by_rank = ranked.values_at(
        (name, round_fn(position))
        for name in positions
        for position in positions[name]
        for round_fn in (math.floor, math.ceil)
    )

    def interpolate(name: Name, position: float) -> float:
        lower = values_by_rank[name, math.floor(position)]
        upper = values_by_rank[name, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {name: [interpolate(name, p) for p in positions[name]] for name in positions}
