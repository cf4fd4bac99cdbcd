"""Price level and volatility statistics per customer.

Price history is aggregated to moments per customer before any join, so a customer with many
meters shuffles only one row per input partition. Moments can be merged across batches, so a
stored table can be updated incrementally with late-arriving rows without rereading old ones.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import PRICE_COLUMNS
from ebbwatch.errors import require_columns
from ebbwatch.functions.numbers import (
    finite_or_null,
    mean,
    nan_to_null,
    stable_dispersion,
)

MOMENT_COLUMNS = tuple(f"moments_{price}" for price in PRICE_COLUMNS)
PRICE_STATISTICS = tuple(
    f"{stat}_{price}" for price in PRICE_COLUMNS for stat in ("mean", "std")
)


def compute_price_moments(prices_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n_rows`, `extra_aggs` and the moments of each price per non-null id.

    Moments are a struct of count, mean and sum of squared deviations, ignoring null and NaN.
    The struct is null if there are no values. Also supports streaming DataFrames.
    """
    require_columns(prices_df.columns, ["id", *PRICE_COLUMNS], "the prices table")
    moment_aggs = [
        _moments(nan_to_null(F.col(price).cast("double"))).alias(name)
        for price, name in zip(PRICE_COLUMNS, MOMENT_COLUMNS)
    ]
    valid_df = prices_df.filter(F.col("id").isNotNull())
    return valid_df.groupBy("id").agg(
        F.count("*").alias("n_rows"), *extra_aggs, *moment_aggs
    )


def _moments(price: Column) -> Column:
    n = F.count(price)
    sum_sq_deviations = stable_dispersion(F.var_pop, price) * n
    moments = F.struct(
        n.alias("n"), mean(price).alias("mean"), sum_sq_deviations.alias("squares")
    )
    return F.when(n > 0, moments)


def combine_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    n = a["n"] + b["n"]
    delta = b["mean"] - a["mean"]
    b_weight = b["n"] / n
    merged = F.struct(
        n.alias("n"),
        (a["mean"] + delta * b_weight).alias("mean"),
        (a["squares"] + b["squares"] + delta * delta * a["n"] * b_weight).alias(
            "squares"
        ),
    )
    return F.when(a.isNotNull() & b.isNotNull(), merged).otherwise(F.coalesce(a, b))


def statistics_from_moments() -> dict[str, Column]:
    """Return expressions for each price's mean and sample standard deviation.

    Both are null if any value of that price is infinite.
    """
    statistics = {}
    for price, name in zip(PRICE_COLUMNS, MOMENT_COLUMNS):
        moments = F.col(name)
        stddev = F.sqrt(F.try_divide(moments["squares"], moments["n"] - 1))
        statistics[f"mean_{price}"] = finite_or_null(moments["mean"])
        statistics[f"std_{price}"] = F.when(
            F.abs(moments["mean"]) < math.inf, finite_or_null(stddev)
        )
    return statistics


def compute_price_statistics(prices_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n_rows`, `extra_aggs` and price means and standard deviations per non-null id."""
    moments_df = compute_price_moments(prices_df, *extra_aggs)
    return moments_df.withColumns(statistics_from_moments()).drop(*MOMENT_COLUMNS)
