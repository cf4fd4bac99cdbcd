"""Revenue impact of retention discounts.

Customers who receive an offer are assumed to accept it, stay and pay the discounted bill. All
others either pay in full, or churn and pay nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import DISCOUNT
from ebbwatch.errors import require_columns
from ebbwatch.functions.numbers import finite_or_null, non_negative
from ebbwatch.operators.customers import customers
from ebbwatch.operators.metrics import mark_best_cutoff, totals_above_cutoffs
from ebbwatch.operators.ordering import with_running_totals

# Gains that differ by less than this are tied; ties go to the cutoff with fewer offers.
GAIN_TOLERANCE = 0.001


def valid_forecast_bill() -> Column:
    """Return next year's forecast bill, or null if it is negative or non-finite."""
    return non_negative(finite_or_null(F.col("forecast_bill")))


def expected_gain(
    bill: Column, churn_probability: Column, discount: Column | float
) -> Column:
    """Return the revenue with the offer minus the expected revenue without it."""
    return bill * (churn_probability - discount)


def with_bills(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join `bill` onto the scores, dropping customers without a valid forecast bill."""
    require_columns(accounts.columns, ["forecast_bill"], "the accounts table")
    bills = customers(accounts).select("id", valid_forecast_bill().alias("bill"))
    return scores.join(bills.filter(F.col("bill").isNotNull()), "id")


def rank_targets(scored_bills: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Rank customers by positive expected gain per model; add `priority` and `cumulative_gain`."""
    gain = expected_gain(F.col("bill"), F.col("score"), discount).alias("expected_gain")
    targets = scored_bills.select("model", "id", "score", "bill", gain).filter(
        "expected_gain > 0"
    )
    sum_exprs = {"priority": F.lit(1), "cumulative_gain": F.col("expected_gain")}
    ranked = with_running_totals(
        targets, ["model"], [F.desc("expected_gain"), "id"], sum_exprs
    )
    return ranked.select(*targets.columns, *sum_exprs)


def discount_sweep(scored_bills: DataFrame, discount_pcts: Sequence[int]) -> DataFrame:
    """Aggregate the offers with positive expected gain, per model and `discount_pct`.

    `realised_gain` uses the actual `churn` label instead of the score, so a gap between it and
    `expected_gain` indicates poorly calibrated scores.
    """
    bill = F.col("bill")
    discount = F.col("discount_pct") / 100
    is_offered = expected_gain(bill, F.col("score"), discount) > 0

    def sum_gain(probability_col: str) -> Column:
        gain = expected_gain(bill, F.col(probability_col), discount)
        return F.sum(F.when(is_offered, gain).otherwise(0))

    return (
        scored_bills.withColumn("discount_pct", F.explode(F.lit(list(discount_pcts))))
        .groupBy("model", "discount_pct")
        .agg(
            F.count_if(is_offered).alias("n_offered"),
            sum_gain("score").alias("expected_gain"),
            sum_gain("churn").alias("realised_gain"),
        )
    )


def revenue_curve(scored_bills: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Compute revenue saved and discount cost for offers above each cutoff, from actual `churn`."""
    bill, churn = F.col("bill"), F.col("churn")
    cutoff_totals = totals_above_cutoffs(
        scored_bills,
        100,
        n_offered=F.lit(1),
        at_risk=bill * churn,
        safe=bill * (1 - churn),
    )
    saved = (1 - discount) * F.col("at_risk")
    cost = discount * F.col("safe")
    curve = cutoff_totals.select(
        "model",
        "cutoff_pct",
        "n_offered",
        saved.alias("revenue_saved"),
        cost.alias("discount_cost"),
        (saved - cost).alias("net_gain"),
    )
    return mark_best_cutoff(curve, "net_gain", GAIN_TOLERANCE)
