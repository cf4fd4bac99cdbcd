"""Evaluation metrics computed for multiple models at once.

Every function takes rows of `model`, `score` and the `churn` label; some also need `id` or
`prediction`. Spark's evaluators handle one model per job, bin the ROC curve and weight F1 by
class, so the metrics are implemented as aggregations here.
"""

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.numbers import double_array_literal, stable_dispersion
from ebbwatch.functions.scores import CONFUSION_CELLS, confusion_counts, confusion_rates
from ebbwatch.operators.joins import look_up
from ebbwatch.operators.ordering import with_running_totals, with_row_numbers
from ebbwatch.sources.workspace import materialize

N_DECILES = 10

# A p-value below this is reported as 0.
MIN_P_VALUE = 1e-15


def _class_counts(positive_alias: str, negative_alias: str) -> list[Column]:
    churn = F.col("churn")
    return [
        F.count_if(churn == 1).alias(positive_alias),
        F.count_if(churn == 0).alias(negative_alias),
    ]


def _cumulative_class_counts(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count `positives` and `negatives` at each distinct score, and `tp` and `fp` at or above it."""
    counts = _class_counts("positives", "negatives")
    per_score = scored.groupBy("model", "score").agg(*counts, *extra_aggs)
    sum_exprs = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_totals(per_score, ["model"], [F.desc("score")], sum_exprs)


def roc_points(scored: DataFrame) -> DataFrame:
    """Return each model's ROC curve, with one point per distinct score."""
    return _cumulative_class_counts(scored).select(
        "model",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def roc_area(scored: DataFrame) -> DataFrame:
    """Compute class counts and the exact `auc` (null if a class is absent). Ties count as half."""
    return _auc_from_counts(_cumulative_class_counts(scored))


def _auc_from_counts(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Use decimals: pair counts can overflow 64 bits, and decimal sums are order-independent.
    twice_concordant = F.col("negatives").cast("decimal(18)") * (
        2 * F.col("tp") - F.col("positives")
    )
    totals = counts.groupBy("model").agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.sum(twice_concordant).cast("double").alias("auc"),
        *extra_aggs,
    )
    twice_pairs = 2.0 * F.col("n_positive") * F.col("n_negative")
    return totals.withColumn("auc", F.try_divide("auc", twice_pairs))


def roc_auc_interval(scored: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute `auc` with its standard error and confidence interval.

    Follows DeLong, DeLong and Clarke-Pearson (1988). The standard error comes from the
    within-class variance of placement values (the fraction of the other class that a customer is
    ranked correctly against), so no resampling is needed. It is null unless both classes have at
    least two customers.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    pos_placement = 1 - F.try_divide(F.col("fp") - negatives / 2, "fp_total")
    neg_placement = F.try_divide(F.col("tp") - positives / 2, "tp_total")

    def weighted_mean(value: Column, counts: Column) -> Column:
        return F.try_divide(F.sum(counts * value), F.sum(counts))

    def variance_of_mean(value: Column, counts: Column) -> Column:
        variance = F.abs(
            weighted_mean(value**2, counts) - weighted_mean(value, counts) ** 2
        )
        return F.try_divide(variance, F.sum(counts) - 1)

    variance = variance_of_mean(pos_placement, positives) + variance_of_mean(
        neg_placement, negatives
    )
    auc_df = (
        _cumulative_class_counts(scored)
        .groupBy("model")
        .agg(
            weighted_mean(pos_placement, positives).alias("auc"),
            F.sqrt(variance).alias("standard_error"),
        )
    )
    auc = F.col("auc")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    return auc_df.withColumns(
        {
            "lower": F.when(margin > auc, 0.0).otherwise(auc - margin),
            "upper": F.when(auc + margin > 1, 1.0).otherwise(auc + margin),
        }
    )


def paired_delong_test(scored: DataFrame) -> DataFrame:
    """Run DeLong's test of equal AUC for each pair of models, on the customers scored by both.

    A placement value is the fraction of the other class that a customer is ranked correctly
    against. `std_error` comes from the within-class variance of the paired placement differences.
    It is null unless both classes have at least two customers, and must be positive for `z` and
    the two-sided `p_value` to be defined.
    """
    a, b = (
        scored.selectExpr(
            "id", "churn", f"model as model_{side}", f"score as score_{side}"
        )
        for side in "ab"
    )
    pair_cols = ["model_a", "model_b"]
    # Each customer has one row per model, so join fan-out is bounded by the number of model pairs.
    paired = materialize(
        a.join(b, ["id", "churn"]).where("model_a < model_b").drop("id")
    )

    def score_key(side: str) -> Column:
        model_key = F.struct(*pair_cols, F.lit(side).alias("side")).alias("model")
        return F.struct(model_key, F.col(f"score_{side}").alias("score"))

    # Doubling keeps the counts integral, so their differences have no floating-point error.
    counts = _cumulative_class_counts(
        paired.select("churn", F.inline(F.array(*map(score_key, "ab"))))
    )
    neg_concordant = 2 * F.col("tp") - F.col("positives")
    pos_concordant = 2 * (F.col("fp_total") - F.col("fp")) + F.col("negatives")
    twice_concordant = F.array(neg_concordant, pos_concordant).alias("twice_won")
    placements = materialize(
        counts.select(F.struct("model", "score").alias("place"), twice_concordant)
    )
    for side in "ab":
        joined = look_up(
            paired.withColumn("place", score_key(side)), placements, "place"
        )
        paired = joined.withColumn(side, F.get("twice_won", "churn")).drop(
            "place", "twice_won"
        )

    churn = F.col("churn")
    diff = F.col("a") - F.col("b")
    totals = paired.groupBy(*pair_cols).agg(
        *_class_counts("n_positive", "n_negative"),
        *[
            F.sum((churn * F.col(side)).cast("decimal(20)")).alias(side)
            for side in "ab"
        ],
        *[
            stable_dispersion(F.var_samp, F.when(churn == c, diff)).alias(
                f"variance_{c}"
            )
            for c in (0, 1)
        ],
    )
    p = F.col("n_positive").cast("double")
    n = F.col("n_negative").cast("double")
    variance = F.try_divide(
        p * F.col("variance_1") + n * F.col("variance_0"), (2 * p * n) ** 2
    )

    @F.pandas_udf("double")
    def two_sided_p_value(z: pd.Series) -> pd.Series:
        p_values = (z.abs() / math.sqrt(2)).map(math.erfc)
        return p_values.mask(p_values < MIN_P_VALUE, 0.0)

    return (
        totals.select(
            *pair_cols,
            "n_positive",
            "n_negative",
            *[F.try_divide(side, 2 * p * n).alias(f"auc_{side}") for side in "ab"],
            F.try_divide(diff, 2 * p * n).alias("difference"),
            F.sqrt(variance).alias("std_error"),
        )
        .withColumn("z", F.try_divide("difference", "std_error"))
        .withColumn("p_value", two_sided_p_value("z"))
    )


def precision_recall_area(scored: DataFrame) -> DataFrame:
    """Compute `average_precision` over churners' scores and its random baseline, `churn_rate`."""
    positives = F.col("positives")
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return (
        _cumulative_class_counts(scored)
        .groupBy("model")
        .agg(
            (F.sum(positives) / F.sum(positives + F.col("negatives"))).alias(
                "churn_rate"
            ),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def approximate_roc_auc(scored: DataFrame, n_quantiles: int = 1000) -> DataFrame:
    """Compute class counts and an approximate `auc`, accurate to within 1.5 / `n_quantiles`.

    A single aggregation summarises each class as evenly spaced score quantiles, without sorting
    the input. The error bound is rank-based, so it also holds for clustered or tied scores.
    """
    midpoints = double_array_literal(
        (step + 0.5) / n_quantiles for step in range(n_quantiles)
    )

    def build_quantile_rows(label: int) -> Column:
        scores = F.when(F.col("churn") == label, F.col("score"))
        quantiles = F.percentile_approx(scores, midpoints, 5 * n_quantiles)
        rows = F.transform(
            quantiles, lambda q: F.struct(q.alias("score"), F.lit(label).alias("churn"))
        )
        return F.coalesce(rows, F.array())

    sketches = scored.groupBy("model").agg(
        *_class_counts("n_positive", "n_negative"),
        F.concat(build_quantile_rows(1), build_quantile_rows(0)).alias("rows"),
    )
    # From here on each model has at most 2 * n_quantiles rows.
    at_or_above = F.sum("churn").over(
        Window.partitionBy("model").orderBy(F.desc("score"))
    )
    tied = F.sum("churn").over(Window.partitionBy("model", "score"))
    concordant = F.when(
        (F.col("churn") == 0) & (F.col("n_positive") > 0), at_or_above - tied / 2
    )
    return (
        sketches.select("model", "n_positive", "n_negative", F.inline("rows"))
        .withColumn("beaten_by", concordant)
        .groupBy("model", "n_positive", "n_negative")
        .agg((F.avg("beaten_by") / n_quantiles).alias("auc"))
    )


def confusion_metrics(scored: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, accuracy, F1, precision and recall for each model."""
    return (
        scored.groupBy("model").agg(*confusion_counts()).withColumns(confusion_rates())
    )


def leaderboard(scored: DataFrame) -> DataFrame:
    """Return one row per model with all five metrics, ranked by AUC and then by name."""
    counts = _cumulative_class_counts(
        scored, F.struct(*confusion_counts()).alias("cells")
    )
    totals = _auc_from_counts(
        counts, *[F.sum(f"cells.{cell}").alias(cell) for cell in CONFUSION_CELLS]
    )
    metrics = totals.withColumns(confusion_rates())
    # An unpartitioned window is safe here: there is only one row per model.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "model"))
    n_scored = F.col("n_positive") + F.col("n_negative")
    return metrics.select(
        "model",
        rank.alias("rank"),
        n_scored.alias("n_scored"),
        "auc",
        *confusion_rates(),
    )


def totals_above_cutoffs(
    scored: DataFrame, max_pct: int, **sum_exprs: Column
) -> DataFrame:
    """Sum each expression per model over scores strictly above each `cutoff_pct`, 0 to `max_pct`.

    `<name>_total` sums over all scores. Rows are pre-aggregated into one-percent buckets, so the
    cutoffs are exploded over about a hundred rows per model rather than the full input.
    """
    score = F.col("score")
    nearest_pct = F.round(score * 100).cast("int")
    highest_passed = nearest_pct - (score <= nearest_pct / 100).cast("int")
    bucketed = scored.groupBy("model", highest_passed.alias("highest_passed")).agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    above_cutoff = F.col("highest_passed") >= F.col("cutoff_pct")
    return (
        bucketed.withColumn(
            "cutoff_pct", F.explode(F.sequence(F.lit(0), F.lit(max_pct)))
        )
        .groupBy("model", "cutoff_pct")
        .agg(
            *[
                F.sum(F.when(above_cutoff, F.col(name)).otherwise(0)).alias(name)
                for name in sum_exprs
            ],
            *[F.sum(name).alias(f"{name}_total") for name in sum_exprs],
        )
    )


def mark_best_cutoff(
    sweep: DataFrame, metric: str, tolerance: float = 0.0
) -> DataFrame:
    """Add `is_best`, flagging each model's highest cutoff within `tolerance` of its best `metric`."""
    model_window = Window.partitionBy("model")
    within_tolerance = F.col(metric) >= F.max(metric).over(model_window) - tolerance
    return sweep.withColumn(
        "is_best", F.when(within_tolerance, F.col("cutoff_pct"))
    ).withColumn("is_best", F.col("cutoff_pct") == F.max("is_best").over(model_window))


def cutoff_sweep(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 at cutoffs from 0% to 99%, and flag the best F1."""
    counts = totals_above_cutoffs(scored, 99, tp=F.col("churn"), fp=1 - F.col("churn"))
    rates = confusion_rates()
    sweep = counts.withColumn("fn", F.col("tp_total") - F.col("tp")).select(
        "model",
        "cutoff_pct",
        "tp",
        "fp",
        "fn",
        *[rates[name].alias(name) for name in ("precision", "recall", "f1")],
    )
    return mark_best_cutoff(sweep, "f1")


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute lift over random selection and cumulative gain for each model's score deciles."""
    ranked = with_row_numbers(
        scored.select("model", "id", "score", "churn"),
        ["model"],
        [F.desc("score"), "id"],
        "place",
    )
    decile = F.expr(f"{N_DECILES} * (place - 1) div place_total + 1").cast("int")
    deciles = ranked.groupBy("model", decile.alias("decile")).agg(
        F.count("*").alias("n_customers"),
        F.sum("churn").alias("n_churned"),
        F.avg("score").alias("mean_score"),
    )
    model_window = Window.partitionBy("model")
    total_churned = F.sum("n_churned").over(model_window)
    overall_rate = total_churned / F.sum("n_customers").over(model_window)
    cumulative_churned = F.sum("n_churned").over(model_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.col("n_churned") / F.col("n_customers"), overall_rate
            ),
            "captured_share": F.try_divide(cumulative_churned, total_churned),
        }
    )
