"""Feature drift between the labelled training customers and the customers to be scored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.operators.customers import filter_labelled
from ebbwatch.operators.encoding import stack_levels
from ebbwatch.operators.features import category_features, numeric_features
from ebbwatch.operators.quantiles import RankedSeries
from ebbwatch.operators.small_tables import from_rows

N_NUMERIC_BINS = 10

# Minimum percentage of labelled customers for a categorical level to get its own bin.
MIN_LEVEL_PERCENT = 1

# Relative tolerance, so that floating-point rounding does not move a value across a bin edge.
_EQUALITY_TOLERANCE = 1e-9


def population_stability(features: DataFrame) -> DataFrame:
    """Compute each feature's population stability index `psi`, labelled against unlabelled rows.

    Numeric features are binned at the labelled rows' exact deciles. Rare and unseen levels share a
    bin, and nulls get their own. `n_bins` counts the non-empty bins. Counts are smoothed by adding
    0.5, so the PSI stays finite when a bin is empty in one group. A PSI below 0.1 is usually read
    as stable and above 0.25 as drifted. It is null if either group is empty. `features` is scanned
    several times, so it should be materialized.
    """
    is_labelled = F.col("churn").isNotNull()
    counts = F.count_if(is_labelled).alias("a"), F.count_if(~is_labelled).alias("b")
    group_sizes = features.agg(*counts).first()
    numeric = numeric_features(features)
    categorical = category_features(features)

    edges = _decile_edges(filter_labelled(features), numeric)
    bin_exprs = [
        F.struct(
            F.lit(name).alias("feature"),
            _bin_index(column(name), edges[name]).alias("bin"),
        )
        for name in numeric
    ]
    binned = features.select("churn", F.inline(F.array(*bin_exprs)))
    bin_counts = binned.groupBy("feature", "bin").agg(*counts).drop("bin")
    if categorical:
        unpivoted = stack_levels(features, categorical, ["churn"])
        levels = unpivoted.groupBy(F.col("column_name").alias("feature"), "level").agg(
            *counts
        )
        is_common = (F.col("a") > 0) & (
            100 * F.col("a") >= MIN_LEVEL_PERCENT * group_sizes.a
        )
        level = F.col("level")
        pooled = levels.groupBy(
            "feature", level.isNull(), F.when(is_common, level)
        ).sum("a", "b")
        bin_counts = bin_counts.union(pooled.select("feature", "sum(a)", "sum(b)"))

    # After aggregation, each feature has at most about 100 rows.
    bin_stats = bin_counts.withColumn(
        "n_bins", F.count("*").over(Window.partitionBy("feature"))
    )
    p, q = (
        (F.col(group) + 0.5) / (group_sizes[group] + 0.5 * F.col("n_bins"))
        for group in "ab"
    )
    psi = bin_stats.groupBy("feature", "n_bins").agg(
        F.sum((p - q) * F.log(p / q)).alias("psi")
    )
    names = from_rows(
        features.sparkSession, zip([*numeric, *categorical]), "feature string"
    )
    return names.join(psi, "feature", "left").select(
        "feature",
        F.lit(group_sizes.a).cast("long").alias("n_labelled"),
        F.lit(group_sizes.b).cast("long").alias("n_unlabelled"),
        F.zeroifnull("n_bins").cast("int").alias("n_bins"),
        F.when(F.lit(all(group_sizes)), F.col("psi")).alias("psi"),
    )


def _decile_edges(df: DataFrame, numeric: list[str]) -> dict[str, list[float]]:
    ranked = RankedSeries(df, {name: column(name) for name in numeric})
    ranks = {
        name: [
            -(-decile * n // N_NUMERIC_BINS) - 1
            for decile in range(1, N_NUMERIC_BINS)
            if n
        ]
        for name, n in ranked.counts.items()
    }
    values = ranked.values_at((name, rank) for name in numeric for rank in ranks[name])
    return {name: [values[name, rank] for rank in ranks[name]] for name in numeric}


def _bin_index(value: Column, edges: list[float]) -> Column:
    """Return the number of bin edges that the value exceeds, or null if the value is null."""
    exceeds_edge = [
        (value > edge + _EQUALITY_TOLERANCE * abs(edge)).cast("int") for edge in edges
    ]
    return F.when(value.isNotNull(), sum(exceeds_edge, F.lit(0)))
