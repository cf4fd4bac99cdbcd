"""Jobs that profile the raw data: missing values, distributions and churn rates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.domain import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
)
from ebbwatch.functions.dates import month_start, parse_timestamp
from ebbwatch.functions.numbers import finite_or_null, mean, stable_dispersion
from ebbwatch.operators.customers import filter_labelled
from ebbwatch.operators.encoding import stack_levels
from ebbwatch.operators.features import with_tenure
from ebbwatch.operators.profiling import (
    profile_columns,
    estimate_text_cardinality,
    find_missing_patterns,
)
from ebbwatch.operators.quantiles import exact_quantiles
from ebbwatch.operators.small_tables import from_rows
from ebbwatch.operators.summaries import stack_finite_values
from ebbwatch.plans.inputs import load_raw_customers
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import materialize

N_HISTOGRAM_BINS = 50
PRICE_CHANGE_BAND_PCT = 2
PRICE_PERCENTILES = (1, 25, 50, 75, 99)

# Approximate price percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, infinite, negative and unparsable values of every input column."""
    tables = SourceTables(spark, data_dir)
    profiles = [
        profile_columns(tables.read(name).drop("row_no", "loaded_at")).select(
            F.lit(name).alias("source"), "*"
        )
        for name in ("sme_accounts", "churn_outcomes", "account_prices")
    ]
    return reduce(DataFrame.unionByName, profiles)


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which account columns tend to be missing together."""
    return find_missing_patterns(SourceTables(spark, data_dir).accounts)


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality, to predict the one-hot encoded width."""
    return estimate_text_cardinality(SourceTables(spark, data_dir).accounts)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure by churn label: count, mean, stddev, min, max and exact quartiles."""
    labelled_df = _load_labelled_measures(spark, data_dir)
    series = {
        (name, label): F.when(F.col("churn") == label, finite_or_null(F.col(name)))
        for name in MEASURE_COLUMNS
        for label in (0, 1)
    }
    quartiles_by_key = exact_quantiles(labelled_df, series, [0.25, 0.5, 0.75])
    quartiles = from_rows(
        spark,
        [(*key, *values) for key, values in quartiles_by_key.items()],
        "measure string, churn int, q1 double, median double, q3 double",
    )
    value = F.col("value")
    moments = (
        stack_finite_values(labelled_df, MEASURE_COLUMNS, ["churn"])
        .groupBy(F.col("feature").alias("measure"), "churn")
        .agg(
            F.count(value).alias("n_values"),
            mean(value).alias("mean"),
            stable_dispersion(F.stddev_samp, value).alias("std"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )
    )
    return moments.join(F.broadcast(quartiles), ["measure", "churn"]).select(
        "measure",
        "churn",
        "n_values",
        "mean",
        "std",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and churners in 50 equal-width bins per measure, for plotting."""
    values = stack_finite_values(
        _load_labelled_measures(spark, data_dir), MEASURE_COLUMNS, ["churn"]
    )
    # Safe to broadcast, as there is only one row per measure.
    ranges = values.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    value, lo, hi = map(F.col, ("value", "lo", "hi"))
    scaled = F.when(lo < hi, (value - lo) / (hi - lo)).otherwise(0.0)
    bin_index = F.least(
        F.floor(scaled * N_HISTOGRAM_BINS), F.lit(N_HISTOGRAM_BINS - 1)
    ).cast("int")
    return (
        values.join(F.broadcast(ranges), "feature")
        .groupBy(F.col("feature").alias("measure"), bin_index.alias("bin"), "lo", "hi")
        .agg(*_churn_count_aggregates())
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate of each category level, including null, with the overall rate."""
    segments = materialize(
        stack_levels(
            filter_labelled(load_raw_customers(spark, data_dir)),
            [*CATEGORICAL_COLUMNS, *FLAG_COLUMNS],
            ["churn"],
        )
        .groupBy("column_name", "level")
        .agg(*_churn_count_aggregates(), F.avg("churn").alias("churn_rate"))
    )
    overall_rate = segments.agg(F.sum("n_churned") / F.sum("n_customers")).scalar()
    return segments.withColumn("lift", F.try_divide("churn_rate", overall_rate))


def churn_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and mean accumulated margin by completed years of tenure."""
    return (
        with_tenure(filter_labelled(load_raw_customers(spark, data_dir)))
        .groupBy(F.floor("tenure").cast("int").alias("tenure_years"))
        .agg(
            *_churn_count_aggregates(),
            F.avg("churn").alias("churn_rate"),
            F.avg("margin_x_tenure").alias("mean_margin_x_tenure"),
        )
    )


def monthly_prices_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices by month and churn label, weighting each customer equally."""
    means = {f"mean_{price}": price for price in PRICE_COLUMNS}
    per_customer = (
        _load_dated_prices(spark, data_dir)
        .groupBy("id", "price_month")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.avg(finite_or_null(F.col(price))).alias(name)
                for name, price in means.items()
            ],
        )
    )
    return (
        per_customer.join(
            filter_labelled(load_raw_customers(spark, data_dir)).select("id", "churn"),
            "id",
        )
        .groupBy("price_month", "churn")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_customers"),
            *[F.avg(name).alias(name) for name in means],
        )
    )


def churn_by_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by price change band, to check the price sensitivity discounts assume.

    The change is between a customer's first and last months with a positive `price_p1_var`.
    `change_pct` is the band's lower bound, or null if there are fewer than two such months.
    """
    price = finite_or_null(F.col("price_p1_var"))
    monthly = (
        _load_dated_prices(spark, data_dir)
        .filter(price > 0)
        .groupBy("id", "price_month")
        .agg(F.avg(price).alias("price"))
    )
    ratio = F.max_by("price", "price_month") / F.min_by("price", "price_month")
    # Round first so floating-point error can't push a change below a band boundary.
    band = (
        F.floor(F.round((ratio - 1) * 100, 6) / PRICE_CHANGE_BAND_PCT)
        * PRICE_CHANGE_BAND_PCT
    )
    changes = monthly.groupBy("id").agg(
        F.when(F.count("*") > 1, band).alias("change_pct")
    )
    return (
        filter_labelled(load_raw_customers(spark, data_dir))
        .join(changes, "id", "left")
        .groupBy("change_pct")
        .agg(*_churn_count_aggregates(), F.avg("churn").alias("churn_rate"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each energy price per month, in one pass over the history."""
    fractions = [pct / 100 for pct in PRICE_PERCENTILES]
    monthly = (
        stack_finite_values(
            _load_dated_prices(spark, data_dir), PRICE_COLUMNS, ["price_month"]
        )
        .groupBy("price_month", F.col("feature").alias("price_column"))
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", fractions, PERCENTILE_ACCURACY).alias("price"),
        )
    )
    percentiles = F.arrays_zip(F.lit(list(PRICE_PERCENTILES)).alias("pct"), "price")
    return monthly.select(
        "price_month", "price_column", "n_values", F.inline(percentiles)
    ).select("price_month", "price_column", "pct", "n_values", "price")


def _load_labelled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        filter_labelled(load_raw_customers(spark, data_dir)).select(
            "churn", *MEASURE_COLUMNS
        )
    )


def _load_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    month = month_start(parse_timestamp(F.col("price_date")))
    prices = SourceTables(spark, data_dir).prices
    return prices.withColumn("price_month", month).dropna(subset="price_month")


def _churn_count_aggregates() -> list[Column]:
    return [F.count("*").alias("n_customers"), F.sum("churn").alias("n_churned")]
