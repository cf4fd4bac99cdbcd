"""Deduplicate and forward-fill raw prices into one row per meter and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.functions.dates import month_start, parse_timestamp
from ebbwatch.functions.numbers import finite_or_null, non_negative

CHARGES = ("price_p1_var", "price_p2_var", "price_p3_var", "standing_charge")
_METER_KEYS = ("id", "meter_no")


def find_invalid_prices(prices_df: DataFrame) -> DataFrame:
    """Return rows that lack a meter key or a valid date, with the first matching `reason`."""
    reason = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("meter_no").isNull(), "no_meter")
        .when(F.col("price_date").isNull(), "no_date")
        .when(parse_timestamp(F.col("price_date")).isNull(), "bad_date")
    )
    return prices_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def build_monthly_history(prices_df: DataFrame) -> DataFrame:
    """Build one row per meter and month, from the meter's first month to its last.

    Each charge independently takes its most recently loaded finite, non-negative value, with ties
    going to the largest. Missing charges are forward-filled and counted in `n_carried`. `n_rows`
    is the number of source rows (0 for a missing month).

    Rows are partially aggregated before the shuffle, and windows are partitioned by meter.
    """
    required_cols = [*_METER_KEYS, "price_date", "loaded_at", *CHARGES]
    require_columns(prices_df.columns, required_cols, "the prices table")

    def get_latest_valid_charge(name: str) -> Column:
        value = non_negative(finite_or_null(F.col(name)))
        latest = F.max(
            F.when(value.isNotNull(), F.struct("loaded_at", value.alias("value")))
        )
        return latest["value"].alias(name)

    monthly_df = (
        prices_df.withColumn("month", month_start(parse_timestamp(F.col("price_date"))))
        .dropna(subset=[*_METER_KEYS, "month"])
        .groupBy(*_METER_KEYS, "month")
        .agg(F.count("*").alias("n_rows"), *map(get_latest_valid_charge, CHARGES))
    )
    meter_window = Window.partitionBy(*_METER_KEYS).orderBy("month")
    months_to_next = F.months_between(F.lead("month").over(meter_window), "month").cast(
        "int"
    )
    filled_df = monthly_df.withColumns(
        {
            **{
                f"last_{name}": F.last(name, ignorenulls=True).over(meter_window)
                for name in CHARGES
            },
            "n_months": F.coalesce(months_to_next, F.lit(1)),
        }
    )
    is_gap_month = F.col("later") > 0
    filled_flags = [
        (is_gap_month | F.col(name).isNull()) & F.col(f"last_{name}").isNotNull()
        for name in CHARGES
    ]
    month_offsets = F.explode(F.sequence(F.lit(0), F.col("n_months") - 1))
    return filled_df.withColumn("later", month_offsets).select(
        *_METER_KEYS,
        F.add_months("month", "later").alias("price_month"),
        *[F.col(f"last_{name}").alias(name) for name in CHARGES],
        F.when(is_gap_month, 0).otherwise(F.col("n_rows")).alias("n_rows"),
        sum(flag.cast("int") for flag in filled_flags).alias("n_carried"),
    )
