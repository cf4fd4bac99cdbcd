"""The feature table: cleaned attributes, price statistics and tenure for each customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from ebbwatch.domain import AS_OF, FLAG_COLUMNS
from ebbwatch.errors import require_columns
from ebbwatch.functions.dates import parse_timestamp, tenure_years
from ebbwatch.functions.names import column
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.operators.cleaning import clean_attributes, columns_of_type
from ebbwatch.operators.customers import customers_with_labels
from ebbwatch.operators.prices import PRICE_STATISTICS, compute_price_statistics

REQUIRED_ATTRIBUTES = ("id", "date_activ", "net_margin")

# Identifier and label columns, which are never used as features.
NON_FEATURE_COLUMNS = ("id", "row_no", "churn")

# Column metadata key that marks a double feature as a count or flag; preserved in Parquet.
WHOLE_NUMBER = "whole_number"


def with_tenure(accounts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add `tenure` in years and `margin_x_tenure`, the margin earned over that time."""
    require_columns(accounts.columns, REQUIRED_ATTRIBUTES, "the accounts table")
    return (
        accounts.withColumn("tenure", parse_timestamp(F.col("date_activ")))
        .withColumn("tenure", tenure_years(F.col("tenure"), as_of))
        .withColumn(
            "margin_x_tenure", finite_or_null(F.col("net_margin") * F.col("tenure"))
        )
    )


def engineer_features(
    df: DataFrame, passthrough_cols: Sequence[str], as_of: date = AS_OF
) -> DataFrame:
    """Build features from accounts joined with their price statistics.

    Returns `passthrough_cols`, the categorical (string) features and the numeric features as
    doubles. Features are inferred from the schema, so extra source columns need no configuration.
    """
    cleaned = clean_attributes(with_tenure(df, as_of))
    attributes = cleaned.drop(*passthrough_cols)
    numeric_cols = numeric_features(attributes)
    integer_cols = whole_number_features(attributes)
    derived = [*FLAG_COLUMNS, *PRICE_STATISTICS, "tenure", "margin_x_tenure"]
    ordered = [n for n in numeric_cols if n not in derived] + [
        n for n in derived if n in numeric_cols
    ]

    def cast_to_double(name: str) -> Column:
        metadata = {WHOLE_NUMBER: True} if name in integer_cols else {}
        return column(name).cast("double").alias(name, metadata=metadata)

    category_cols = map(column, category_features(attributes))
    return cleaned.select(
        *passthrough_cols, *category_cols, *map(cast_to_double, ordered)
    )


def feature_table(
    accounts: DataFrame, outcomes: DataFrame, prices: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build one feature row per customer; `churn` is null if the outcome is unknown."""
    price_stats = compute_price_statistics(prices).select("id", *PRICE_STATISTICS)
    joined = customers_with_labels(accounts, outcomes).join(price_stats, "id", "left")
    return engineer_features(joined, ["id", "churn"], as_of)


def category_features(df: DataFrame) -> list[str]:
    """Return the names of the categorical (string) feature columns."""
    return [
        name
        for name in columns_of_type(df, StringType)
        if name not in NON_FEATURE_COLUMNS
    ]


def numeric_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns, treating booleans as 0 and 1."""
    return [
        n
        for n in columns_of_type(df, NumericType, BooleanType)
        if n not in NON_FEATURE_COLUMNS
    ]


def whole_number_features(df: DataFrame) -> list[str]:
    """Return the names of the numeric features that are counts or flags."""
    integer_cols = columns_of_type(df, IntegralType, BooleanType)
    return [
        n
        for n in numeric_features(df)
        if n in integer_cols or WHOLE_NUMBER in df.schema[n].metadata
    ]
