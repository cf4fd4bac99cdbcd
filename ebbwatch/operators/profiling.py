"""Profile raw tables for missing, malformed, duplicate and unmatched values before cleaning."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from ebbwatch.domain import DATE_COLUMNS
from ebbwatch.functions.dates import is_invalid_date
from ebbwatch.functions.names import column
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.operators.cleaning import columns_of_type
from ebbwatch.operators.encoding import stack_levels
from ebbwatch.operators.small_tables import from_rows

# The theta sketch keeps the 2**14 smallest hashes. Distinct counts are exact up to that
# cardinality and have about 1% error above it.
_SKETCH_SIZE_LOG2 = 14


def _is_missing(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def profile_columns(
    df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Count missing, infinite, negative and invalid date values per column in a single scan."""

    def build_column_counts(field: StructField) -> Column:
        value = column(field.name)
        always_false = F.lit(False)
        is_numeric = isinstance(field.dataType, NumericType)
        is_date = field.name in date_columns
        conditions = {
            "n_missing": _is_missing(field),
            "n_infinite": (
                F.abs(value.cast("double")) == math.inf if is_numeric else always_false
            ),
            "n_negative": (
                finite_or_null(value.cast("double")) < 0 if is_numeric else always_false
            ),
            "n_bad_dates": is_invalid_date(value) if is_date else always_false,
        }
        count_aggs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        return F.struct(F.lit(field.name).alias("column_name"), *count_aggs)

    totals_df = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(build_column_counts, df.schema)).alias("columns"),
    )
    return totals_df.select("n_rows", F.inline("columns")).select(
        "column_name",
        "n_rows",
        "n_missing",
        F.try_divide("n_missing", "n_rows").alias("missing_share"),
        "n_infinite",
        "n_negative",
        "n_bad_dates",
    )


def find_missing_patterns(df: DataFrame) -> DataFrame:
    """Return each observed combination of missing columns, with its count and share of rows."""
    missing_cols = F.array(
        *[F.when(_is_missing(field), field.name) for field in df.schema]
    )
    patterns_df = (
        df.select(F.array_compact(missing_cols).alias("names"))
        .groupBy(
            F.array_join("names", ",").alias("pattern"),
            F.size("names").alias("n_columns"),
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return patterns_df.withColumn(
        "share", F.col("n_rows") / df.agg(F.count("*")).scalar()
    )


def estimate_text_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each string column."""
    string_cols = columns_of_type(df, StringType)
    placeholder_df = from_rows(
        df.sparkSession,
        [(name, None) for name in string_cols],
        "column_name string, level string",
    )
    # Hash the values first because the sketch ignores empty strings.
    hashes = F.when(F.col("level").isNotNull(), F.xxhash64("level"))
    n_levels = F.theta_sketch_estimate(F.theta_sketch_agg(hashes, _SKETCH_SIZE_LOG2))
    return (
        stack_levels(df, string_cols)
        .unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(F.count("level").alias("n_values"), n_levels.alias("n_levels"))
    )


def audit_keys(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Count null, duplicate and unmatched keys in each table.

    `n_without_<name>` counts the keys missing from table `<name>`. Aggregating the union of all
    key columns avoids a join for every pair of tables.
    """
    tagged_dfs = [
        df.select(column(key).alias("id"), F.lit(name).alias("source"))
        for name, df in tables.items()
    ]
    key_counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("id")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in tables])
    )

    def build_key_metrics(source: str) -> Column:
        row_count = column(source)
        has_id = F.col("id").isNotNull()
        is_present = has_id & (row_count > 0)
        counts = {
            "n_rows": F.sum(row_count),
            "n_null_ids": F.sum(F.when(~has_id, row_count)),
            "n_ids": F.count_if(is_present),
            "n_repeated_ids": F.count_if(has_id & (row_count > 1)),
            "max_rows_per_id": F.max(F.when(has_id, row_count)),
        }
        for other in tables:
            counts[f"n_without_{other}"] = F.count_if(is_present & (column(other) == 0))
        count_aggs = [F.zeroifnull(count).alias(name) for name, count in counts.items()]
        return F.struct(F.lit(source).alias("source"), *count_aggs)

    return key_counts_df.agg(
        F.array(*map(build_key_metrics, tables)).alias("all")
    ).select(F.inline("all"))
