"""Row-level cleaning of account attributes. Columns missing from the input are skipped."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from ebbwatch.domain import CONSUMPTION_COLUMNS, FLAG_COLUMNS, UNUSED_COLUMN_SUBSTRINGS
from ebbwatch.functions.flags import flag_to_int
from ebbwatch.functions.names import column
from ebbwatch.functions.numbers import finite_or_null, non_negative


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def drop_by_name_part(
    df: DataFrame, parts: Iterable[str] = UNUSED_COLUMN_SUBSTRINGS
) -> DataFrame:
    """Drop columns whose name contains any substring in `parts` (case-sensitive)."""
    parts = tuple(parts)
    return df.select(
        *[column(c) for c in df.columns if not any(part in c for part in parts)]
    )


def blank_negatives(
    df: DataFrame, names: Iterable[str] = CONSUMPTION_COLUMNS
) -> DataFrame:
    """Replace negative values with null in the given numeric columns."""
    numeric_cols = set(names) & set(columns_of_type(df, NumericType))
    return df.withColumns({name: non_negative(column(name)) for name in numeric_cols})


def blank_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = columns_of_type(df, DoubleType, FloatType)
    return df.withColumns({name: finite_or_null(column(name)) for name in float_cols})


def flags_to_numbers(df: DataFrame, names: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Convert the given flag columns to 1, 0 or null, skipping non-string columns."""
    string_cols = set(names) & set(columns_of_type(df, StringType))
    return df.withColumns({name: flag_to_int(column(name)) for name in string_cols})


def clean_attributes(df: DataFrame) -> DataFrame:
    """Drop unused columns, replace invalid numbers with null and convert flags to integers."""
    return (
        df.transform(drop_by_name_part)
        .transform(blank_negatives)
        .transform(blank_non_finite)
        .transform(flags_to_numbers)
    )
