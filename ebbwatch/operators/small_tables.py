"""Helpers to build small DataFrames and to collect or broadcast them with size checks."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.errors import InputError

MAX_BROADCAST_ROWS = 200_000

# Strings vary in length, so a row limit only bounds total size together with this per-row limit.
MAX_TEXT_ROW_BYTES = 1024


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InputError(f"there are more than {max_rows:,} {description}")
    return rows


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` to Arrow, or return None if it exceeds `max_rows` or has oversized text rows."""
    limited_df = df.limit(max_rows + 1)
    within_size_limit = F.lit(True)
    if any("string" in dtype for _, dtype in df.dtypes):
        within_size_limit = (
            F.octet_length(F.struct("*").cast("string")) <= MAX_TEXT_ROW_BYTES
        )
    row = F.struct("*").cast(df.schema.toNullable())
    rows = limited_df.select(F.when(within_size_limit, row)).toArrow().column(0)
    if len(rows) > max_rows or rows.null_count:
        return None
    return pa.Table.from_struct_array(rows.combine_chunks())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if a narrow lookup table is small, and a sort-merge join otherwise.

    Checking the size up front avoids the large-side shuffle that Spark would start before it
    knows an aggregate's size. If the table is empty, Spark eliminates the join entirely.
    """
    rows = collect_if_small(df, max_rows)
    if rows is None:
        return df.hint("merge")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def from_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema, e.g. for per-feature fitted state."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
