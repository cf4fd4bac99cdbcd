"""Skew-resistant top-N selection, row numbering and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.sources.workspace import materialize

Ordering = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies a small limit like this before the shuffle (a partial
    WindowGroupLimit), so a hot key shuffles at most `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, without a rank column."""
    return top_n_per_key(df, keys, order_by, n, "_rank").drop("_rank")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's running sum within its group as `<name>`, and its total as `<name>_total`.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned,
    each partition is summed independently, and preceding partition sums are added as an offset.
    Group columns must not be null, and `order_by` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize the result to keep them stable.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    # A group has at most one row per shuffle partition here.
    range_sums_df = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = range_sums_df.select(
        *range_keys,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, range_keys).select(
        *map(column, df.columns),
        *[
            (F.col(name) + F.sum(amount).over(running_window)).alias(name)
            for name, amount in amounts.items()
        ],
        *[f"{name}_total" for name in amounts],
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, name: str
) -> DataFrame:
    """Add a 1-based row number per group as `<name>`, and the group size as `<name>_total`."""
    return with_running_totals(df, group_cols, order_by, {name: F.lit(1)})
