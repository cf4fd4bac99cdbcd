"""Aggregate many numeric columns in a single scan, returning one row per column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.operators.small_tables import from_rows


def stack_values(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` to long format, with a `feature` name and a double `value` per row."""
    double_cols = [column(name).cast("double").alias(name) for name in cols]
    return df.unpivot(list(id_cols), double_cols, "feature", "value")


def stack_finite_values(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `cols` and drop null, NaN and infinite values."""
    return stack_values(df, cols, id_cols).filter(
        finite_or_null(F.col("value")).isNotNull()
    )


def summarise_features(
    df: DataFrame,
    cols: Sequence[str],
    id_cols: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` over `value` and `id_cols` for each `feature` in `cols`.

    Returns one row per feature, even if `df` is empty.
    """
    long_df = from_rows(
        df.sparkSession, [(c, None) for c in cols], "feature string, value double"
    )
    if cols:
        long_df = stack_values(df, cols, id_cols).unionByName(
            long_df, allowMissingColumns=True
        )
    return long_df.groupBy("feature").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )


def stack_indicators(encoded: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Explode `indicators` to one row per active indicator, with its name in `feature`."""
    return encoded.select(*id_cols, F.explode("indicators").alias("feature"))
