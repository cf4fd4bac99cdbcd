"""Median imputation of missing values, fitted on training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.names import column, public_name
from ebbwatch.functions.numbers import finite_or_null
from ebbwatch.operators.quantiles import exact_quantiles


def available_medians(df: DataFrame, feature_cols: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each feature, skipping features with no values."""
    quantiles = exact_quantiles(
        df, {name: column(name) for name in feature_cols}, [0.5]
    )
    return {name: median for name, (median,) in quantiles.items()}


def fit_medians(train_df: DataFrame, feature_cols: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each feature, raising `InputError` if any has no values."""
    medians = available_medians(train_df, feature_cols)
    empty_cols = [public_name(name) for name in feature_cols if name not in medians]
    if empty_cols:
        raise InputError(
            f"no training customer has a value for: {', '.join(empty_cols)}"
        )
    return medians


def fill_missing(df: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Impute nulls, NaN and infinities, casting to double so that medians aren't truncated."""
    finite_values = {
        name: finite_or_null(column(name).cast("double")) for name in medians
    }
    return df.withColumns(
        {n: F.coalesce(finite_values[n], F.lit(medians[n])) for n in medians}
    )
