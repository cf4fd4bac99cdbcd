"""Customer deduplication and churn labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.operators.ordering import first_n_per_key


def customers(accounts: DataFrame) -> DataFrame:
    """Deduplicate by non-null id, keeping the first row even if a later one is more complete."""
    require_columns(accounts.columns, ["id", "row_no"], "the accounts table")
    return first_n_per_key(accounts.filter(F.col("id").isNotNull()), ["id"], ["row_no"])


def labels(outcomes: DataFrame) -> DataFrame:
    """Return `id` and `churn` from each id's first outcome row, if its `churn` is 0 or 1."""
    require_columns(outcomes.columns, ["id", "row_no", "churn"], "the outcomes table")
    deduplicated = first_n_per_key(
        outcomes.filter(F.col("id").isNotNull()), ["id"], ["row_no"]
    )
    return deduplicated.filter(F.col("churn").isin(0, 1)).select(
        "id", F.col("churn").cast("int")
    )


def customers_with_labels(accounts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join customers to their `churn` label, which is null if the outcome is unknown."""
    return customers(accounts).drop("churn").join(labels(outcomes), "id", "left")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the customers that have a churn label."""
    return df.filter(F.col("churn").isNotNull())


def filter_unlabelled(df: DataFrame) -> DataFrame:
    """Return the customers that have no churn label."""
    return df.filter(F.col("churn").isNull())


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for churn 0 and churn 1, in that order."""
    retained, churned = df.agg(
        *[F.count_if(F.col("churn") == label) for label in (0, 1)]
    ).first()
    return retained, churned
