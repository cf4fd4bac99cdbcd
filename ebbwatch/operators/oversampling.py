"""Class balancing by synthetic minority oversampling (SMOTE: Chawla et al., 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.errors import InputError
from ebbwatch.functions.draws import random_int, uniform
from ebbwatch.functions.numbers import truncate
from ebbwatch.operators.customers import class_sizes
from ebbwatch.operators.encoding import Encoding
from ebbwatch.operators.neighbours import NeighbourSearch
from ebbwatch.operators.ordering import with_row_numbers
from ebbwatch.operators.vectors import numeric_feature_array
from ebbwatch.sources.workspace import materialize

# Broadcast the parent-neighbour pairs if they contain at most this many feature values.
MAX_BROADCAST_VALUES = 2_000_000


def get_minority_class(class_counts: tuple[int, int]) -> int:
    """Return the churn label with fewer customers, or 1 on a tie."""
    return 0 if class_counts[0] < class_counts[1] else 1


def generate_smote_samples(
    encoded_df: DataFrame, search: NeighbourSearch, seed: int = SEED
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes in `encoded_df`.

    Each row is interpolated by a random fraction `gap` between a random minority customer and a
    random one of its nearest minority neighbours. All three draws are hashes of `synthetic_no`.
    """
    class_counts = class_sizes(encoded_df)
    label = get_minority_class(class_counts)
    n_parents = class_counts[label]
    if n_parents <= search.k:
        raise InputError(
            f"oversampling needs at least {search.k + 1} minority customers, "
            f"but churn {label} has {n_parents}"
        )

    numeric = numeric_feature_array(search.space.numeric).alias("numbers")
    minority_df = materialize(encoded_df.filter(F.col("churn") == label)).withColumn(
        "numbers", numeric
    )
    parents_df = with_row_numbers(
        minority_df.select("id", "churn", "numbers", "indicators"),
        ["churn"],
        ["id"],
        "parent_no",
    )
    pairs_df = search.within(minority_df, carry=["numbers", "indicators"]).join(
        parents_df, "id"
    )
    # With few parents the join keys are hot, but the pairs are small enough to broadcast.
    # With many parents, uniform sampling spreads the keys evenly.
    if n_parents * search.k * 2 * len(search.space.numeric) <= MAX_BROADCAST_VALUES:
        pairs_df = F.broadcast(materialize(pairs_df))

    draws_df = encoded_df.sparkSession.range(
        1, max(class_counts) - n_parents + 1
    ).select(
        F.col("id").alias("synthetic_no"),
        random_int(n_parents, "id", "parent", seed).alias("parent_no"),
        random_int(search.k, "id", "neighbour", seed).cast("int").alias("position"),
        uniform("id", "gap", seed).alias("gap"),
    )
    return draws_df.join(pairs_df, ["parent_no", "position"]).select(
        "synthetic_no",
        "churn",
        F.col("id").alias("parent_id"),
        "neighbour_id",
        "gap",
        *_interpolated_features(search.space),
    )


def _interpolated_features(encoding: Encoding) -> list[Column]:
    """Interpolate features, truncating counts and setting non-zero indicators to 1."""
    gap, features = F.col("gap"), []
    for index, name in enumerate(encoding.numeric):
        start = F.col("numbers")[index]
        end = F.col("neighbour_numbers")[index]
        value = start + gap * (end - start)
        features.append(
            (truncate(value) if name in encoding.whole_numbers else value).alias(name)
        )
    indicator_union = F.sort_array(F.array_union("indicators", "neighbour_indicators"))
    return [
        *features,
        F.when(gap > 0, indicator_union)
        .otherwise(F.col("indicators"))
        .alias("indicators"),
    ]
