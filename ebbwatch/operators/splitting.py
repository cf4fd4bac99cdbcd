"""Deterministic, stratified train/test and k-fold splits of labelled customers.

Each customer gets a pseudo-random value derived from its id, and each class is split at the
values with the target ranks. Unlike `randomSplit` or `sampleBy`, counts are exact, and rows are
not shuffled. Ids must be unique. Materialize the input first, as it is scanned several times.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.errors import InputError
from ebbwatch.functions.draws import uniform
from ebbwatch.operators.quantiles import RankedSeries

TEST_SHARE = 0.25

_MAX_ATTEMPTS = 4


def allocate_train_counts(
    sizes: tuple[int, int], test_share: float = TEST_SHARE
) -> tuple[int, int]:
    """Return the number of training rows for each class.

    The test set size is rounded up. Training rows are allocated in proportion to class size
    using the largest remainder method, with ties going to class 0.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    if 1 in sizes:
        raise InputError(
            f"cannot stratify: churn {sizes.index(1)} has only one customer"
        )
    n = sum(sizes)
    if n == 0:
        return 0, 0
    n_train = n - math.ceil(n * Fraction(str(test_share)))
    n_churners, remainder = divmod(n_train * sizes[1], n)
    n_churners += 2 * remainder > n
    return n_train - n_churners, n_churners


def with_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column that assigns each row to 'train' or 'test'."""

    def get_boundaries(sizes: tuple[int, int]) -> list[list[int]]:
        return [[n_train] for n_train in allocate_train_counts(sizes, test_share)]

    is_train = _stratified_bucket_index(df, get_boundaries, "split", seed) == 0
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def with_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add `fold`, from 1 to `n_folds`; within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"there must be at least two folds, not {n_folds}")

    def get_boundaries(sizes: tuple[int, int]) -> list[list[int]]:
        return [
            [math.ceil(size * fold / n_folds) for fold in range(1, n_folds)]
            for size in sizes
        ]

    return df.withColumn(
        "fold", _stratified_bucket_index(df, get_boundaries, "folds", seed) + 1
    )


def stratified_sample(df: DataFrame, n_rows: int, seed: int = SEED) -> DataFrame:
    """Downsample to exactly `n_rows`, keeping class proportions and at least one row per class."""
    if n_rows < 2:
        raise ValueError(
            f"a sample of both classes needs at least two rows, not {n_rows}"
        )

    def get_boundaries(sizes: tuple[int, int]) -> list[list[int]]:
        n_churners = round(n_rows * sizes[1] / sum(sizes))
        n_churners = min(max(n_churners, min(sizes[1], 1)), n_rows - min(sizes[0], 1))
        return [[n_rows - n_churners], [n_churners]]

    return df.filter(_stratified_bucket_index(df, get_boundaries, "sample", seed) == 0)


def _stratified_bucket_index(
    df: DataFrame,
    boundary_fn: Callable[[tuple[int, int]], list[list[int]]],
    salt: str,
    seed: int,
) -> Column:
    """Return each row's 0-based bucket index; `boundary_fn` gives the boundary ranks per class."""
    churn = F.col("churn")
    for attempt in range(_MAX_ATTEMPTS):
        rand = uniform("id", f"{salt} {attempt}", seed)
        ranked = RankedSeries(
            df, {label: F.when(churn == label, rand) for label in (0, 1)}
        )
        ranks_by_class = boundary_fn((ranked.counts[0], ranked.counts[1]))
        bounds = [
            (label, rank)
            for label, ranks in enumerate(ranks_by_class)
            for rank in ranks
        ]
        values = ranked.values_at(
            [*bounds, *[(label, rank - 1) for label, rank in bounds]]
        )
        # In large datasets, random values can tie at a boundary; if so, retry with a new salt.
        if all(values[label, rank - 1] < values[label, rank] for label, rank in bounds):
            masks = [
                (churn == label) & (rand >= values[label, rank])
                for label, rank in bounds
            ]
            return sum(mask.cast("int") for mask in masks)
    raise InputError("cannot divide the customers exactly, because their ids repeat")
