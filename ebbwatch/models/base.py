"""Training data and interfaces shared by all classifiers."""

import math
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from threading import Condition, RLock
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.functions.names import column
from ebbwatch.operators.customers import class_sizes
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.scaling import ScalingParams
from ebbwatch.operators.splitting import stratified_sample
from ebbwatch.operators.training_sets import TrainingSets
from ebbwatch.operators.vectors import with_feature_vector
from ebbwatch.sources.workspace import materialize

# The target partition size grows with the data between these limits: task overhead dominates an
# iteration over a small table, while a large partition must still fit in memory.
_MIN_PARTITION_ROWS = 2_000
_MAX_PARTITION_ROWS = 200_000

# Declare the number of classes so Spark ML doesn't scan the labels to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Each running fit caches its own copy of the training rows, so this setting bounds memory usage.
CONCURRENT_FITS_SETTING = "spark.ebbwatch.maxConcurrentFits"
DEFAULT_CONCURRENT_FITS = 8

_running_fits: set[object] = set()
_fit_ended = Condition()


@contextmanager
def fit_slot(spark: SparkSession) -> Iterator[None]:
    """Block until a fit slot is free. The limit is shared by all threads, even in nested pools."""
    limit = max(
        int(spark.conf.get(CONCURRENT_FITS_SETTING, str(DEFAULT_CONCURRENT_FITS))), 1
    )
    slot = object()
    with _fit_ended:
        _fit_ended.wait_for(lambda: len(_running_fits) < limit)
        _running_fits.add(slot)
    try:
        yield
    finally:
        with _fit_ended:
            _running_fits.remove(slot)
            _fit_ended.notify_all()


class TrainingData:
    """Encoded rows with no missing values, materialised once and shared across model fits.

    Partitioning and row order depend only on the ids, so Spark ML's seeded sampling produces
    the same model regardless of input layout or cluster size.
    """

    def __init__(self, encoded: DataFrame, space: FeatureSpace):
        self.spark = encoded.sparkSession
        self.space = space
        self.class_sizes = class_sizes(encoded)
        self.n_rows = n = sum(self.class_sizes)
        if n == 0:
            raise InputError("there are no labelled rows to train on")
        n_partitions = math.ceil(
            max(math.sqrt(n / _MIN_PARTITION_ROWS), n / _MAX_PARTITION_ROWS)
        )
        self.rows = materialize(
            encoded.repartition(n_partitions, "id").sortWithinPartitions("id")
        )
        self._lock = RLock()
        self._scaling = None
        self._vectors = {}
        self._derived = {}

    @classmethod
    def from_sets(cls, sets: TrainingSets) -> Self:
        """Build from the balanced training set, prefixing ids so synthetic and real ones differ."""
        unique_id = F.concat(F.when(F.col("synthetic"), "s").otherwise("c"), "id")
        features = [*map(column, sets.space.numeric), "indicators"]
        return cls(
            sets.train.select(unique_id.alias("id"), "churn", *features), sets.space
        )

    def at_most(self, max_rows: int | None, seed: int) -> Self:
        """Return a stratified sample of `max_rows` rows, or `self` if already within the limit."""
        if max_rows is None or self.n_rows <= max_rows:
            return self
        return type(self)(stratified_sample(self.rows, max_rows, seed), self.space)

    def require_both_classes(self) -> None:
        if 0 in self.class_sizes:
            raise InputError(
                "this model needs both customers who left and customers who stayed"
            )

    @property
    def scaling(self) -> ScalingParams:
        """Feature means and standard deviations, computed lazily and cached."""
        with self._lock:
            if self._scaling is None:
                self._scaling = ScalingParams.fit(
                    self.rows, self.space.numeric, self.space.indicators
                )
            return self._scaling

    def vectors(self, scaled: bool) -> DataFrame:
        """Return `label` and `features` for Spark ML, computed lazily and cached."""
        with self._lock:
            if scaled not in self._vectors:
                scaling = self.scaling if scaled else None
                features_df = with_feature_vector(self.rows, self.space, scaling)
                label = (
                    F.col("churn")
                    .cast("double")
                    .alias("label", metadata=_BINARY_LABEL_METADATA)
                )
                self._vectors[scaled] = materialize(
                    features_df.select(label, "features")
                )
            return self._vectors[scaled]

    def derived[Form](self, derive: Callable[..., Form], *args: Hashable) -> Form:
        """Return `derive(self, *args)`, computed lazily and cached."""
        with self._lock:
            if (derive, args) not in self._derived:
                self._derived[derive, args] = derive(self, *args)
            return self._derived[derive, args]


class Scorer(Protocol):
    """A fitted classifier."""

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `prediction` (0 or 1) to rows with no missing values."""


class Classifier(Protocol):
    """An unfitted churn classifier and its hyperparameters.

    Implementations may provide `for_ranking()`, which returns a cheaper configuration that ranks
    customers in the same order.

    They may also provide `sharing_key(data)` and `fit_together(variants, data)`. Variants of the
    same class with equal, non-None keys are then fitted in shared passes over the data, producing
    the same scorers as separate fits.
    """

    def fit(self, data: TrainingData) -> Scorer: ...
