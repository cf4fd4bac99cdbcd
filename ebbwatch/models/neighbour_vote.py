"""k-nearest neighbours (k-NN) churn classifier."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.scores import predict
from ebbwatch.models.base import TrainingData
from ebbwatch.operators.neighbours import EXACT, N_NEIGHBOURS, NeighbourSearch
from ebbwatch.sources.workspace import materialize


@dataclass(frozen=True)
class NeighbourScorer:
    """k-NN scorer backed by the distributed training DataFrame. Ids must be unique."""

    search: NeighbourSearch
    rows: DataFrame

    def neighbours(self, encoded: DataFrame) -> DataFrame:
        """Return each row's nearest training rows, with their label as `neighbour_churn`."""
        return self.search.between(encoded, self.rows, carry=["churn"])

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add `score`, `prediction` and `farthest_distance`, the maximum neighbour distance."""
        return _with_votes(encoded, self.neighbours(encoded))


@dataclass(frozen=True)
class SharedSearchScorer:
    """k-NN scorer that uses the top `k` results of a neighbour search shared across models."""

    neighbours: Callable[[DataFrame], DataFrame]
    k: int

    def score(self, encoded: DataFrame) -> DataFrame:
        return _with_votes(
            encoded, self.neighbours(encoded).filter(F.col("position") <= self.k)
        )


def _with_votes(encoded: DataFrame, neighbours: DataFrame) -> DataFrame:
    votes = neighbours.groupBy("id").agg(
        F.avg("neighbour_churn").alias("score"),
        F.max("distance").alias("farthest_distance"),
    )
    return encoded.join(votes, "id").withColumn("prediction", predict(F.col("score")))


@dataclass(frozen=True)
class NearestNeighbours:
    """k-NN classifier with uniform weights, on standardised features."""

    k: int = N_NEIGHBOURS
    recall: float = EXACT

    def fit(self, data: TrainingData) -> NeighbourScorer:
        search = NeighbourSearch(data.space, data.scaling, self.k, self.recall)
        return NeighbourScorer(search, data.rows)

    def sharing_key(self, data: TrainingData) -> Hashable:
        """Group exact searches, since the result for the largest `k` covers any smaller `k`."""
        return self.recall == EXACT or None

    @classmethod
    def fit_together(
        cls, variants: Sequence[Self], data: TrainingData
    ) -> list[SharedSearchScorer]:
        max_k_scorer = max(variants, key=lambda variant: variant.k).fit(data)

        @lru_cache(maxsize=1)
        def find_neighbours(encoded: DataFrame) -> DataFrame:
            return materialize(max_k_scorer.neighbours(encoded).drop("neighbour_id"))

        return [SharedSearchScorer(find_neighbours, variant.k) for variant in variants]
