"""The chance-level baseline that every real model has to beat."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.errors import InputError
from ebbwatch.functions.draws import uniform
from ebbwatch.models.base import TrainingData


@dataclass(frozen=True)
class PriorScorer:
    """Predicts churn with probability `prior`; the score is the sampled label, not the prior."""

    prior: float
    seed: int

    def score(self, encoded: DataFrame) -> DataFrame:
        predicts_churn = uniform(F.col("id"), "baseline", self.seed) < self.prior
        return encoded.withColumns(
            {
                "score": predicts_churn.cast("double"),
                "prediction": predicts_churn.cast("int"),
            }
        )


@dataclass(frozen=True)
class PriorBaseline:
    """Ignores the features and learns only the churn rate."""

    seed: int = SEED

    def fit(self, data: TrainingData) -> PriorScorer:
        return self.fit_to_sizes(data.class_sizes)

    def fit_to_sizes(self, class_sizes: tuple[int, int]) -> PriorScorer:
        if not any(class_sizes):
            raise InputError(
                "there are no labelled customers to learn the churn rate from"
            )
        return PriorScorer(class_sizes[1] / sum(class_sizes), self.seed)
