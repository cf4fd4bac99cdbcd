"""Naive Bayes and tree-based classifiers.

Models are trained with Spark ML, except for trees on large training sets. Those are trained with
the same hyperparameters by `large_forest` and `large_boosting`, which have a higher fixed overhead
per pass but a much lower cost per row.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.domain import SEED
from ebbwatch.functions.numbers import logistic
from ebbwatch.functions.scores import predict
from ebbwatch.models.base import TrainingData, fit_slot
from ebbwatch.models.large_boosting import fit_boosted_trees
from ebbwatch.models.large_forest import SHALLOW_DEPTH, fit_gini_trees, fit_nested_trees
from ebbwatch.models.tree_scorer import TreeScorer
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.scaling import ScalingParams
from ebbwatch.operators.vectors import with_feature_vector

# Maximum tree depth supported by Spark ML.
UNPRUNED_DEPTH = 30

# Candidate thresholds per feature.
N_BINS = 32

# Memory budget for split statistics per pass. Deep levels have many nodes, and with Spark's
# default of 256 MB each level would take several passes.
_PASS_MEMORY_MB = 512

# Maximum number of training rows for fitting trees with Spark ML.
MAX_SPARK_ML_ROWS = 100_000


def _is_large(data: TrainingData) -> bool:
    """Return whether to use the large-dataset trainers, which need numeric features to bin."""
    return data.n_rows > MAX_SPARK_ML_ROWS and bool(data.space.numeric)


def _n_features_per_split(data: TrainingData) -> int:
    """Return the number of candidate features for each random forest split."""
    return math.ceil(math.sqrt(len(data.space.names)))


def with_model_output(
    df: DataFrame, model: Model, param: str, col_name: str
) -> DataFrame:
    """Add the model output selected by `param` as `col_name`, disabling the other outputs."""
    params = filter(
        model.hasParam, ("rawPredictionCol", "probabilityCol", "predictionCol")
    )
    return model.transform(
        df, {model.getParam(p): col_name if p == param else "" for p in params}
    )


@dataclass(frozen=True)
class ProbabilityScorer:
    """Scorer that uses the churn probability predicted by a Spark ML model."""

    space: FeatureSpace
    scaling: ScalingParams | None
    model: Model

    def score(self, encoded: DataFrame) -> DataFrame:
        assembled = with_feature_vector(encoded, self.space, self.scaling)
        return (
            with_model_output(assembled, self.model, "probabilityCol", "_probabilities")
            .withColumn("score", vector_to_array(F.col("_probabilities"))[1])
            .withColumn("prediction", predict(F.col("score")))
            .drop("features", "_probabilities")
        )


@dataclass(frozen=True)
class SparkClassifier:
    """Wrapper for any probabilistic Spark ML classifier, on raw or standardised features."""

    estimator: Estimator
    scaled: bool = False

    def fit(self, data: TrainingData) -> ProbabilityScorer:
        with fit_slot(data.spark):
            model = self.estimator.fit(data.vectors(self.scaled))
        return ProbabilityScorer(
            data.space, data.scaling if self.scaled else None, model
        )


@dataclass(frozen=True)
class BayesScorer:
    """Naive Bayes scorer. Also adds `log_odds`, useful when the probability saturates at 0 or 1."""

    space: FeatureSpace
    scaling: ScalingParams
    model: Model

    def score(self, encoded: DataFrame) -> DataFrame:
        assembled = with_feature_vector(encoded, self.space, self.scaling)
        joint_log_probs = vector_to_array(F.col("_joint"))
        log_odds = F.col("log_odds")
        return (
            with_model_output(assembled, self.model, "rawPredictionCol", "_joint")
            .withColumn("log_odds", joint_log_probs[1] - joint_log_probs[0])
            .withColumns(
                {"score": logistic(log_odds), "prediction": (log_odds > 0).cast("int")}
            )
            .drop("features", "_joint")
        )


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Gaussian naive Bayes classifier on standardised features.

    Rare indicators are far from normally distributed and can dominate the likelihood. Those that
    are 1 in less than `min_indicator_share` of the rows are dropped. Set `use_indicators=False` to
    drop all indicators.
    """

    use_indicators: bool = True
    min_indicator_share: float = 0.0

    def fit(self, data: TrainingData) -> BayesScorer:
        data.require_both_classes()
        space, min_share = data.space, (
            self.min_indicator_share if self.use_indicators else math.inf
        )
        if rare := {
            name for name in space.indicators if data.scaling.means[name] < min_share
        }:
            space = space.narrowed(set(space.names) - rare)
        # Fitting scans the vectors only once, so they are not materialized.
        vectors = with_feature_vector(data.rows, space, data.scaling)
        vectors = vectors.select(F.col("churn").alias("label"), "features")
        model = classification.NaiveBayes(modelType="gaussian").fit(vectors)
        return BayesScorer(space, data.scaling, model)


@dataclass(frozen=True)
class DecisionTree:
    """Decision tree using Gini impurity. A customer's score is the churn rate of its leaf.

    `max_train_rows` caps the training set size, as in `RandomForest`.
    """

    max_depth: int = UNPRUNED_DEPTH
    min_leaf_rows: int = 1
    max_train_rows: int | None = None
    seed: int = SEED

    def fit(self, data: TrainingData) -> ProbabilityScorer | TreeScorer:
        data = data.at_most(self.max_train_rows, self.seed)
        if _is_large(data):
            params = 1, self.max_depth, self.min_leaf_rows
            return fit_gini_trees(
                data, *params, N_BINS, len(data.space.names), self.seed
            )
        estimator = classification.DecisionTreeClassifier(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=N_BINS,
            seed=self.seed,
            cacheNodeIds=True,
        )
        return SparkClassifier(estimator).fit(data)


@dataclass(frozen=True)
class RandomForest:
    """Random forest using Gini impurity, bootstrap samples and sqrt(n_features) per split.

    All rows are used by default, and unpruned trees get larger with the training set. For a
    smaller model, set `max_train_rows` to fit on a seeded stratified sample.
    """

    n_trees: int = 100
    max_depth: int = UNPRUNED_DEPTH
    min_leaf_rows: int = 1
    max_train_rows: int | None = None
    seed: int = SEED

    def fit(self, data: TrainingData) -> ProbabilityScorer | TreeScorer:
        data = data.at_most(self.max_train_rows, self.seed)
        if _is_large(data):
            params = self.n_trees, self.max_depth, self.min_leaf_rows
            return fit_gini_trees(
                data, *params, N_BINS, _n_features_per_split(data), self.seed
            )
        # Cache node ids to avoid sending the partially trained trees to every task.
        estimator = classification.RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            maxBins=N_BINS,
            maxMemoryInMB=_PASS_MEMORY_MB,
            seed=self.seed,
            cacheNodeIds=True,
        )
        return SparkClassifier(estimator).fit(data)

    def sharing_key(self, data: TrainingData) -> Hashable:
        """Group shallow forests that differ only in depth, if the data is large and unsampled."""
        can_share = _is_large(data) and self.max_train_rows is None
        return (
            replace(self, max_depth=0)
            if can_share and self.max_depth <= SHALLOW_DEPTH
            else None
        )

    @classmethod
    def fit_together(
        cls, variants: Sequence[Self], data: TrainingData
    ) -> list[TreeScorer]:
        first = variants[0]
        params = (
            first.n_trees,
            [variant.max_depth for variant in variants],
            first.min_leaf_rows,
        )
        return fit_nested_trees(
            data, *params, N_BINS, _n_features_per_split(data), first.seed
        )


def impurity_importances(forest: ProbabilityScorer | TreeScorer) -> np.ndarray:
    """Return each feature's normalised impurity decrease, averaged over trees that have a split."""
    if isinstance(forest, TreeScorer):
        return forest.importances
    return forest.model.featureImportances.toArray()


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss (Friedman, 2001)."""

    max_depth: int
    learning_rate: float
    n_trees: int = 100
    min_leaf_rows: int = 1
    seed: int = SEED

    def fit(self, data: TrainingData) -> ProbabilityScorer | TreeScorer:
        if _is_large(data):
            return self.fit_together([self], data)[0]
        estimator = classification.GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=N_BINS,
            seed=self.seed,
        )
        return SparkClassifier(estimator).fit(data)

    def sharing_key(self, data: TrainingData) -> Hashable:
        """Group all variants to train together on large datasets, regardless of hyperparameters."""
        return _is_large(data) or None

    @classmethod
    def fit_together(
        cls, variants: Sequence[Self], data: TrainingData
    ) -> list[TreeScorer]:
        return fit_boosted_trees(data, variants, N_BINS)
