"""Churn classifiers with a common interface, and utilities to compare, tune and persist them."""

from ebbwatch.models.adaboost import AdaBoost
from ebbwatch.models.base import Classifier, Scorer, TrainingData
from ebbwatch.models.baseline import PriorBaseline
from ebbwatch.models.kernel_svm import KernelSvm
from ebbwatch.models.logistic import LogisticRegression
from ebbwatch.models.neighbour_vote import NearestNeighbours
from ebbwatch.models.spark_ml import (
    BoostedTrees,
    DecisionTree,
    GaussianNaiveBayes,
    RandomForest,
    SparkClassifier,
)

# The ten classifiers used in a churn study, with their default hyperparameters.
CLASSIFIERS: dict[str, Classifier] = {}

__all__ = [
    "CLASSIFIERS",
    "AdaBoost",
    "BoostedTrees",
    "Classifier",
    "DecisionTree",
    "GaussianNaiveBayes",
    "KernelSvm",
    "LogisticRegression",
    "NearestNeighbours",
    "PriorBaseline",
    "RandomForest",
    "Scorer",
    "SparkClassifier",
    "TrainingData",
]
