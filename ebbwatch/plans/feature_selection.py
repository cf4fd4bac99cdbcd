"""Jobs that find constant, redundant, uninformative and drifting features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.collinearity import inflation_report, prune_by_inflation
from ebbwatch.operators.customers import filter_labelled
from ebbwatch.operators.diagnostics import (
    class_separation,
    pairwise_correlations,
    variance_report,
)
from ebbwatch.operators.drift import population_stability
from ebbwatch.operators.features import numeric_features
from ebbwatch.operators.imputation import available_medians, fill_missing, fit_medians
from ebbwatch.plans.inputs import build_customer_features, load_encoded_training_rows
from ebbwatch.sources.workspace import materialize


def feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoded table's shape and each feature's variance, flagging the constant ones."""
    return variance_report(*load_encoded_training_rows(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among numeric features and churn, without imputation."""
    features = filter_labelled(build_customer_features(spark, data_dir))
    return pairwise_correlations(features, [*numeric_features(features), "churn"])


def univariate_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features whose mean differs significantly between churners and non-churners."""
    encoded, encoding = load_encoded_training_rows(spark, data_dir)
    imputed_df = fill_missing(encoded, available_medians(encoded, encoding.numeric))
    return class_separation(imputed_df, encoding)


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each encoded feature."""
    encoded, encoding = load_encoded_training_rows(spark, data_dir)
    medians = available_medians(encoded, encoding.numeric)
    imputable_encoding = replace(encoding, numeric=list(medians))
    return inflation_report(fill_missing(encoded, medians), imputable_encoding)


def vif_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the most collinear numeric feature until all VIFs are at most 10."""
    features = materialize(filter_labelled(build_customer_features(spark, data_dir)))
    cols = numeric_features(features)
    return prune_by_inflation(fill_missing(features, fit_medians(features, cols)), cols)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between labelled and unlabelled customers."""
    return population_stability(materialize(build_customer_features(spark, data_dir)))
