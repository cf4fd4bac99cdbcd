"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.customers import customers_with_labels, filter_labelled
from ebbwatch.operators.encoding import Encoding
from ebbwatch.operators.features import feature_table
from ebbwatch.operators.imputation import fill_missing, fit_medians
from ebbwatch.operators.score_log import join_scores_with_outcomes
from ebbwatch.operators.training_sets import TrainingSets, prepare_training_sets
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import materialize


def load_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's raw attributes and `churn` label (null if unknown)."""
    tables = SourceTables(spark, data_dir)
    return customers_with_labels(tables.accounts, tables.outcomes)


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all customers without materializing it."""
    tables = SourceTables(spark, data_dir)
    return feature_table(tables.accounts, tables.outcomes, tables.prices)


def load_encoded_training_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    """Return the labelled customers, encoded but not imputed, and the fitted encoding."""
    features = materialize(filter_labelled(build_customer_features(spark, data_dir)))
    encoding = Encoding.fit(features)
    return encoding.encode(features), encoding


def load_imputed_training_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    """Return the labelled customers, encoded and median-imputed, and the fitted encoding."""
    encoded, encoding = load_encoded_training_rows(spark, data_dir)
    return fill_missing(encoded, fit_medians(encoded, encoding.numeric)), encoding


def build_default_training_sets(spark: SparkSession, data_dir: str) -> TrainingSets:
    """Build the balanced training set and the test set from labelled customers."""
    return prepare_training_sets(
        filter_labelled(build_customer_features(spark, data_dir))
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each model's latest valid score for every labelled customer."""
    tables = SourceTables(spark, data_dir)
    return join_scores_with_outcomes(tables.score_log, tables.outcomes)
