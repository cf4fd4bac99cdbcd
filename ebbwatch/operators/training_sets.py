"""Build a balanced training set and a held-out test set from a feature table.

The step order prevents data leakage: split first, fit medians on the training set, impute both
sets with them, then oversample only the training set.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ebbwatch.domain import SEED
from ebbwatch.errors import require_columns
from ebbwatch.functions.names import column
from ebbwatch.operators.encoding import Encoding, FeatureSpace
from ebbwatch.operators.imputation import fill_missing, fit_medians
from ebbwatch.operators.neighbours import EXACT, NeighbourSearch
from ebbwatch.operators.oversampling import generate_smote_samples
from ebbwatch.operators.splitting import TEST_SHARE, with_split
from ebbwatch.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingSets:
    """Encoded, imputed data: `customers` from both splits and `synthetic` training rows."""

    encoding: Encoding
    medians: Mapping[str, float]
    customers: DataFrame
    synthetic: DataFrame

    @cached_property
    def space(self) -> FeatureSpace:
        """The full feature space, computed lazily because only models need it."""
        is_feature_space = isinstance(self.encoding, FeatureSpace)
        return (
            self.encoding if is_feature_space else self.encoding.space(self.customers)
        )

    @property
    def train(self) -> DataFrame:
        """The class-balanced training set of real and synthetic rows."""
        return self.customers.filter(F.col("split") == "train").unionByName(
            self.synthetic
        )

    @property
    def test(self) -> DataFrame:
        return self.customers.filter(F.col("split") == "test")


def prepare_training_sets(
    features: DataFrame,
    key_col: str = "id",
    label_col: str = "churn",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    recall: float = EXACT,
) -> TrainingSets:
    """Encode, split, impute and balance a table with a unique `key_col` and a 0/1 `label_col`.

    All other numeric and string columns are features, regardless of name. Rows with any other
    label are dropped, and NaN and infinite values are treated as missing.
    """
    require_columns(features.columns, [key_col, label_col], "the feature table")
    label = column(label_col).try_cast("double")
    labelled_df = features.filter(label.isin(0, 1)).withColumn(
        label_col, label.cast("int")
    )
    features = materialize(labelled_df)
    encoding = Encoding.fit(features, key_col, label_col)
    split_df = with_split(encoding.encode(features), test_share, seed)
    return impute_and_balance(split_df, encoding, seed, recall)


def impute_and_balance(
    split_df: DataFrame, encoding: Encoding, seed: int = SEED, recall: float = EXACT
) -> TrainingSets:
    """Impute and balance materialized, encoded rows that already have a `split` column."""
    medians = fit_medians(split_df.filter(F.col("split") == "train"), encoding.numeric)
    return balance_train_set(
        fill_missing(split_df, medians), encoding, medians, seed, recall
    )


def balance_train_set(
    imputed_df: DataFrame,
    encoding: Encoding,
    medians: Mapping[str, float],
    seed: int = SEED,
    recall: float = EXACT,
) -> TrainingSets:
    """Oversample the training split with SMOTE. Rows must already be imputed with `medians`."""
    id_type = (
        "long"
        if isinstance(imputed_df.schema["id"].dataType, IntegralType)
        else "string"
    )
    feature_cols = [*map(column, encoding.numeric), "indicators"]
    customers = imputed_df.select(
        F.lit(False).alias("synthetic"),
        F.col("id").cast(id_type),
        "split",
        "churn",
        F.lit(None).cast(id_type).alias("parent_id"),
        F.lit(None).cast(id_type).alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"),
        *feature_cols,
    )
    search = NeighbourSearch(encoding, recall=recall)
    synthetic = generate_smote_samples(
        customers.filter(F.col("split") == "train"), search, seed
    ).select(
        F.lit(True).alias("synthetic"),
        F.col("synthetic_no").cast(id_type).alias("id"),
        F.lit("train").alias("split"),
        "churn",
        "parent_id",
        "neighbour_id",
        "gap",
        *feature_cols,
    )
    return TrainingSets(encoding, medians, customers, materialize(synthetic))
