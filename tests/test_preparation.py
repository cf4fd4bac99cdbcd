import copy

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.operators.encoding import FeatureSpace
from ebbwatch.operators.imputation import fill_missing, fit_medians
from ebbwatch.operators.neighbours import NeighbourSearch
from ebbwatch.operators.oversampling import generate_smote_samples
from ebbwatch.operators.splitting import allocate_train_counts, with_folds, with_split
from tests.support import assert_same_rows


def make_labelled_rows(spark, n_retained: int, n_churned: int):
    return spark.range(n_retained + n_churned).select(
        "id",
        (F.col("id") >= n_retained).cast("int").alias("churn"),
        F.sqrt("id").alias("x"),
        F.array().cast("array<string>").alias("indicators"),
    )


def test_feature_space_rejects_duplicate_names_and_too_many_levels(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "plan string, plan_b double")
    with pytest.raises(InputError, match="plan_b"):
        FeatureSpace.fit(df)
    renamed_df = df.withColumnRenamed("plan_b", "score")
    assert FeatureSpace.fit(renamed_df).names == ["score", "plan_b"]
    with pytest.raises(InputError, match="category levels"):
        FeatureSpace.fit(renamed_df, max_levels=0)


def test_imputes_fractional_median_in_integer_columns(spark):
    train_df = spark.createDataFrame(
        [(1, None), (2, None), (None, None)], "n long, empty double"
    )
    assert_same_rows(
        fill_missing(train_df, fit_medians(train_df, ["n"])).select("n"),
        [[1.0], [1.5], [2.0]],
    )
    with pytest.raises(InputError, match="empty"):
        fit_medians(train_df, ["n", "empty"])


@pytest.mark.parametrize(
    ("sizes", "seats"),
    [
        ((1365, 135), (1024, 101)),
        ((2, 2), (2, 1)),
        ((3, 7), (2, 5)),
        ((0, 5), (0, 3)),
        ((0, 0), (0, 0)),
    ],
)
def test_allocates_train_counts_by_largest_remainder(sizes, seats):
    assert allocate_train_counts(sizes) == seats


def test_split_depends_on_seed_but_not_partitioning(spark, spread_out):
    df = make_labelled_rows(spark, 900, 100).select("id", "churn")
    baseline = with_split(df).collect()
    assert_same_rows(with_split(df.repartition(5)), baseline)
    assert sorted(with_split(df, seed=1).collect()) != sorted(baseline)


def test_split_rejects_single_row_class(spark):
    with pytest.raises(InputError, match="only one customer"):
        with_split(make_labelled_rows(spark, 9, 1))


def test_split_rejects_duplicate_ids(spark):
    with pytest.raises(InputError, match="ids repeat"):
        with_split(make_labelled_rows(spark, 8, 8).withColumn("id", F.lit("same")))


def test_folds_are_stratified_by_class(spark):
    sizes_df = (
        with_folds(make_labelled_rows(spark, 100, 11), 3)
        .groupBy("churn", "fold")
        .count()
    )
    assert_same_rows(
        sizes_df, [(0, 1, 34), (0, 2, 33), (0, 3, 33), (1, 1, 4), (1, 2, 4), (1, 3, 3)]
    )


def test_smote_balances_classes_and_requires_enough_minority_rows(spark):
    search = NeighbourSearch(FeatureSpace(["x"]))
    assert_same_rows(
        generate_smote_samples(make_labelled_rows(spark, 6, 9), search).select("churn"),
        [[0]] * 3,
    )
    assert generate_smote_samples(make_labelled_rows(spark, 6, 6), search).count() == 0
    with pytest.raises(InputError, match="at least 6 minority"):
        generate_smote_samples(make_labelled_rows(spark, 50, 5), search)
