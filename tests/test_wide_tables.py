"""Tests that non-training jobs support categorical columns above the model cardinality limit."""

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.encoding import MAX_MODEL_LEVELS
from ebbwatch.plans import feature_selection, features

N_LEVELS = 300_000
N_CUSTOMERS = 330_000
N_NUMERIC = 7


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    assert N_LEVELS > MAX_MODEL_LEVELS
    data_dir = tmp_path_factory.mktemp("wide")
    customers_df = spark.range(N_CUSTOMERS).selectExpr(
        "id as row_no", "string(id) as id"
    )
    tables = {
        "sme_accounts": customers_df.selectExpr(
            "*",
            f"string(row_no % {N_LEVELS}) as activity_code",
            "string(date_sub('2015-06-01', int(pmod(hash(row_no), 3000)))) as date_activ",
            "pmod(hash(id), 1000) / 10 as net_margin",
        ),
        "churn_outcomes": customers_df.selectExpr(
            "*", "int(row_no % 100 = 0) as churn"
        ),
        "account_prices": spark.range(4000).selectExpr(
            "string(id div 2) as id",
            "sin(id) as price_p1_var",
            "sin(id * id) as price_p2_var",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        feature_selection.feature_diagnostics,
        feature_selection.univariate_feature_selection,
        feature_selection.vif_report,
    ],
)
def test_reports_have_one_row_per_feature(spark, wide_dir, job):
    report_df = job(spark, wide_dir).dropna()
    counts = report_df.agg(F.count("*"), F.count_distinct("feature")).first()
    assert tuple(counts) == (N_NUMERIC + N_LEVELS - 1,) * 2


def test_feature_matrix_indexes_every_indicator(spark, wide_dir, tmp_path):
    entries_df = features.feature_matrix(spark, wide_dir, str(tmp_path))
    assert (
        entries_df.where(F.col("feature").startswith("activity_code")).count()
        == N_CUSTOMERS - 2
    )
    names_pdf = (
        spark.read.parquet(f"{tmp_path}/feature_names").toPandas().sort_values("index")
    )
    assert list(names_pdf["index"]) == list(range(N_NUMERIC + N_LEVELS - 1))
    assert names_pdf.feature[N_NUMERIC:].is_monotonic_increasing
    (index,) = (
        spark.read.parquet(f"{tmp_path}/matrix").where("id = '300077'").first().ones
    )
    assert names_pdf.feature.iloc[index] == "activity_code_77"
