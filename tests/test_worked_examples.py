"""Small test cases with expected values calculated by hand or by exhaustive pairwise comparison."""

import math
from datetime import date, datetime

import numpy as np

from ebbwatch.operators.discounts import discount_sweep
from ebbwatch.operators.drift import population_stability
from ebbwatch.operators.metrics import (
    paired_delong_test,
    precision_recall_area,
    roc_auc_interval,
)
from ebbwatch.operators.price_history import (
    CHARGES,
    build_monthly_history,
    find_invalid_prices,
)
from ebbwatch.plans import exploration
from tests.support import assert_same_rows

# (id, score, churn) in descending score order. Churner c ties with non-churner d.
RANKING = [("a", 0.9, 1), ("b", 0.7, 0), ("c", 0.4, 1), ("d", 0.4, 0), ("e", 0.1, 0)]
SCORED_DDL = "model string, id string, score double, churn int"


def make_scored_df(spark):
    return spark.createDataFrame([("m", *row) for row in RANKING], SCORED_DDL)


def test_auc_interval(spark):
    # Churners outrank 1 and 1/2 of the non-churners; non-churners are outranked by
    # 1/2, 3/4 and 1 of the churners.
    std_error = math.sqrt((1 / 8) / 2 + (1 / 16) / 3)
    expected = [("m", 0.75, std_error, 0.75 - 1.959964 * std_error, 1.0)]
    assert_same_rows(roc_auc_interval(make_scored_df(spark)), expected, tolerance=1e-6)


def test_average_precision(spark):
    # Precision is 1/1 at the first churner's score and 2/4 at the second's.
    assert_same_rows(precision_recall_area(make_scored_df(spark)), [("m", 0.4, 0.75)])


def test_discount_sweep(spark):
    billed_df = make_scored_df(spark).selectExpr("*", "100.0d as bill")
    expected = [
        ("m", 20, 4, 70.0 + 50 + 20 + 20, 80.0 - 20 + 80 - 20),
        ("m", 40, 2, 80.0, 20.0),
    ]
    assert_same_rows(discount_sweep(billed_df, [20, 40]), expected)


def test_churn_by_price_change(spark, tmp_path):
    # a rises by exactly 10%, b by 11%, c falls by 1%, and d has a price in one month only.
    customers = [
        ("a", 1, 0.10, 0.11),
        ("b", 0, 1.0, 1.11),
        ("c", 0, 1.0, 0.99),
        ("d", 1, 1.0, 0.0),
    ]
    df = spark.createDataFrame(
        customers, "id string, churn int, before double, after double"
    )
    stack_expr = "stack(2, '2015-01-01', before, '2015-12-01', after) as (price_date, price_p1_var)"
    tables = {
        "sme_accounts": df.selectExpr("1 as row_no", "id"),
        "churn_outcomes": df.selectExpr("1 as row_no", "id", "churn"),
        "account_prices": df.selectExpr("id", stack_expr),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [(10, 2, 1, 0.5), (-2, 1, 0, 0.0), (None, 1, 1, 1.0)]
    assert_same_rows(exploration.churn_by_price_change(spark, str(tmp_path)), expected)


def test_delong_auc_difference_is_zero_for_identical_rankings(spark):
    squared_df = make_scored_df(spark).selectExpr(
        "'n' as model", "id", "score * score", "churn"
    )
    expected = [("m", "n", 2, 3, 0.75, 0.75, 0.0, 0.0, None, None)]
    assert_same_rows(
        paired_delong_test(make_scored_df(spark).union(squared_df)),
        expected,
        tolerance=0,
    )


def test_psi_with_numeric_shift_and_unseen_category(spark):
    rows = [(0, 1.0, "a"), (1, 1.0, None), (None, 2.0, "new"), (None, 1.0 + 1e-12, "a")]
    features_df = spark.createDataFrame(rows, "churn int, x double, plan string")
    # Bin proportions for x are 5/6 and 1/6 vs. 1/2 and 1/2; two bins of plan are 3/7 vs. 1/7.
    expected = [
        ("x", 2, 2, 2, math.log(5) / 3),
        ("plan", 2, 2, 3, 2 * 2 / 7 * math.log(3)),
    ]
    assert_same_rows(population_stability(features_df), expected)
    expected_for_empty = [("x", 0, 0, 0, None), ("plan", 0, 0, 0, None)]
    assert_same_rows(population_stability(features_df.limit(0)), expected_for_empty)


def test_price_history_applies_corrections_and_forward_fills_gaps(spark):
    early = datetime(2015, 2, 1)
    late = datetime(2015, 9, 1)
    rows = [
        ("a", 1, "2015-01-01", early, 9.0, 2.0, None, None),
        ("a", 1, "2015-01-20", late, 1.0, -1.0, None, None),
        ("a", 1, "2015-03-01", early, 3.0, math.inf, 0.0, None),
        ("a", 1, "2015-03-01", early, 4.0, math.nan, None, None),
        ("a", None, "2015-03-01", early, 1.0, 1.0, 1.0, 1.0),
        ("a", 1, "2015-02-30", early, 1.0, 1.0, 1.0, 1.0),
    ]
    ddl = "id string, meter_no long, price_date string, loaded_at timestamp_ntz, "
    prices_df = spark.createDataFrame(
        rows, ddl + ", ".join(f"{name} double" for name in CHARGES)
    )
    expected = [
        ("a", 1, date(2015, 1, 1), 1.0, 2.0, None, None, 2, 0),
        ("a", 1, date(2015, 2, 1), 1.0, 2.0, None, None, 0, 2),
        ("a", 1, date(2015, 3, 1), 4.0, 2.0, 0.0, None, 2, 1),
    ]
    assert_same_rows(build_monthly_history(prices_df), expected)
    assert_same_rows(
        find_invalid_prices(prices_df).select("reason"), [["no_meter"], ["bad_date"]]
    )
