import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import first_n_per_key, with_running_totals
from ebbwatch.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, get_physical_plan


def test_first_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).select("id", (F.col("id") % 2).alias("key"))
    top_n_df = first_n_per_key(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_n_df, [(99, 1), (98, 0), (97, 1), (96, 0)])
    assert "Partial" in get_physical_plan(top_n_df).split("Exchange")[1]


def test_running_totals_span_range_partitions_of_skewed_group(spark, spread_out):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabc"), rng.choice([1, 1, 1, 2, 3]), n, rng.randrange(9))
        for n in range(2000)
    ]
    df = spark.createDataFrame(rows, "g string, score int, n int, amount int")
    totals_df = with_running_totals(
        df, ["g"], [F.desc("score"), "n"], {"sum": F.col("amount")}
    )

    expected = pd.DataFrame(rows, columns=df.columns).sort_values(
        ["score", "n"], ascending=[False, True]
    )
    amounts = expected.groupby("g").amount
    assert_same_rows(
        totals_df,
        expected.assign(sum=amounts.cumsum(), total=amounts.transform("sum")).values,
    )


@pytest.mark.parametrize("max_listed", [10_000, 4])
def test_quantiles_are_exact_with_tied_values(spark, max_listed):
    rng, n = np.random.default_rng(2), 30_001
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(size=n),
            "rising": np.arange(n, dtype=float),
            "mostly_zero": rng.normal(size=n) * (rng.random(n) < 0.4),
            "halves": np.append(np.arange(n - 1) % 2, np.nan),
            "constant": np.full(n, 0.21),
            "four": np.append([1.0, 2.0, 3.0, 4.0], np.full(n - 4, np.nan)),
            "one": np.append([7.0], np.full(n - 1, np.nan)),
            "none": np.full(n, np.nan),
        }
    )
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    columns = {name: F.nanvl(name, F.lit(None)) for name in pdf}
    actual = exact_quantiles(
        spark.createDataFrame(pdf).cache(), columns, probabilities, max_listed
    )
    assert list(actual) == list(pdf)[:-1]
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(pdf[name], probabilities), rel=1e-12
        )
