from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.functions import dates, draws, flags, numbers


def apply(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (numbers.non_negative, [-1.0, 0.0, 2.0, None], [None, 0.0, 2.0, None]),
        (numbers.truncate, [-1.7, 1.7, 3.0, 1e30], [-1.0, 1.0, 3.0, 1e30]),
        (numbers.logistic, [-1e9, 0.0, 1e9], [0.0, 0.5, 1.0]),
    ],
)
def test_numeric_functions(spark, function, values, expected):
    assert apply(spark, function, values, "double") == expected


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    value = F.lit(0.1) + F.col("id") * 0
    stats_df = spark.range(0, 1001, 1, 7).agg(
        numbers.mean(value), numbers.stable_dispersion(F.stddev_samp, value)
    )
    assert tuple(stats_df.first()) == (0.1, 0.0)


def test_flag_conversion(spark):
    tokens = ["t", "f", "T", " f", "1", None]
    assert apply(spark, flags.flag_to_int, tokens, "string") == [
        1,
        0,
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, flags.recode_flag, tokens, "string") == [
        "1",
        "0",
        "T",
        " f",
        "1",
        None,
    ]


def test_parse_timestamp_requires_valid_date_in_exact_format(spark):
    valid = {
        "2016-02-29": datetime(2016, 2, 29),
        "2015-10-18 00:30:00": datetime(2015, 10, 18, 0, 30),
    }
    invalid = [
        "2015-02-29",
        "2015-1-2",
        "2015-01-02\n",
        "2015-01-02 23:59:60",
        "0000-01-01",
        "٢٠١٥-01-02",
    ]
    parsed = apply(spark, dates.parse_timestamp, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_tenure_counts_whole_days(spark):
    start_dates = [
        "2012-01-01",
        "2015-12-31 12:00:00",
        "2016-01-01 00:00:01",
        "2016-01-03",
        "junk",
    ]
    tenure = apply(
        spark,
        lambda col: dates.tenure_years(dates.parse_timestamp(col)),
        start_dates,
        "string",
    )
    assert tenure == [4.0, 0.0, -1 / 365.25, -2 / 365.25, None]


def test_parse_timestamp_accepts_date_columns(spark):
    assert apply(spark, dates.parse_timestamp, [date(2015, 3, 4)], "date") == [
        datetime(2015, 3, 4)
    ]


def test_random_values_are_uniform_and_independent_across_salts_and_seeds(spark):
    columns = [
        draws.uniform("id", "a", 42),
        draws.uniform("id", "b", 42),
        draws.uniform("id", "a", 1),
    ]
    samples = np.array(
        spark.range(20_000)
        .select("id", draws.random_int(5, "id", "c", 42), *columns)
        .collect()
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(5)).max() < 0.03
    assert np.bincount(samples[:, 1].astype(int)) == pytest.approx(
        [0] + [4000] * 5, rel=0.06
    )
    assert np.histogram(samples[:, 2], 10, (0, 1))[0] == pytest.approx(
        [2000] * 10, rel=0.09
    )
