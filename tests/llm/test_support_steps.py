"""Tests for utilities shared by several operators: salted joins and temporary tables."""

import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.scratch import temporary
from ebbwatch.sources import files


def test_salted_join_distributes_hot_key_across_partitions(spark, spread_out):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 > 0, -1, id) as key")
    lookup_df = (
        skewed_df.groupBy("key")
        .count()
        .withColumn("twice", 2 * F.col("key"))
        .where("key != 0")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], F.xxhash64("id"), "left")
    pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert list(pdf) == ["key", "id", "twice", "task"] and sorted(pdf.id) == list(
        range(90_000)
    )
    assert (pdf.twice.fillna(0) == 2 * pdf.key).all()
    assert pdf.task.value_counts().max() < len(pdf) / 3


def test_temporary_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary(
        spark.range(3), "example"
    ) as temp_df:
        temp_dir = temp_df.inputFiles()[0].rsplit("/", 1)[0]
        assert temp_df.count() == 3 and files.exists(spark, temp_dir)
        raise ZeroDivisionError
    assert not files.exists(spark, temp_dir)
