import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.joins import look_up, merge
from tests.support import assert_same_rows, get_physical_plan

LEFT = (
    [("both", n) for n in range(40)]
    + [(None, 1)] * 9
    + [
        ("right", 0),
        ("plain", 0),
        ("Plain", 0),
    ]
)
LEFT += [("left", n) for n in range(90)] + [("unmatched", 5)] * 70
RIGHT = (
    [("both", 7)] * 30
    + [(None, n) for n in range(8)]
    + [
        ("left", 0),
        ("plain", 1),
        ("stray", 0),
    ]
)
RIGHT += [("right", n) for n in range(120)]


@pytest.mark.parametrize("tile_rows", [25, 100_000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_hot_keys_preserves_join_result(spark, spread_out, how, tile_rows):
    left, right = (
        spark.createDataFrame(rows, "id string, `a.b` int") for rows in (LEFT, RIGHT)
    )
    joined_df = merge(left, right, how=how, tile_rows=tile_rows)

    expected = [
        (key, a, b) for key, a in LEFT for right_key, b in RIGHT if key == right_key
    ]
    if how == "left":
        expected += [(key, a, None) for key, a in LEFT if key not in dict(RIGHT)]
    assert joined_df.columns == ["id", "a.b_x", "a.b_y"]
    assert_same_rows(joined_df, expected)


def test_chained_join_detects_hot_keys_from_source_tables(spark, spread_out):
    a, b, c = (
        spark.createDataFrame(rows, f"id string, {name} int")
        for name, rows in zip("abc", (LEFT, RIGHT, RIGHT[25:45]))
    )
    joined_df = merge(a, b)
    salted_df = merge(joined_df, c, how="left", tile_rows=2000, left_sources=[a, b])
    assert "_left_band" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, merge(joined_df, c, how="left"))


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, spread_out):
    hot_key_df = spark.createDataFrame([("chain",)], "id string")
    duplicates_df = spark.range(0, 64_000, 1, 64).select(
        F.lit("chain").alias("id"), F.lit(0.1).alias("price")
    )
    sizes_df = (
        merge(hot_key_df, duplicates_df, tile_rows=500)
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 64_000
    assert max_partition_rows < total_rows / 3


@pytest.mark.parametrize("max_broadcast_rows", [2, 3])
def test_lookup_returns_same_rows_with_and_without_broadcast(
    spark, spread_out, max_broadcast_rows
):
    mapping = {"both": 1, None: 2, "stray": 3}
    df = spark.createDataFrame(LEFT, "id string, a int")
    lookup_df = spark.createDataFrame(list(mapping.items()), "id string, b int")
    joined_df = look_up(df, lookup_df, "id", max_broadcast_rows)
    assert ("Broadcast" in get_physical_plan(joined_df)) == (max_broadcast_rows == 3)
    assert_same_rows(joined_df, [(key, a, mapping.get(key)) for key, a in LEFT])


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        merge(spark.range(1), spark.range(1), how="full")
