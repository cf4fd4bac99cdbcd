"""Salted joins for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS_PER_SALT = 1000


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], salt: Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a persisted lookup table with one row per key and that key's row `count`.

    Hot keys (more than half a partition's worth of rows) are split into buckets by hashing `salt`,
    and their lookup rows are replicated to each bucket. At most two keys per shuffle partition can
    be hot, and only that list is broadcast.
    """
    total_rows = lookup.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(total_rows / (2 * shuffle_partitions(df)), MIN_ROWS_PER_SALT)
    entries = lookup.withColumn("_n_parts", F.ceil(F.col("count") / bucket_size)).drop(
        "count"
    )
    hot_keys = F.broadcast(entries.filter("_n_parts > 1").select(*keys, "_n_parts"))

    # The partition id also spreads rows with equal salts and, unlike rand(), is stable on retry.
    bucket = F.coalesce(
        F.pmod(F.xxhash64(salt, F.spark_partition_id()), "_n_parts"), F.lit(0)
    )
    salted = df.join(hot_keys, keys, "left").withColumn("_part", bucket)
    replicated = entries.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1))
    )
    return salted.join(replicated, [*keys, "_part"], how).drop("_part", "_n_parts")
