"""Joins for raw tables whose join keys may be null, duplicated or heavily skewed."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.names import column
from ebbwatch.operators.small_tables import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    collect_if_small,
)
from ebbwatch.sources.workspace import materialize

# A join key that would produce more rows than this is split across tasks.
TILE_ROWS = 250_000

# Maximum number of hot keys to broadcast. Any other key produces under 1/10,000 of the output.
MAX_HOT_KEYS = 10_000

CLASH_SUFFIXES = ("_x", "_y")


def merge(
    left: DataFrame,
    right: DataFrame,
    key: str = "id",
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    left_sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, salting hot keys to handle skew.

    The join key appears once, and other columns on both sides get the suffixes `_x` and `_y`.
    Each hot key is salted into a grid of tiles, each one task's work of about `tile_rows` output
    rows. This also handles keys that are skewed on both sides.

    If `left` is itself an inner join on the key, pass its inputs as `left_sources`. Hot keys are
    then detected from their counts, which avoids recomputing that join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    overlapping_cols = (set(left.columns) & set(right.columns)) - {key}
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), CLASH_SUFFIXES)
    )
    output_cols = left.columns + [name for name in right.columns if name != key]

    hot_keys = _compute_hot_key_grids(left_sources or [left], right, key, tile_rows)
    grids = broadcast_if_small(hot_keys, MAX_HOT_KEYS)
    if grids.isEmpty():
        joined = join_null_safe(left, right, [key], how)
    else:
        left = _replicate_to_tiles(left, key, grids, own="left", other="right")
        right = _replicate_to_tiles(right, key, grids, own="right", other="left").drop(
            "_is_copy"
        )
        joined = join_null_safe(left, right, [key, "_left_band", "_right_band"], how)
        # Drop unmatched replicas: a replicated left row always has a match, but a bucket may be empty.
        joined = joined.filter(
            F.col("_other__right_band").isNotNull() | ~F.col("_is_copy")
        )
    return joined.select(*map(column, output_cols))


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table with unique keys, by broadcast if small, else by `merge`."""
    collected = collect_if_small(lookup_df, max_broadcast_rows)
    if collected is None:
        return merge(df, materialize(lookup_df), key, "left")
    local_df = lookup_df.sparkSession.createDataFrame(collected, lookup_df.schema)
    return join_null_safe(df, F.broadcast(local_df), [key], "left").drop(
        f"_other_{key}"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, renaming the right side's join keys to `_other_<key>`."""
    right = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    return left.join(
        right, [column(key).eqNullSafe(column(f"_other_{key}")) for key in keys], how
    )


def _compute_hot_key_grids(
    left_sources: Sequence[DataFrame], right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Return the number of salt buckets (bands) on each side of the join for each hot key."""
    key_dfs = [
        table.select(column(key).alias("_hot_key"), F.lit(index).alias("table"))
        for index, table in enumerate([right, *left_sources])
    ]
    count_exprs = [
        F.count_if(F.col("table") == i).alias(f"n{i}") for i in range(len(key_dfs))
    ]
    counts = (
        reduce(DataFrame.unionByName, key_dfs).groupBy("_hot_key").agg(*count_exprs)
    )
    right_count, *left_counts = map(F.col, counts.columns[1:])
    m, n = (
        F.greatest(size, F.lit(1.0))
        for size in (math.prod(left_counts, start=1.0), right_count)
    )
    n_tiles = m * n / tile_rows
    # Keep tiles as square as possible to minimise row replication.
    n_left_buckets = F.ceil(F.least(F.sqrt(n_tiles * m / n), n_tiles))
    return (
        counts.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            n_left_buckets.alias("_left_bands"),
            F.ceil(n_tiles / n_left_buckets).alias("_right_bands"),
        )
    )


def _replicate_to_tiles(
    df: DataFrame, key: str, grids: DataFrame, own: str, other: str
) -> DataFrame:
    """Salt each row into one bucket on its own side and replicate it across the other side's."""
    # Hashing the partition ID also spreads duplicate rows and, unlike rand(), is stable on retry.
    salt = F.xxhash64(F.spark_partition_id(), *map(column, df.columns))
    own_buckets, other_buckets = (
        F.coalesce(f"_{name}_bands", F.lit(1)) for name in (own, other)
    )
    return df.join(grids, column(key).eqNullSafe(F.col("_hot_key")), "left").select(
        *map(column, df.columns),
        F.when(own_buckets > 1, F.pmod(salt, own_buckets))
        .otherwise(0)
        .alias(f"_{own}_band"),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"_{other}_band"),
        (other_buckets > 1).alias("_is_copy"),
    )


def full_outer_join_with_flags(
    left: DataFrame, right: DataFrame, flag_cols: tuple[str, str], key: str = "id"
) -> DataFrame:
    """Full-outer-join two tables with unique keys; `flag_cols` mark presence on each side."""
    in_left, in_right = flag_cols
    left = left.withColumn(in_left, F.lit(True))
    right = right.withColumn(in_right, F.lit(True))
    return left.join(right, key, "full").fillna(False, subset=list(flag_cols))
