"""Exact top-k inner-product search over buckets of vectors of similar length.

An inner product is |q| |v| cos(q, v). Once a query's k-th best score is known, a bucket whose
longest vector has length L matters only at a cosine of score / (|q| L) or more: the query's local
threshold there (Teflioudi, Gemulla and Mykytiuk, 2015). That threshold picks the way through each
bucket:

* Above 1, the bucket is skipped.
* If it is high, few directions can reach it, and the query's largest coordinates rule out the rest.
* Otherwise vectors are ruled out by length alone.

Whatever remains is verified by its exact product. Vectors are sorted by length into shards, and
queries are dealt into blocks. All blocks search the shard of the longest vectors first; a query
then goes only to the shards that can still beat its k-th score. Nothing is collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ebbwatch.errors import InputError, require_columns
from ebbwatch.llm.blocks import flatten_lists
from ebbwatch.llm.scratch import persist_table
from ebbwatch.operators.ordering import top_n_per_key, with_row_numbers
from ebbwatch.operators.small_tables import broadcast_if_small

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MATCH_DDL = "query_id long, vec_id long, score long"

# A bucket ends where lengths have fallen to this share of its longest, within these sizes.
_LENGTH_RATIO = 0.9
_MIN_BUCKET = 32
_MAX_BUCKET = 1024
_FOCUS_COORDINATES = 8
_QUERY_BATCH_SIZE = 512
_TILE_VALUES = 2**21

# Bounds are loosened by far more than rounding can move them, so a tie is never pruned.
_BOUND_TOLERANCE = 1e-6


def quantise(vector: Column | str, scale: int) -> Column:
    """floor(`scale` * x) of every component; null if any is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Each query's `k` best matches, or all if fewer: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `vector`, an array of integers (see `quantised`). Scores are
    exact, except that they stop at the ends of a long's range, and ties go to the smaller id.
    Rows with a null id, vector or component take no part. An id that repeats counts once, with the
    vector that sorts first. Short vectors are filled up with zeros. Other columns are ignored, and
    an empty table on either side gives no rows.

    A task holds about `tile_rows` queries and as many vectors, or fewer if they are wide. The value
    never changes the result.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    by_length = [F.col("length").desc(), "vec_id"]
    ranked = with_row_numbers(
        _prepare_vectors(vectors, "the vectors"), [], by_length, "position"
    )
    vectors = persist_table(ranked.drop("position_total"), "vectors")
    queries = persist_table(_prepare_vectors(queries, "the queries"), "queries")
    shape = F.count("*").alias("n"), F.max(F.size("vector")).alias("width")
    shapes = [table.agg(*shape).first() for table in (vectors, queries)]
    tile_rows = max(
        min(tile_rows, *(_TILE_VALUES // (s.width or 1) for s in shapes)), 1
    )
    n_shards, n_blocks = (max(-(-s.n // tile_rows), 1) for s in shapes)
    vectors = vectors.withColumn("shard", F.floor((F.col("position") - 1) / tile_rows))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks))

    def search(visits: DataFrame) -> DataFrame:
        tile = ["shard", "block"]
        wanted = vectors.join(visits.select(*tile).distinct(), "shard")
        # New names keep apart two sides that stem from the same tables.
        wanted = wanted.select(*[F.col(name).alias(name) for name in wanted.columns])
        tiles = visits.groupBy(*tile).cogroup(wanted.groupBy(*tile))
        return tiles.applyInArrow(
            lambda q, v: _search_tile(q, v, k, exclude_own_id), _MATCH_DDL
        )

    def best(matches: DataFrame) -> DataFrame:
        ranks = top_n_per_key(
            matches, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank"
        )
        return ranks.select("query_id", "rank", "vec_id", "score")

    unbounded = {"shard": F.lit(0).cast("long"), "floor": F.lit(_LOWEST)}
    first = persist_table(best(search(queries.withColumns(unbounded))), "first-matches")

    floors = first.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    longest = broadcast_if_small(
        vectors.groupBy("shard").agg(F.max("length").alias("longest"))
    )
    visits = (
        queries.join(floors, "vec_id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(_LOWEST)))
        .withColumn(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1)))
        )
        .filter("shard > 0")
        .join(longest, "shard")
        .filter(
            F.col("length") * F.col("longest") * (1 + _BOUND_TOLERANCE)
            >= F.col("floor")
        )
    )
    return best(first.drop("rank").unionByName(search(visits)))


def _prepare_vectors(table: DataFrame, what: str) -> DataFrame:
    require_columns(table.columns, ["vec_id", "vector"], what)
    element = getattr(table.schema["vector"].dataType, "elementType", None)
    if not isinstance(element, IntegralType):
        raise InputError(f"{what} must be arrays of integers")
    rows = table.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    whole = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    distinct = whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return distinct.withColumn("length", F.sqrt(squares))


class _Vectors:
    """Rows of a table as a matrix, with their lengths and directions."""

    def __init__(self, table: pa.Table, width: int):
        values, offsets = flatten_lists(table["vector"].combine_chunks())
        self.exact = np.zeros((len(table), width), np.int64)
        self.exact[np.arange(width) < np.diff(offsets)[:, None]] = values
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.directions = self.exact / np.maximum(self.lengths, 1)[:, None]


class _TopKBuffer:
    """The best k matches so far of each query, best first. Empty seats hold the query's floor."""

    def __init__(self, floors: np.ndarray, k: int):
        self.scores = np.repeat(floors[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, _HIGHEST)
        self.is_empty = np.ones(self.scores.shape, bool)

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, k = np.unique(query), self.scores.shape[1]
        is_empty = np.append(self.is_empty[rows], np.zeros(len(query), bool))
        ids = np.append(self.ids[rows], ids)
        scores = np.append(self.scores[rows], scores)
        query = np.append(np.repeat(rows, k), query)
        order = np.lexsort((is_empty, ids, ~scores, query))
        seats = order[np.searchsorted(query[order], rows)[:, None] + np.arange(k)]
        self.scores[rows], self.ids[rows] = scores[seats], ids[seats]
        self.is_empty[rows] = is_empty[seats]


def _search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    sizes = [
        pc.max(pc.list_value_length(t["vector"])).as_py() or 1
        for t in (queries, vectors)
    ]
    vectors = vectors.sort_by([("length", "descending"), ("vec_id", "ascending")])
    cuts = _bucket_ranges(vectors["length"].to_numpy())
    buckets = [_Vectors(vectors[first:stop], max(sizes)) for first, stop in cuts]

    matches = []
    for at in range(0, len(queries), _QUERY_BATCH_SIZE):
        rows = queries[at : at + _QUERY_BATCH_SIZE]
        block = _Vectors(rows, max(sizes))
        leaders = _TopKBuffer(rows["floor"].to_numpy(), k)
        for bucket in buckets:
            for query, vector, score in _search_bucket(
                block, bucket, leaders.scores[:, -1]
            ):
                ids = bucket.ids[vector]
                enters = (score > leaders.scores[query, -1]) | (
                    ids <= leaders.ids[query, -1]
                )
                if exclude_own_id:
                    enters &= ids != block.ids[query]
                leaders.offer(query[enters], ids[enters], score[enters])
        taken = ~leaders.is_empty
        found = (
            block.ids[np.nonzero(taken)[0]],
            leaders.ids[taken],
            leaders.scores[taken],
        )
        matches.append(pa.table(found, names=["query_id", "vec_id", "score"]))
    return pa.concat_tables(matches)


def _bucket_ranges(falling_lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    rising, first = -falling_lengths, 0
    while first < len(rising):
        similar = (
            np.searchsorted(rising, _LENGTH_RATIO * rising[first], "right") - first
        )
        stop = first + int(np.clip(similar, _MIN_BUCKET, _MAX_BUCKET))
        yield first, stop
        first = stop


def _search_bucket(
    queries: _Vectors, bucket: _Vectors, floors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The query, vector and score of every product that reaches its query's floor."""
    reach = queries.lengths * bucket.lengths[0]
    cosines = floors / np.maximum(reach, 1) - _BOUND_TOLERANCE
    active = np.flatnonzero(cosines <= 1)

    # A vector that is zero on a query's focus has a cosine of at most `remainder`. Coordinates
    # rule out most vectors only if the threshold is higher than that.
    directions = queries.directions[active]
    focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    weights = np.take_along_axis(directions, focus, axis=1)
    remainder = np.sqrt(np.maximum(1 - (weights**2).sum(axis=1), 0))
    narrow = cosines[active] > remainder

    if narrow.any():
        rows = active[narrow]
        bounds = _cosine_upper_bounds(
            focus[narrow], weights[narrow], remainder[narrow], bucket
        )
        possible = bounds >= cosines[rows, None]
        if possible.any():
            in_reach = np.flatnonzero(possible.any(axis=0))
            yield _verify(queries, rows[possible.any(axis=1)], bucket, in_reach, floors)
    if not narrow.all():
        rows = active[~narrow]
        long_enough = bucket.lengths >= cosines[rows].min() * bucket.lengths[0]
        yield _verify(queries, rows, bucket, np.flatnonzero(long_enough), floors)


def _cosine_upper_bounds(
    focus: np.ndarray, weights: np.ndarray, remainder: np.ndarray, bucket: _Vectors
) -> np.ndarray:
    """The most that each cosine can be: its exact part on the focus, and the best of the rest."""
    product = squares = 0
    for coordinates, weight in zip(focus.T, weights.T):
        values = bucket.directions.T[coordinates]
        product = product + weight[:, None] * values
        squares = squares + values**2
    return product + remainder[:, None] * np.sqrt(np.maximum(1 - squares, 0))


def _verify(
    queries: _Vectors,
    rows: np.ndarray,
    bucket: _Vectors,
    columns: np.ndarray,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left = queries.exact[rows]
    right = bucket.exact[columns].T
    # Doubles are fast, and exact while no sum can pass 2 ** 53.
    if queries.lengths[rows].max() * bucket.lengths[0] < 2**52:
        scores = (left.astype(float) @ right.astype(float)).astype(np.int64)
    else:
        scores = (left.astype(object) @ right.astype(object)).clip(_LOWEST, _HIGHEST)
        scores = scores.astype(np.int64)
    row, column = np.nonzero(scores >= floors[rows, None])
    return rows[row], columns[column], scores[row, column]
