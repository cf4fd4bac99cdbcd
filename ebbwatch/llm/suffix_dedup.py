"""Exact substring deduplication by suffix sorting with prefix doubling (Manber and Myers, 1993).

Each suffix is a row holding its position and the rank of its first h bytes. Spark pairs that rank
with the one h bytes ahead, then sorts and re-ranks the pairs to rank the first 2h bytes. Suffixes
are dropped once they become unique. The offset doubles until the ranks cover the minimum match
length, at which point suffixes that share a rank are occurrences of the same repeated substring.

Documents are first split into segments (`pieces`) and sharded so that equal substrings are
co-located (see `passages`). All sorts then run in parallel on that partitioning, so no doubling
step needs a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm import passages
from ebbwatch.llm.blocks import (
    BLOCK_BYTES,
    Texts,
    uint64_windows,
    list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    mix64,
    slice_bytes,
    split_by_weight,
    factorize_windows,
    window_starts,
)
from ebbwatch.llm.documents import DOC_KEY, Arrays, require_document_columns
from ebbwatch.llm.hot_keys import shuffle_partitions
from ebbwatch.llm.passages import LOCATION_COLUMNS, SHARD_BYTES, SPANS_DDL, AnchorRuns

# Texts are hashed in tiles, so a very long text needs no more memory than many short ones.
_TILE_BYTES = 2**16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    seed_bytes: int = 25,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes of UTF-8 text that also starts earlier.

    "Earlier" means in a document with a smaller id or at a smaller offset in the same document,
    including overlapping matches, and is evaluated on the input. Matches never cross document
    boundaries. Texts shorter than `min_bytes` are unchanged, and null texts are treated as empty.

    Adds `kept` (the remaining bytes, as binary because removal can split a character), `n_bytes`,
    `n_removed` and `removed_spans` (the maximal removed byte ranges). Prefix doubling starts from
    prefixes of `seed_bytes` bytes. Neither `seed_bytes` nor `shard_bytes` affects the result.

    Texts are never truncated. Null ids sort last, and ties on id are broken by text hash. Rows with
    the same id and hash are treated as one document and get the same result. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    require_document_columns(docs)
    if min_bytes < 8 or seed_bytes < 1:
        raise InputError("min_bytes must be at least 8 and seed_bytes at least 1")
    search_shards = partial(
        _find_duplicate_spans, width=min_bytes, seed=min(seed_bytes, min_bytes - 1)
    )
    spans = passages.find_spans(
        docs, _ByteWindows(min_bytes), search_shards, shard_bytes
    )
    result_ddl = f"kept binary, n_bytes long, n_removed long, {SPANS_DDL}"
    return passages.apply_span_removal(docs, spans, _remove_byte_spans, result_ddl)


@dataclass(frozen=True)
class _ByteWindows:
    width: int

    def runs(self, texts: Texts) -> Iterator[AnchorRuns]:
        for first, stop in split_by_weight(np.diff(texts.offsets), _TILE_BYTES):
            # Only the last text in this group can be longer than a tile.
            offsets = texts.offsets[first : stop + 1]
            split_points = range(offsets[-2] + _TILE_BYTES, offsets[-1], _TILE_BYTES)
            for start, end in zip(
                [offsets[0], *split_points], [*split_points, offsets[-1]]
            ):
                end = min(end + self.width - 1, offsets[-1])
                if end - start >= self.width:
                    runs = self._runs(
                        texts.data[start:end], offsets.clip(start, end) - start
                    )
                    yield runs._replace(start=runs.start + start, end=runs.end + start)

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        ngram_width = 8 * max(self.width // 20, 1)
        chunk_hashes = mix64(uint64_windows(data).copy())
        ngram_hashes = chunk_hashes
        for shift in range(8, ngram_width, 8):
            ngram_hashes = (
                ngram_hashes[:-8] * np.uint64(0x9E3779B97F4A7C15) + chunk_hashes[shift:]
            )
        return passages.find_anchor_runs(ngram_hashes, offsets, ngram_width, self.width)

    def windows(self, texts: Texts) -> tuple[np.ndarray, pa.Array]:
        starts = window_starts(texts.offsets, self.width)
        return starts, slice_bytes(texts.data, starts, starts + self.width)


def _doubling_offsets(prefix_bytes: int, width: int) -> list[int]:
    """Return the offset of each doubling step from `prefix_bytes` to `width` bytes.

    The two halves may overlap in the last step.
    """
    offsets = []
    while prefix_bytes < width:
        offsets.append(min(prefix_bytes, width - prefix_bytes))
        prefix_bytes += offsets[-1]
    return offsets


def _find_duplicate_spans(pieces: DataFrame, width: int, seed: int) -> DataFrame:
    # Identical segments have identical suffixes, so sort only the first. The rest are duplicates.
    copy_number = F.row_number().over(
        Window.partitionBy("shard", "content").orderBy(*LOCATION_COLUMNS)
    )
    numbered = pieces.repartition("shard").withColumn("copy", copy_number)
    segment_end = (F.col("start") + F.length("content")).alias("end")
    duplicate_segments = numbered.filter("copy > 1").select(
        *LOCATION_COLUMNS, segment_end
    )

    offsets = _doubling_offsets(seed, width)
    pairs = _initial_rank_pairs(numbered.filter("copy = 1"), seed, offsets)
    for offset in offsets[1:]:
        pairs = _pair_ranks(_rerank_pairs(pairs), offset)

    pair_window = Window.partitionBy("shard").orderBy("pair", "position")
    duplicates = pairs.withColumn("before", F.lag("pair").over(pair_window)).filter(
        "pair = before"
    )
    # Substrings that start less than `width` apart overlap, so merge them into one span.
    spans = duplicates.groupBy("shard", *DOC_KEY, F.floor(F.col("start") / width)).agg(
        F.min("start").alias("start"), (F.max("start") + width).alias("end")
    )
    return spans.select(*LOCATION_COLUMNS, "end").unionByName(duplicate_segments)


def _initial_rank_pairs(pieces: DataFrame, seed: int, offsets: list[int]) -> DataFrame:
    """Return one row per suffix with its shard, location, `position` and initial rank `pair`.

    `position` follows location order. `pair` packs two ranks into one long for cheap comparisons.
    """

    @F.arrow_udf("array<struct<origin: int, offsets: array<int>, pairs: array<long>>>")
    def rank_seeds(contents: pa.Array) -> pa.Array:
        return _seed_shard_suffixes(contents, seed, offsets)

    sorted_segments = F.sort_array(
        F.collect_list(F.struct(*LOCATION_COLUMNS, "content"))
    ).alias("pieces")
    shards = pieces.groupBy("shard").agg(sorted_segments)
    ranked = shards.withColumn(
        "seeds", rank_seeds.asNondeterministic()("pieces.content")
    )
    packed = (
        ranked.select("shard", F.inline(F.arrays_zip("pieces", "seeds")))
        .select("shard", *[f"pieces.{name}" for name in LOCATION_COLUMNS], "seeds.*")
        .filter(F.size("pairs") > 0)
        # Spark loses partitioning information across a Python UDF. Repartition before exploding,
        # with an explicit count so that Spark does not coalesce partitions that only look small.
        .repartition(shuffle_partitions(pieces), "shard")
    )
    suffixes = packed.select(
        "shard", *LOCATION_COLUMNS, "origin", F.inline(F.arrays_zip("offsets", "pairs"))
    )
    return suffixes.select(
        "shard",
        *DOC_KEY,
        (F.col("start") + F.col("offsets")).alias("start"),
        (F.col("origin") + F.col("offsets")).alias("position"),
        F.col("pairs").alias("pair"),
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Assign a dense `rank` to the pairs in each shard and drop those that occur only once."""
    pair_window = Window.partitionBy("shard").orderBy("pair")
    neighbours = F.lag("pair").over(pair_window), F.lead("pair").over(pair_window)
    ranked = pairs.withColumns(
        {
            "rank": F.dense_rank().over(pair_window),
            "is_shared": F.col("pair").isin(*neighbours),
        }
    )
    return ranked.filter("is_shared").drop("is_shared", "pair")


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the rank `offset` bytes ahead.

    If the suffix at that offset was already dropped, this suffix is unique and is dropped too.
    """
    stride_window = Window.partitionBy("shard").orderBy(
        F.col("position") % offset, "position"
    )
    has_successor = F.lead("position").over(stride_window) == F.col("position") + offset
    pair = F.shiftleft(F.col("rank").cast("long"), 32) + F.lead("rank").over(
        stride_window
    )
    paired = ranks.withColumn("pair", F.when(has_successor, pair))
    return paired.filter(F.col("pair").isNotNull()).drop("rank")


def _seed_shard_suffixes(shards: pa.Array, seed: int, offsets: list[int]) -> pa.Array:
    """Return the candidate suffixes for the first sort, grouped by shard and segment."""
    segment_offsets = lengths_to_offsets(shards.value_lengths().to_numpy())
    contents = shards.flatten()
    shard_sizes = np.diff(Texts(contents).offsets[segment_offsets])
    seed_arrays = [
        _seed_pairs(
            Texts(contents[segment_offsets[first] : segment_offsets[stop]]),
            seed,
            offsets,
        )
        for first, stop in split_by_weight(shard_sizes, BLOCK_BYTES // 8)
    ]
    return list_array(pa.concat_arrays(seed_arrays), segment_offsets)


def _seed_pairs(pieces: Texts, seed: int, offsets: list[int]) -> pa.Array:
    seed_starts = window_starts(pieces.offsets, seed)
    ranks = np.zeros(len(pieces.data), np.int64)
    is_candidate = np.zeros(len(pieces.data), bool)
    ranks[seed_starts] = codes = factorize_windows(pieces.data, seed_starts, seed)
    is_candidate[seed_starts] = np.bincount(codes)[codes] > 1

    # A substring containing a unique seed is unique. Keep only the suffixes needed to rank the rest.
    for offset in offsets:
        is_candidate[:-offset] &= is_candidate[offset:]
    substring_starts = window_starts(pieces.offsets, seed + sum(offsets))
    is_needed = np.zeros_like(is_candidate)
    is_needed[substring_starts] = is_candidate[substring_starts]
    for offset in offsets[1:]:
        is_needed[offset:] |= is_needed[:-offset]

    positions = np.flatnonzero(is_needed)
    bounds = np.searchsorted(positions, pieces.offsets)
    relative_positions = positions - pieces.offsets[parent_indices(bounds)]
    fields = {
        # Leave a one-position gap between segments, so suffixes are never paired across segments.
        "origin": pa.array(pieces.offsets[:-1] + np.arange(len(pieces)), pa.int32()),
        "offsets": list_array(relative_positions.astype(np.int32), bounds),
        "pairs": list_array(
            (ranks[positions] << 32) + ranks[positions + offsets[0]], bounds
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _remove_byte_spans(array: pa.Array, spans: pa.Array) -> Arrays:
    texts = Texts(array)
    row_idx, start, end = merge_spans(*passages.flatten_spans(texts, spans))
    cleaned, removed_spans = passages.remove_spans(texts, row_idx, start, end)
    n_removed = np.bincount(row_idx, end - start, len(texts)).astype(np.int64)
    return cleaned, np.diff(texts.offsets), n_removed, removed_spans
