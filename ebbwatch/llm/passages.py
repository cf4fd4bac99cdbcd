"""Utilities for co-locating duplicate passages and removing them from documents.

Shuffling every window would move many times the size of the corpus. Instead, each window gets an
anchor: the minimum hash of the shorter n-grams inside it (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Adjacent windows usually share an anchor and are shuffled as one text segment.
Identical windows always have the same anchor, which gives two guarantees:

* A segment whose anchor occurs only once has no duplicate windows and need not be shuffled.
* Once segments are sharded by anchor, each shard can be searched independently.

Hashes are only used for routing. A collision causes extra shuffling but never a false match.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.blocks import (
    BLOCK_BYTES,
    Texts,
    binary_array,
    group_start_mask,
    list_array,
    lengths_to_offsets,
    parent_indices,
    slice_bytes,
    rebatch_by_text_bytes,
    split_by_weight,
    rebatch_by_key,
    window_starts,
)
from ebbwatch.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    Arrays,
    arrow_schema,
    key_columns,
    to_keyed_rows,
    compute_text_metrics,
    temp_column_name,
    text_bytes,
    to_batch,
    with_struct_fields,
)
from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.scratch import persist_table, temporary
from ebbwatch.operators.ordering import first_n_per_key

SHARD_BYTES = 2**19

# A location is a document key plus a byte offset. Sorting by location gives corpus order.
LOCATION_COLUMNS = (*DOC_KEY, "start")
SPANS_DDL = "removed_spans array<struct<start: long, end: long>>"

_RUN_DDL = f"{DOC_KEY_DDL}, start int, length int, anchor long, weight int"
_SEGMENT_DDL = f"{DOC_KEY_DDL}, start int, shard long, is_split boolean, content binary"


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    # Whether the anchor recurs within the run. Always true if two of its windows are identical.
    recurs: np.ndarray


class Windowing(Protocol):
    """Strategy for splitting texts into windows. Positions are byte offsets into `texts.data`."""

    def runs(self, texts: Texts) -> Iterator[AnchorRuns]:
        """Yield runs that cover each window exactly once and depend only on their own text."""

    def windows(self, texts: Texts) -> tuple[np.ndarray, pa.Array]:
        """Return each window's start offset and a byte key, equal iff the windows are equal."""


def find_anchor_runs(
    gram_hashes: np.ndarray, offsets: np.ndarray, gram_width: int, width: int
) -> AnchorRuns:
    """Find the anchor runs in a batch of texts.

    `gram_hashes[i]` is the hash of the `gram_width` units (e.g. bytes or words) starting at unit i.
    The returned positions use the same units.
    """
    starts = window_starts(offsets, width)
    grams_per_window = width - gram_width + 1
    min_hashes, covered = gram_hashes, 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchors = min_hashes[starts]
    indices = np.arange(len(starts))

    is_run_start = group_start_mask(anchors, starts - indices)
    recurrences = np.flatnonzero(
        ~is_run_start & (gram_hashes[grams_per_window - 1 :][starts] == anchors)
    )
    if len(recurrences):
        # Periodic text keeps the same anchor indefinitely, so cap runs at the usual maximum length.
        is_run_start = (
            indices - np.maximum.accumulate(indices * is_run_start)
        ) % grams_per_window == 0
    run_starts = np.flatnonzero(is_run_start)
    recurs = np.zeros(len(run_starts), bool)
    recurs[np.searchsorted(run_starts, recurrences, "right") - 1] = True
    end = starts[run_starts] + np.diff(run_starts, append=len(starts)) + width - 1
    return AnchorRuns(
        starts[run_starts], end, anchors[run_starts].view(np.int64), recurs
    )


def find_spans(
    docs: DataFrame,
    windowing: Windowing,
    search: Callable[[DataFrame], DataFrame],
    shard_bytes: int,
) -> DataFrame:
    """Return a persisted table of document keys and the `spans` that `search` finds in each.

    `search` takes segments (location, `shard`, `content`) and returns spans (location, `end`). Each
    candidate duplicate window is in one segment, whose shard also contains the window's first
    occurrence in the corpus. Anchors with over `shard_bytes` of segments are split across shards.
    """
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    extract_runs = partial(
        _extract_runs, windowing=windowing, schema=arrow_schema(_RUN_DDL)
    )
    extract_segments = partial(_extract_segments, schema=arrow_schema(_SEGMENT_DDL))

    with ExitStack() as temp_tables:
        with (
            temporary(texts.mapInArrow(extract_runs, _RUN_DDL), "runs") as runs,
            temporary(_find_shared_anchors(runs, shard_bytes), "anchors") as anchors,
        ):
            routes = temp_tables.enter_context(
                temporary(_route_runs_to_shards(runs, anchors), "routes")
            )
        routed_texts = first_n_per_key(texts, DOC_KEY, DOC_KEY).join(
            routes, list(DOC_KEY)
        )
        segments = routed_texts.mapInArrow(extract_segments, _SEGMENT_DDL)
        segments = temp_tables.enter_context(temporary(segments, "pieces"))

        first_occurrences = _find_cross_shard_first_occurrences(
            segments.where("is_split"), windowing
        )
        spans = search(segments.drop("is_split").unionByName(first_occurrences))
        bounds = [F.col(name).cast("long") for name in ("start", "end")]
        sorted_spans = F.sort_array(F.collect_list(F.struct(*bounds))).alias("spans")
        return persist_table(spans.groupBy(*DOC_KEY).agg(sorted_spans), "spans")


def _extract_runs(
    batches: Iterator[pa.RecordBatch], windowing: Windowing, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_bytes(map(_deduplicate_batch, batches)):
        texts = Texts(block["text"])
        for start, end, anchor, recurs in windowing.runs(texts):
            row = np.searchsorted(texts.offsets, start, "right") - 1
            keys = [block[name].take(row) for name in DOC_KEY]
            run = start - texts.offsets[row], end - start, anchor, 1 + recurs
            yield to_batch([*keys, *run], schema)


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by document key, since runs from every copy of a document go to the same task."""
    is_duplicate = batch.select(DOC_KEY).to_pandas().duplicated().to_numpy()
    return batch.filter(~is_duplicate) if is_duplicate.any() else batch


def _find_shared_anchors(runs: DataFrame, shard_bytes: int) -> DataFrame:
    n_shards = F.ceil(F.sum("length") / shard_bytes).alias("n_shards")
    anchor_counts = runs.groupBy("anchor").agg(F.sum("weight").alias("count"), n_shards)
    return anchor_counts.where(F.col("count") > 1)


def _route_runs_to_shards(runs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Assign a shard to each run that may contain a duplicate, and group the routes by document."""
    shard = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*LOCATION_COLUMNS), "n_shards")
    ).alias("shard")
    route = F.struct(
        "start", "length", shard, (F.col("n_shards") > 1).alias("is_split")
    )
    candidate_runs = salted_join(
        runs, anchors, ["anchor"], F.xxhash64(*LOCATION_COLUMNS)
    )
    routed = candidate_runs.select(*DOC_KEY, route.alias("route")).repartition(*DOC_KEY)
    return routed.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("route")).alias("routes")
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_text_bytes(batches):
        texts, row = (
            Texts(block["text"]),
            block["routes"].value_parent_indices().to_numpy(),
        )
        routes = block["routes"].flatten()
        for first, stop in split_by_weight(
            routes.field("length").to_numpy(), 8 * BLOCK_BYTES
        ):
            start, length, shard, is_split = routes[first:stop].flatten()
            byte_offsets = texts.offsets[row[first:stop]] + start.to_numpy()
            keys = [block[name].take(row[first:stop]) for name in DOC_KEY]
            content = slice_bytes(
                texts.data, byte_offsets, byte_offsets + length.to_numpy()
            )
            yield to_batch([*keys, start, shard, is_split, content], schema)


def _find_cross_shard_first_occurrences(
    segments: DataFrame, windowing: Windowing
) -> DataFrame:
    """For split anchors, copy each window's first occurrence to the other shards containing it."""
    ddl = f"{DOC_KEY_DDL}, start int, shard long, content binary"
    deduplicate_windows = partial(
        _distinct_windows, windowing=windowing, schema=arrow_schema(ddl)
    )
    shards = segments.repartition("shard").sortWithinPartitions(
        "shard", *LOCATION_COLUMNS
    )

    # Each shard emits a window only once, no matter how many copies it contains.
    by_location = Window.partitionBy("content").orderBy(*LOCATION_COLUMNS)
    ranked = shards.mapInArrow(deduplicate_windows, ddl).select(
        "shard",
        "content",
        F.first(F.struct(*LOCATION_COLUMNS)).over(by_location).alias("first"),
        F.row_number().over(by_location).alias("number"),
    )
    return ranked.where("number > 1").select("first.*", "shard", "content")


def _distinct_windows(
    batches: Iterator[pa.RecordBatch], windowing: Windowing, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def find_first_indices(values: pa.Array) -> np.ndarray:
        return np.unique(values.dictionary_encode().indices, return_index=True)[1]

    for batch in rebatch_by_key(batches, "shard"):
        shard_starts = np.flatnonzero(group_start_mask(batch["shard"].to_numpy()))
        for first, stop in pairwise([*shard_starts, len(batch)]):
            segments = batch.take(
                first + find_first_indices(batch["content"][first:stop])
            )
            texts = Texts(segments["content"])
            starts, contents = windowing.windows(texts)
            unique_indices = find_first_indices(contents)
            row = np.searchsorted(texts.offsets, starts[unique_indices], "right") - 1
            start = (
                segments["start"].to_numpy()[row]
                + starts[unique_indices]
                - texts.offsets[row]
            )
            *keys, shard = (segments[name].take(row) for name in (*DOC_KEY, "shard"))
            yield to_batch([*keys, start, shard, contents.take(unique_indices)], schema)


def flatten_spans(
    texts: Texts, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text span lists into row indices and start and end offsets into `texts.data`."""
    row = parent_indices(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    start, end = (
        texts.offsets[row] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return row, start, end


def remove_spans(
    texts: Texts, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove sorted, disjoint spans and return each text's remaining bytes and removed spans."""
    edges = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    cleaned = binary_array(
        texts.data[keep_mask], texts.offsets - lengths_to_offsets(end - start)[offsets]
    )
    bounds = [pa.array(bound - texts.offsets[row]) for bound in (start, end)]
    return cleaned, list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
    )


def apply_span_removal(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, pa.Array], Arrays],
    ddl: str,
) -> DataFrame:
    """Add the columns `remove_fn` computes from each text and its spans (null if it has none)."""
    spans_col = temp_column_name()
    joined = to_keyed_rows(docs).join(spans, list(DOC_KEY), "left")
    rows = joined.select("row.*", F.col("spans").alias(spans_col))
    texts = F.col("text").cast("string").cast("binary")
    return with_struct_fields(
        rows, compute_text_metrics(remove_fn, ddl, texts, F.col(spans_col))
    ).drop(spans_col)
