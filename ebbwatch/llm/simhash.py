"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, with one hash table per segment. Two fingerprints within a
small Hamming distance are even closer in at least one segment, so probing a small Hamming ball
around every segment finds all such pairs (Norouzi, Punjani and Fleet, 2012). Candidates are
verified on all 64 bits.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Skewed buckets are
split into tiles, and each task emits a spanning forest of its edges instead of all matching pairs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm.blocks import (
    Texts,
    Words,
    group_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_key,
)
from ebbwatch.llm.components import MAX_EDGES_PER_TASK, UnionFind, connected_components
from ebbwatch.llm.documents import (
    DOC_KEY,
    Arrays,
    key_columns,
    to_keyed_rows,
    compute_text_metrics,
    require_document_columns,
    text_bytes,
)
from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.scratch import persist_table, temporary
from ebbwatch.operators.ordering import first_n_per_key
from ebbwatch.operators.small_tables import broadcast_if_small

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate criteria and search tuning parameters.

    The last three settings do not affect the result. Buckets stay small as long as the number of
    distinct texts is not far above 2 ** (64 / `segments`). With tens of billions of texts, using 2
    segments is faster.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3
    tile_rows: int = 4096
    task_links: int = MAX_EDGES_PER_TASK

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= _BITS
        ):
            raise InputError(
                f"{self} needs a word per shingle, a distance and 2 to 64 segments"
            )

    def balls(self) -> list[tuple[int, int, list[int]]]:
        """Return (lowest bit, width, Hamming ball XOR masks) for each segment to search.

        The sum of (radius + 1) over these segments is `max_distance` + 1, so a pair outside every
        ball must exceed `max_distance`.
        """
        radius, remainder = divmod(self.max_distance, self.segments)
        boundaries = [-(-_BITS * i // self.segments) for i in range(self.segments + 1)]
        balls = []
        for i, (low, high) in enumerate(pairwise(boundaries)):
            bits = [1 << bit for bit in range(high - low)]
            distances = range(radius + (i <= remainder))
            if distances:
                masks = [
                    sum(flipped) for n in distances for flipped in combinations(bits, n)
                ]
                balls.append((low, high - low, masks))
        return balls


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a 64-bit long) and `component_id` for each input row.

    The fingerprint is the bitwise majority of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. Tied bits are 0. A text shorter than a shingle counts as one shingle. Null
    texts and texts without words have fingerprint 0, so they form one group.

    `component_id` is the smallest id in the connected component of near-duplicate fingerprints. It
    is null only if every id in the group is null. Texts are never truncated, duplicate rows are
    preserved, and other columns are ignored. Empty input produces empty output.
    """
    fingerprints = persist_table(_fingerprint_documents(docs, settings), "fingerprints")
    with _group_fingerprints(fingerprints, settings) as (members, representatives):
        joined = salted_join(
            members.drop("first"), representatives, ["root"], F.xxhash64("fingerprint")
        )
        component_id = F.col("first.doc_id").alias("component_id")
        groups = persist_table(
            joined.select("fingerprint", "count", component_id), "groups"
        )
    grouped = salted_join(fingerprints, groups, ["fingerprint"], F.xxhash64(*DOC_KEY))
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the first document in each near-duplicate group, with all its columns.

    Groups are defined as in `near_duplicate_groups`. Null ids sort last, and ties on id are broken
    by text hash. Rows with the same id and hash are deduplicated.
    """
    with (
        temporary(
            _fingerprint_documents(docs, settings), "fingerprints"
        ) as fingerprints,
        _group_fingerprints(fingerprints, settings) as (_, representatives),
    ):
        representative_keys = persist_table(
            representatives.select("first.*").select(*DOC_KEY), "firsts"
        )
    # Duplicate rows are dropped before the shuffle, which the join then reuses.
    distinct = first_n_per_key(
        to_keyed_rows(docs), DOC_KEY, [F.xxhash64(F.col("row").cast("string"))]
    )
    return distinct.join(representative_keys, list(DOC_KEY)).select("row.*")


def _fingerprint_documents(docs: DataFrame, settings: SimHashConfig) -> DataFrame:
    require_document_columns(docs)
    compute_simhash = partial(
        _compute_fingerprints, shingle_words=settings.shingle_words
    )
    fingerprint = compute_text_metrics(compute_simhash, "bits long", text_bytes())[
        "bits"
    ].alias("fingerprint")
    return docs.select(F.col("doc_id").cast("long"), *key_columns(), fingerprint)


@contextmanager
def _group_fingerprints(
    prints: DataFrame, settings: SimHashConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield temporary tables with one row per distinct fingerprint and per near-duplicate group.

    Both contain the group's `root`, the `first` document and a `count` (documents per fingerprint
    and fingerprints per group, respectively).
    """
    doc_struct = F.struct(*DOC_KEY, "doc_id")
    row_count = F.count("*").alias("count")
    fingerprint_counts = prints.groupBy("fingerprint").agg(
        F.min(doc_struct).alias("first"), row_count
    )
    with temporary(fingerprint_counts, "distinct") as distinct:
        edges = find_near_duplicate_edges(distinct.select("fingerprint"), settings)
        roots = connected_components(edges, settings.task_links)
        joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
        with_roots = joined.select(
            *distinct.columns, F.coalesce("root", "fingerprint").alias("root")
        )
        first_doc = F.min("first").alias("first")
        with (
            temporary(with_roots, "members") as members,
            temporary(
                members.groupBy("root").agg(first_doc, row_count), "leaders"
            ) as representatives,
        ):
            yield members, representatives


def _compute_fingerprints(array: pa.Array, shingle_words: int) -> Arrays:
    words = Words(Texts(array).lower_ascii())
    normalized, positions = words.spaced()
    text = normalized.tobytes()
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = parent_indices(lengths_to_offsets(n_shingles))
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    stop_word = np.minimum(first_word + shingle_words, words.offsets[1:][text_idx])

    bit_counts = np.zeros((len(array), _BITS), np.int64)
    for batch_start in range(0, len(first_word), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        spans = map(
            slice,
            positions[first_word[batch]].tolist(),
            (positions[stop_word[batch]] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(text.__getitem__, spans), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(
            -1, _BITS
        )
        text_starts = np.flatnonzero(group_start_mask(text_idx[batch]))
        bit_counts[text_idx[batch][text_starts]] += np.add.reduceat(
            bits, text_starts, dtype=np.uint16
        )
    return [np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")]


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    balls = settings.balls()
    # A bucket key is a long with the segment index in the upper half and its bits in the lower half.
    buckets = [
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(2**width - 1)
        + (segment_idx << 32)
        for segment_idx, (low, width, _) in enumerate(balls)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )

    def generate_probes(df: DataFrame) -> DataFrame:
        masks_by_segment = F.array(
            *[F.lit(np.array(masks, np.int64)) for *_, masks in balls]
        )
        ball = F.get(masks_by_segment, F.shiftright("bucket", 32).cast("int"))
        target_bucket = F.col("bucket").bitwiseXOR(F.col("flip"))
        # Hamming distance is symmetric, so only the higher of two buckets needs to probe the other.
        probes = df.withColumn("flip", F.explode(ball)).filter(
            target_bucket <= F.col("bucket")
        )
        return probes.withColumn("bucket", target_bucket)

    bucket_size = F.col("count")
    tile_rows = settings.tile_rows
    skewed_probes = generate_probes(
        entries.groupBy("bucket").count().filter(bucket_size > tile_rows)
    )
    tile_counts = broadcast_if_small(
        skewed_probes.groupBy("bucket").agg(
            F.ceil(F.max(F.when(F.col("flip") == 0, bucket_size)) / tile_rows).alias(
                "entry_parts"
            ),
            F.ceil(F.sum(bucket_size) / tile_rows).alias("probe_parts"),
        )
    )

    def assign_tiles(df: DataFrame, is_probe: bool) -> DataFrame:
        side, other_side = ("probe", "entry") if is_probe else ("entry", "probe")
        with_counts = df.join(tile_counts, "bucket", "left").fillna(
            1, ["entry_parts", "probe_parts"]
        )
        salted = with_counts.select(
            "bucket",
            "fingerprint",
            F.pmod(F.xxhash64("fingerprint"), f"{side}_parts").alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                other_side
            ),
        )
        cell = F.xxhash64("bucket", "entry", "probe").alias("cell")
        return salted.select(cell, F.lit(is_probe).alias("is_probe"), "fingerprint")

    return (
        assign_tiles(entries, is_probe=False)
        .unionByName(assign_tiles(generate_probes(entries), is_probe=True))
        .repartition("cell")
        .sortWithinPartitions("cell", "is_probe")
        .mapInArrow(
            partial(_verify, max_distance=settings.max_distance), "a long, b long"
        )
    )


def _verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the entries in its cell and yield a spanning forest of the matches.

    Rows must be sorted by cell, with entries before probes.
    """
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        nodes, node_idx = np.unique(fingerprints, return_inverse=True)
        forest = UnionFind(len(nodes))

        cell_starts = np.flatnonzero(group_start_mask(batch["cell"].to_numpy()))
        n_probes = np.add.reduceat(
            batch["is_probe"].cast(pa.int64()).to_numpy(), cell_starts
        )
        n_entries = np.diff(cell_starts, append=len(batch)) - n_probes
        # Sort by descending entry count, so cells with entries left to compare form a prefix.
        order = np.argsort(-n_entries)
        cell_starts = cell_starts[order]
        n_probes = n_probes[order]
        n_entries = n_entries[order]
        probe_idx = concat_ranges(cell_starts + n_entries, n_probes)
        first_entry = np.repeat(cell_starts, n_probes)
        probes = fingerprints[probe_idx]
        for offset, n_cells in enumerate(
            np.searchsorted(-n_entries, -np.arange(n_entries[0]))
        ):
            entries = np.repeat(
                fingerprints[cell_starts[:n_cells] + offset], n_probes[:n_cells]
            )
            distances = np.bitwise_count(
                (entries ^ probes[: len(entries)]).view(np.uint64)
            )
            matches = np.flatnonzero(distances <= max_distance)
            forest.link(
                node_idx[probe_idx[matches]], node_idx[first_entry[matches] + offset]
            )

        is_non_root = forest.root != np.arange(len(nodes))
        yield pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[forest.root[is_non_root]]}
        )
