"""Phrase-level deduplication with sharded Aho-Corasick automata.

The number of repeated phrases grows with the corpus, so a single automaton cannot hold them all,
and scanning the whole corpus with each of many automata would be quadratic. Instead, documents are
split into segments, and each segment is scanned only by the automaton that can match it (see
`passages`). Each shard

1. verifies which of its phrases repeat, using exact word comparison,
2. compiles those into an automaton with one symbol per word, and
3. scans its segments with the automaton to find every occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm import passages
from ebbwatch.llm.blocks import (
    Texts,
    Words,
    group_start_mask,
    merge_spans,
    parent_indices,
    mix64,
    slice_bytes,
    split_by_weight,
    rebatch_by_key,
    factorize_windows,
    window_starts,
)
from ebbwatch.llm.documents import (
    DOC_KEY,
    DOC_KEY_DDL,
    Arrays,
    arrow_schema,
    require_document_columns,
    to_batch,
)
from ebbwatch.llm.passages import LOCATION_COLUMNS, SHARD_BYTES, SPANS_DDL, AnchorRuns

# Small shards share an automaton up to this many bytes of text. Larger automata are slower per
# word, because a node's children are searched linearly.
_AUTOMATON_BYTES = 2**15

# Words are encoded as code points from this value up, avoiding the surrogate range. A space
# terminates each segment.
_BASE_CODE_POINT = 0x10000


def remove_repeated_phrases(
    docs: DataFrame, window_words: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from `text` every window of `window_words` consecutive words that also starts earlier.

    "Earlier" means in a document with a smaller id or at a smaller offset in the same document. It
    is evaluated on the input, so the first occurrence of each phrase is kept. Words are compared
    exactly, ignoring the whitespace between them. Words are removed with their trailing whitespace,
    and all other text is preserved byte for byte. Texts shorter than a window are unchanged, and
    null texts stay null.

    Adds `n_words` (before removal), `n_removed` and `removed_spans` (byte ranges in the input
    text). `shard_bytes` limits the amount of text per automaton and does not affect the result.

    Texts are never truncated. Null ids sort last, and ties on id are broken by text hash. Rows with
    the same id and hash are treated as one document and get the same result. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    require_document_columns(docs)
    if window_words < 2:
        raise InputError("a window needs at least two words")
    span_ddl = f"{DOC_KEY_DDL}, start long, end long"
    find_duplicates = partial(
        _find_duplicate_spans, width=window_words, schema=arrow_schema(span_ddl)
    )

    def search_shards(segments: DataFrame) -> DataFrame:
        shards = segments.repartition("shard").sortWithinPartitions(
            "shard", *LOCATION_COLUMNS
        )
        return shards.mapInArrow(find_duplicates, span_ddl)

    spans = passages.find_spans(
        docs, _WordWindows(window_words), search_shards, shard_bytes
    )
    result_ddl = f"text binary, n_words long, n_removed long, {SPANS_DDL}"
    cleaned = passages.apply_span_removal(docs, spans, _remove_word_spans, result_ddl)
    return cleaned.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _WordWindows:
    width: int

    def runs(self, texts: Texts) -> Iterator[AnchorRuns]:
        words = Words(texts)
        ngram_width = max(2 * self.width // 5, 1)
        if len(words) >= self.width:
            ngram_hashes = word_hashes = words.hashes()
            for shift in range(1, ngram_width):
                ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[shift:]
            runs = passages.find_anchor_runs(
                ngram_hashes, words.offsets, ngram_width, self.width
            )
            yield runs._replace(
                start=words.starts[runs.start], end=words.ends[runs.end - 1]
            )

    def windows(self, texts: Texts) -> tuple[np.ndarray, pa.Array]:
        words = Words(texts)
        first_word = window_starts(words.offsets, self.width)
        normalized, positions = words.spaced()
        return words.starts[first_word], slice_bytes(
            normalized, positions[first_word], positions[first_word + self.width]
        )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of every occurrence of a phrase except the first.

    Input segments must be sorted by shard and location.
    """
    for batch in rebatch_by_key(batches, "shard"):
        shard_offsets = np.append(
            np.flatnonzero(group_start_mask(batch["shard"].to_numpy())), len(batch)
        )
        shard_sizes = np.diff(Texts(batch["content"]).offsets[shard_offsets])
        for first, stop in split_by_weight(shard_sizes, _AUTOMATON_BYTES):
            segments = batch[shard_offsets[first] : shard_offsets[stop]]
            segments = segments.sort_by(
                [(name, "ascending") for name in LOCATION_COLUMNS]
            )
            yield to_batch(_find_duplicates_in_segments(segments, width), schema)


def _find_duplicates_in_segments(segments: pa.RecordBatch, width: int) -> Arrays:
    words = Words(Texts(segments["content"]))
    segment_idx = parent_indices(words.offsets)
    word_positions = np.arange(len(words)) + segment_idx
    code_points = np.full(len(words) + len(segments), ord(" "), "<u4")
    code_points[word_positions] = words.codes() + _BASE_CODE_POINT
    encoded_text = code_points.tobytes().decode("utf-32-le")

    starts = window_starts(words.offsets, width)
    phrase_codes = factorize_windows(code_points, word_positions[starts], width)
    _, first_idx, counts = np.unique(
        phrase_codes, return_index=True, return_counts=True
    )
    pattern_starts = starts[first_idx[counts > 1]]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for word_idx, position in zip(
        pattern_starts.tolist(), word_positions[pattern_starts].tolist()
    ):
        automaton.add_word(encoded_text[position : position + width], word_idx)
    automaton.make_automaton()

    matches = automaton.iter(encoded_text) if len(pattern_starts) else ()
    end_positions, original_starts = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    match_starts = np.searchsorted(word_positions, end_positions) - width + 1

    # Compare document locations, since shards of one anchor may each hold the same first occurrence.
    shift = (segments["start"].to_numpy() - words.texts.offsets[:-1])[segment_idx]
    location_cols = [
        *(segments[name].to_numpy()[segment_idx] for name in DOC_KEY),
        words.starts + shift,
    ]
    dup_starts = match_starts[
        np.any(
            [col[match_starts] != col[original_starts] for col in location_cols], axis=0
        )
    ]
    row_idx, start, stop = merge_spans(
        segment_idx[dup_starts], dup_starts, dup_starts + width
    )
    keys = [segments[name].take(row_idx) for name in DOC_KEY]
    return (
        *keys,
        words.starts[start] + shift[start],
        words.ends[stop - 1] + shift[start],
    )


def _remove_word_spans(array: pa.Array, spans: pa.Array) -> Arrays:
    texts = Texts(array)
    words = Words(texts)
    row_idx, start, end = passages.flatten_spans(texts, spans)
    row_idx, first_word, stop_word = merge_spans(
        row_idx, *np.searchsorted(words.starts, [start, end])
    )
    next_word_start = np.append(words.starts, len(texts.data))[stop_word]
    end = np.minimum(next_word_start, texts.offsets[row_idx + 1])
    cleaned, removed_spans = passages.remove_spans(
        texts, row_idx, words.starts[first_word], end
    )
    n_removed = np.bincount(row_idx, stop_word - first_word, len(texts)).astype(
        np.int64
    )
    return (
        pc.if_else(array.is_valid(), cleaned, None),
        np.diff(words.offsets),
        n_removed,
        removed_spans,
    )
