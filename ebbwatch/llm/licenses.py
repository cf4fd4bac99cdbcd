"""Licence notice detection using MinHash LSH over overlapping windows.

A notice is a tiny part of a document, so whole-document similarity is uninformative. Each notice is
compared with windows of similar size instead. Notices are grouped by size, and each group's windows
overlap enough that every occurrence is fully contained in one window. This gives a lower bound J on
the Jaccard similarity between a true match and some window. The number of bands b, of r rows each,
is chosen to keep the false negative probability, (1 - J ** r) ** b, below a given limit.

Candidate windows that share a band with a notice are then verified by exact shingle counts.
"""

import math
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError, require_columns
from ebbwatch.llm.blocks import Texts, Words, merge_spans, concat_ranges, mix64
from ebbwatch.llm.documents import (
    Arrays,
    compute_text_metrics,
    cache_per_worker,
    text_bytes,
    with_struct_fields,
)
from ebbwatch.llm.license_notices import NOTICES

_SHINGLE_WORDS = 2
_BAND_ROWS = 2
_SHINGLE_BATCH_SIZE = 1024
_FILTER_BITS = 18
_MAX_NOTICE_BYTES = 16 * 2**20


class Match(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add `matches` (license, containment, start and end byte offsets) and sorted `licenses`.

    `notices` are (licence name, notice text) pairs. A notice matches a span of the same word count
    that contains at least `min_containment` of its distinct word bigrams. ASCII case, punctuation
    and line breaks are ignored. Among overlapping matches, the one with the highest containment is
    kept; ties are broken by longest span, then by name ascending. The false negative probability
    for the weakest match is at most `miss_probability`, and there are no false positives.

    Null and empty texts produce empty lists. Full texts are scanned in one pass with no shuffle.
    Rows are scanned independently regardless of text length, so duplicate rows get identical
    results and null ids have no effect. Other columns are preserved unless they share a name with
    an output column. Empty input returns an empty DataFrame.
    """
    require_columns(docs.columns, ["text"], "the document table")
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise InputError(
            "min_containment must be in (0, 1] and miss_probability in (0, 1)"
        )
    words = _words(pa.array([notice_text for _, notice_text in notices], pa.string()))
    if not notices or np.diff(words.offsets).min() < _SHINGLE_WORDS:
        raise InputError(
            f"there must be a notice, and each needs {_SHINGLE_WORDS} words"
        )
    if len(words.texts.data) > _MAX_NOTICE_BYTES:
        raise InputError(
            f"scan for at most {_MAX_NOTICE_BYTES:,} bytes of notices at a time"
        )

    index_args = list(notices), min_containment, miss_probability
    index = cache_per_worker(docs.sparkSession, NoticeIndex, *index_args)
    ddl = "matches array<struct<license: string, containment: double, start: long, end: long>>"
    scanned = with_struct_fields(
        docs, compute_text_metrics(lambda texts: index().scan(texts), ddl, text_bytes())
    )
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


def _words(array: pa.Array) -> Words:
    texts = Texts(array).lower_ascii()
    is_letter = (texts.data - np.uint8(ord("a")) < 26) | (texts.data >= 0x80)
    return Words(texts, is_letter | (texts.data - np.uint8(ord("0")) < 10))


def _shingles(words: list[bytes]) -> list[tuple[bytes, ...]]:
    return list(zip(*[words[shift:] for shift in range(_SHINGLE_WORDS)]))


def _shingle_hashes(words: Words) -> np.ndarray:
    mixed = hashes = words.hashes()
    for shift in range(1, _SHINGLE_WORDS):
        mixed = mix64(mixed[:-1]) + hashes[shift:]
    # Force hashes to be odd, since 0 would be the minimum under every permutation.
    return (mixed >> 32).astype(np.uint32) | 1


def _minhash_multipliers(n: int) -> np.ndarray:
    """Return `n` odd multipliers, each defining a pseudorandom permutation of 32-bit hashes."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64)).astype(np.uint32) | 1


class _Notice:
    def __init__(self, name: str, notice_text: str, min_containment: float):
        words = _words(pa.array([notice_text]))
        shingles = _shingles(words.array().to_pylist())
        self.name = name
        self.length = len(shingles)
        self.shingles = set(shingles)
        self.needed = math.ceil(round(min_containment * len(self.shingles), 9))
        self.hashes = _shingle_hashes(words)

    def stretches(
        self, shingles: list[tuple[bytes, ...]]
    ) -> Iterator[tuple[float, int, int]]:
        """Yield the containment and first and last shingle index of spans meeting the threshold."""
        hits = [i for i, shingle in enumerate(shingles) if shingle in self.shingles]
        window_counts, stop = Counter(), 0
        for first in hits:
            while stop < len(hits) and hits[stop] < first + self.length:
                window_counts[shingles[hits[stop]]] += 1
                stop += 1
            if len(window_counts) >= self.needed:
                yield len(window_counts) / len(self.shingles), first, hits[stop - 1]
            window_counts[shingles[first]] -= 1
            if not window_counts[shingles[first]]:
                del window_counts[shingles[first]]


class _ScaleIndex:
    """Window parameters and LSH band table for notices of similar length."""

    def __init__(self, notices: list[_Notice], stride: int, miss_probability: float):
        self.notices, self.stride = notices, stride
        self.n_strides = (
            -(-(max(notice.length for notice in notices) - 1) // stride) + 1
        )
        self.width = self.n_strides * stride
        self.similarity = min(
            n.needed / (self.width + len(n.shingles) - n.needed) for n in notices
        )
        log_miss_per_band = math.log1p(-(self.similarity**_BAND_ROWS))
        self.n_bands = math.ceil(math.log(miss_probability) / log_miss_per_band)
        self.n_hashes = self.n_bands * _BAND_ROWS

        multipliers = _minhash_multipliers(self.n_hashes)
        signatures = np.array(
            [(n.hashes[:, None] * multipliers).min(axis=0) for n in notices]
        )
        keys = self._band_keys(signatures)
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], order // self.n_bands
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[keys >> (32 - _FILTER_BITS)] = True

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        keys, *rows = np.hsplit(signatures, _BAND_ROWS)
        for row in rows:
            keys = keys * np.uint32(0x9E3779B1) + row
        return keys.ravel()

    def collisions(
        self, minhashes: np.ndarray, n_windows: int
    ) -> Iterator[tuple[_Notice, int]]:
        """Yield (notice, window index) pairs that share a band, given per-stride MinHashes."""
        parts = [
            minhashes[i : i + n_windows, : self.n_hashes] for i in range(self.n_strides)
        ]
        keys = self._band_keys(reduce(np.minimum, parts))
        filter_hits = np.flatnonzero(self._filter.take(keys >> (32 - _FILTER_BITS)))
        low, high = (
            np.searchsorted(self._keys, keys[filter_hits], side)
            for side in ("left", "right")
        )
        notice_ids = self._owners[concat_ranges(low, high - low)]
        windows = np.repeat(filter_hits // self.n_bands, high - low)
        for notice_id, window in set(zip(notice_ids.tolist(), windows.tolist())):
            yield self.notices[notice_id], window


class NoticeIndex:
    """LSH index of notices, with one band table per scale, ordered by increasing stride."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        min_containment: float,
        miss_probability: float,
    ):
        by_size = defaultdict(list)
        for name, notice_text in notices:
            notice = _Notice(name, notice_text, min_containment)
            by_size[2 ** (notice.length - 1).bit_length()].append(notice)
        self.scales = [
            _ScaleIndex(by_size[size], max(size // 2, 2), miss_probability)
            for size in sorted(by_size)
        ]

    def scan(self, array: pa.Array) -> Arrays:
        words = _words(array)
        tokens = words.array()
        matches_by_row = [[] for _ in range(len(array))]
        for notice, windows in self._retrieve(_shingle_hashes(words)).items():
            for row, first, stop in _merge_windows_by_text(
                sorted(windows), words.offsets
            ):
                offset = words.texts.offsets[row]
                for containment, first_hit, last_hit in notice.stretches(
                    _shingles(tokens[first:stop].to_pylist())
                ):
                    start = words.starts[first + first_hit]
                    end = words.ends[first + last_hit + _SHINGLE_WORDS - 1]
                    matches_by_row[row].append(
                        Match(notice.name, containment, start - offset, end - offset)
                    )
        return [[_suppress_overlapping_matches(matches) for matches in matches_by_row]]

    def _retrieve(self, hashes: np.ndarray) -> dict[_Notice, list[tuple[int, int]]]:
        """Map each notice to the word ranges of the candidate windows that share a band with it."""
        widest = self.scales[-1]
        step = max(_SHINGLE_BATCH_SIZE, 4 * widest.stride)
        padded = np.pad(hashes, (0, step + widest.width), constant_values=1)
        multipliers = _minhash_multipliers(max(scale.n_hashes for scale in self.scales))
        candidates = defaultdict(list)
        for offset in range(0, len(hashes), step):
            minhashes = (
                padded[offset : offset + step + widest.width, None] * multipliers
            )
            stride = 1
            for scale in self.scales:
                while stride < scale.stride:
                    minhashes = np.minimum(minhashes[::2], minhashes[1::2])
                    stride = 2 * stride
                for notice, window in scale.collisions(minhashes, step // stride):
                    first = offset + window * stride
                    candidates[notice].append(
                        (first, first + scale.width + _SHINGLE_WORDS - 1)
                    )
        return candidates


def _merge_windows_by_text(
    windows: list[tuple[int, int]], offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge overlapping sorted word ranges and yield (row, first, stop), split at text bounds."""
    first, stop = np.array(windows).T
    for _, first, stop in zip(*merge_spans(np.zeros(len(windows)), first, stop)):
        last_row = min(np.searchsorted(offsets, stop), len(offsets) - 1)
        for row in range(np.searchsorted(offsets, first, "right") - 1, last_row):
            yield row, max(first, offsets[row]), min(stop, offsets[row + 1])


def _suppress_overlapping_matches(matches: list[Match]) -> list[Match]:
    """Greedily select the strongest non-overlapping matches and return them in text order."""
    selected: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m.containment, m.start - m.end, m)):
        index = bisect(selected, match.start, key=lambda m: m.end)
        if index == len(selected) or match.end <= selected[index].start:
            selected.insert(index, match)
    return selected
