"""Text quality rules based on compression ratios.

The compression ratio of prose falls within a narrow, length-dependent band. Text far below the band
is repetitive, and text above it is noise or encoded data. The ratio is checked per document, to
detect long-range repetition, and per fixed-size chunk, to detect junk masked by surrounding prose.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.llm.blocks import (
    Texts,
    Words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    window_starts,
)
from ebbwatch.llm.documents import (
    Arrays,
    compute_text_metrics,
    text_bytes,
    with_struct_fields,
)

_SYMBOLS = b"#*$%&|<>"
_SHINGLE_WORDS = 5
_N_MINHASHES = 4

# Fixed overhead that zstandard adds to every text, even one stored uncompressed.
_FRAME_OVERHEAD_BYTES = 9
# Prose of about this length has twice the compression ratio of very long prose.
_DEFAULT_KNEE_BYTES = 256

# Compression ratios accepted as prose: (text length in bytes, min ratio, max ratio).
PROSE_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.38, 0.98),
    (512, 0.33, 0.84),
    (1024, 0.29, 0.75),
    (4096, 0.22, 0.70),
    (16384, 0.17, 0.67),
    (65536, 0.13, 0.65),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratio limits are interpolated between `bands` entries by log length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    level: int = 3

    def band(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_bytes = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_bytes, np.log(lengths), min_ratios), np.interp(
            log_bytes, np.log(lengths), max_ratios
        )


def fit_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> QualityRules:
    """Return `rules` with the bands narrowed to fit a corpus, counting near-duplicates once.

    The median ratio and the median absolute deviation (MAD) are each fitted as one smooth curve
    over length, so small tables and rare lengths need no special handling. Texts outside the given
    bands are excluded from the fit as non-prose; most of the remaining texts must be prose. Fit
    each writing system separately.

    The limits are four MADs from the median, comparable to Tukey's fences, but at least 10% below
    and 15% above it, because prose with many names compresses poorly. Short noise from a small
    alphabet compresses like prose of the same length, so it still falls inside the band.
    """
    require_columns(docs.columns, ["text"], "the document table")
    n_bytes, ratios, counts = _count_compression_ratios(docs, rules)
    if not len(counts):
        return rules

    payload_ratio = _fit_median_curve(
        n_bytes, ratios - _FRAME_OVERHEAD_BYTES / n_bytes, counts, ceiling=1
    )

    def median_ratio(n: np.ndarray) -> np.ndarray:
        return payload_ratio(n) + _FRAME_OVERHEAD_BYTES / n

    mad_curve = _fit_median_curve(
        n_bytes, np.abs(ratios - median_ratio(n_bytes)), counts
    )
    lengths = 2 ** (np.arange(64) / 2)
    medians = median_ratio(lengths)
    margins = 4 * mad_curve(lengths)
    min_ratios, max_ratios = rules.band(lengths)
    lower = np.clip(
        np.minimum(medians - margins, 0.9 * medians), min_ratios, max_ratios
    )
    upper = np.clip(
        np.maximum(medians + margins, 1.15 * medians), min_ratios, max_ratios
    )
    return replace(
        rules, bands=tuple(zip(lengths.tolist(), lower.tolist(), upper.tolist()))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, in one pass with no shuffle.

    * `n_words`, `word_chars`: the number of words and of code points in them.
    * `n_symbols`: characters in `#*$%&|<>`.
    * `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    * `n_repeat_words`: words covered by a word trigram that occurs more than once in the text.
    * `ratio`: compressed size divided by original size (null for an empty text). `min_ratio` and
      `max_ratio` give its accepted band.
    * `repetitive_share`, `incompressible_share`: the fractions of chunks below and above their
      band. The last chunk is aligned to the end of the text; a text shorter than a chunk has none.
    * `base_failed`: too few words or too many repeated words. Null and empty texts fail this check.
    * `reason`: the first failed rule, or null. `kept`: all rules passed. Thresholds are inclusive.

    Rows are evaluated independently, regardless of text length, so duplicate rows get the same
    result and null ids have no effect. Other columns are preserved unless an output column has the
    same name. Empty input produces empty output.
    """
    require_columns(docs.columns, ["text"], "the document table")
    ddl = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "ratio double, min_ratio double, max_ratio double, "
        "repetitive_share double, incompressible_share double"
    )
    metrics = with_struct_fields(
        docs,
        compute_text_metrics(
            partial(_compute_quality_metrics, rules=rules), ddl, text_bytes()
        ),
    )

    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    bad_chunk_share = F.col("repetitive_share") + F.col("incompressible_share")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(bad_chunk_share > rules.max_bad_chunk_share, "bad_chunks")
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _count_compression_ratios(docs: DataFrame, rules: QualityRules) -> np.ndarray:
    """Return a (lengths, ratios, counts) histogram of near-duplicate groups within the bands."""
    minhash_cols = [f"min_hash_{i}" for i in range(_N_MINHASHES)]

    def compute_sizes_and_minhashes(array: pa.Array) -> Arrays:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        texts = Texts(array)
        compressed_sizes = [len(compress(text)) for text in texts]
        return (
            np.diff(texts.offsets),
            compressed_sizes,
            *_minhash_signatures(Words(texts)),
        )

    ddl = ", ".join(f"{name} long" for name in ["n", "compressed", *minhash_cols])
    hashed = docs.select(
        text_bytes().alias("text"), F.xxhash64(text_bytes()).alias("draw")
    )
    metrics = (
        with_struct_fields(
            hashed,
            compute_text_metrics(compute_sizes_and_minhashes, ddl, F.col("text")),
        )
        .drop("text")
        .where("n > 0")
    )
    # Edits give a few near-duplicates a different MinHash. Grouping by the next one merges those.
    for i, minhash_col in enumerate(minhash_cols):
        sample_aggs = [
            F.min_by(name, "draw").alias(name)
            for name in ["n", "compressed", *minhash_cols[i + 1 :]]
        ]
        groups = metrics.groupBy(minhash_col, F.round(2 * F.log2("n")).alias("step"))
        metrics = groups.agg(F.min("draw").alias("draw"), *sample_aggs)
    # Rounding lengths and ratios bounds the number of bins, regardless of corpus size.
    bins = metrics.groupBy(
        F.round(2 ** (F.round(16 * F.log2("n")) / 16)).alias("n_bytes"),
        F.round(F.col("compressed") / F.col("n"), 3).alias("ratio"),
    )
    bins = np.array(
        [column.to_numpy() for column in bins.count().toArrow().columns], float
    )
    bins = bins[:, np.lexsort(bins)]
    min_ratios, max_ratios = rules.band(bins[0])
    return bins[:, (min_ratios <= bins[1]) & (bins[1] <= max_ratios)]


def _minhash_signatures(words: Words) -> np.ndarray:
    """Compute each text's MinHash signature. A text shorter than a shingle counts as one shingle."""
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - _SHINGLE_WORDS + 1, n_words > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    last_word = np.repeat(words.offsets[1:] - 1, n_shingles)
    word_hashes = words.hashes()
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(_SHINGLE_WORDS):
        shingle_hashes = mix64(
            shingle_hashes + word_hashes[np.minimum(starts + offset, last_word)]
        )

    first_shingle = lengths_to_offsets(n_shingles)[:-1][n_words > 0]
    signatures = np.zeros((_N_MINHASHES, len(n_words)), np.uint64)
    for row in signatures:
        shingle_hashes = mix64(shingle_hashes)
        row[n_words > 0] = np.minimum.reduceat(shingle_hashes, first_shingle)
    return signatures.view(np.int64)


def _fit_median_curve(
    n_bytes: np.ndarray, values: np.ndarray, counts: np.ndarray, ceiling: float = np.inf
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit `level * (1 + sqrt(knee / n))`, capped at `ceiling`, to the weighted median of `values`."""

    def build_curve(knee: float) -> Callable[[np.ndarray], np.ndarray]:
        levels = values / (1 + np.sqrt(knee / n_bytes))
        level = np.quantile(levels, 0.5, weights=counts, method="inverted_cdf")
        return lambda n: np.minimum(level * (1 + np.sqrt(knee / n)), ceiling)

    # Regularize toward the default knee in case the lengths are too similar to determine it. The
    # penalty has less weight than a single text.
    penalty_weight = 0.05 * np.average(values, weights=counts)

    def compute_loss(knee: float) -> float:
        abs_error = counts @ np.abs(values - build_curve(knee)(n_bytes))
        return abs_error + penalty_weight * abs(np.log(knee / _DEFAULT_KNEE_BYTES))

    return build_curve(
        min(_DEFAULT_KNEE_BYTES * 2 ** np.linspace(-8, 8, 129), key=compute_loss)
    )


def _compute_quality_metrics(array: pa.Array, rules: QualityRules) -> Arrays:
    texts = Texts(array)
    words = Words(texts)
    is_char_start = texts.data & 0xC0 != 0x80
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    return (
        np.diff(words.offsets),
        texts.count(words.inside & is_char_start),
        texts.count(is_symbol[texts.data]),
        _count_duplicate_lines(words),
        _count_repeated_words(words),
        *_compute_compression_metrics(texts, rules),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = Words(words.texts, words.texts.data != ord("\n"))
    text_idx = parent_indices(lines.offsets)
    first_word, stop_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = pd.Index(text_idx * len(lines) + lines.codes()).duplicated()
    return np.bincount(
        text_idx[is_duplicate & (stop_word > first_word)], minlength=len(words.texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx = parent_indices(words.offsets)
    codes = words.codes()
    n = len(words)
    starts = window_starts(words.offsets, 3)
    bigram_codes, _ = pd.factorize(
        (text_idx[starts] * n + codes[starts]) * n + codes[starts + 1]
    )
    repeat_starts = starts[
        pd.Index(bigram_codes * n + codes[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(n, bool)
    is_repeated[repeat_starts[:, None] + np.arange(3)] = True
    return np.bincount(text_idx[is_repeated], minlength=len(words.texts))


def _compute_compression_metrics(texts: Texts, rules: QualityRules) -> Arrays:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    chunk_bytes = rules.chunk_bytes
    min_size, max_size = (
        float(limit) * chunk_bytes for limit in rules.band(chunk_bytes)
    )
    ratios = []
    repetitive_shares = []
    incompressible_shares = []
    for text in texts:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        sizes = [len(compress(text[start : start + chunk_bytes])) for start in starts]
        ratios.append(len(compress(text)) / len(text) if text else None)
        repetitive_shares.append(
            sum(size < min_size for size in sizes) / max(len(sizes), 1)
        )
        incompressible_shares.append(
            sum(size > max_size for size in sizes) / max(len(sizes), 1)
        )
    return (
        ratios,
        *rules.band(np.diff(texts.offsets)),
        repetitive_shares,
        incompressible_shares,
    )
