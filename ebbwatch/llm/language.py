"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary: sample text that the compressor
can reference. A document is compressed with every dictionary and assigned the language with the
smallest output. If the second-best size is too close, the prediction is rejected as ambiguous.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.functions.draws import uniform
from ebbwatch.llm.blocks import Texts
from ebbwatch.llm.documents import (
    Arrays,
    compute_text_metrics,
    cache_per_worker,
    valid_text,
    with_struct_fields,
)
from ebbwatch.operators.ordering import first_n_per_key
from ebbwatch.operators.small_tables import collect_bounded, from_rows

UNDETERMINED = "und"

# Compress in chunks, since back-references within a long text would outweigh any dictionary.
_CHUNK_BYTES = 2048
_COMPRESSION_LEVEL = 6
_MIN_MATCH_LENGTH = 4


def learn_dictionaries(
    labelled_docs: DataFrame,
    sample_docs: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 512,
    seed: int = 42,
) -> dict[str, bytes]:
    """Build a dictionary per non-null `lang`, ordered by distinct excerpt count, descending.

    Training uses a bounded sample: `excerpt_chars` characters from the middle of at most
    `sample_docs` texts per language. Sampling is by excerpt hash, so duplicate excerpts count once.
    Texts with no letters are skipped. Raises if there are more than `max_languages` labels.
    """
    require_columns(labelled_docs.columns, ["text", "lang"], "the labelled documents")
    start = (
        F.greatest(F.floor((F.length("text") - excerpt_chars) / 2), F.lit(0)).cast(
            "int"
        )
        + 1
    )
    texts = (
        labelled_docs.select(F.col("lang").cast("string"), valid_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.substring("text", start, excerpt_chars).alias("excerpt"))
        .withColumn("draw", uniform("excerpt", "dictionary", seed))
    )
    counts = texts.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"))
    count_rows = collect_bounded(counts, max_languages, "languages")

    # Downsample first so that the shuffle size is independent of the corpus size.
    rates = [(lang, 2 * sample_docs / max(n, 1)) for lang, n in count_rows]
    rates = from_rows(labelled_docs.sparkSession, rates, "lang string, rate double")
    excerpts = (
        texts.join(F.broadcast(rates), "lang")
        .filter(F.col("draw") < F.col("rate"))
        .select("lang", "draw", "excerpt")
        .distinct()
    )
    sample = first_n_per_key(
        excerpts, ["lang"], ["draw", "excerpt"], sample_docs
    ).collect()

    examples = {
        row.lang: [] for row in sorted(count_rows, key=lambda row: (-row.n, row.lang))
    }
    for lang, _, excerpt in sorted(sample):
        examples[lang].append(excerpt)
    return {
        lang: pc.utf8_lower("\n".join(parts)).as_py().encode()
        for lang, parts in examples.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`, based only on the full `text`. Does not shuffle.

    `score` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the
    next best option, which may be the no-dictionary baseline. A document is `rejected` if its score
    is below `min_margin`. Ties are broken by dictionary order. If a text is null or has no letters,
    or there are no dictionaries, it is labelled `und` with score 0 and rejected.

    Rows are classified independently regardless of text length, so duplicate rows get identical
    results and null ids have no effect. Other columns are preserved unless they share a name with
    an output column. Empty input returns an empty DataFrame.
    """
    require_columns(docs.columns, ["text"], "the document table")
    classifier = cache_per_worker(
        docs.sparkSession, _LanguageClassifier, dict(dictionaries), min_margin
    )
    ddl = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs,
        compute_text_metrics(
            lambda texts: classifier().predict(texts), ddl, valid_text()
        ),
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.names = np.array([*dictionaries, UNDETERMINED], object)
        self.compressors = [
            _build_compressor(content) for content in [*dictionaries.values(), b""]
        ]
        self.min_margin = min_margin

    def predict(self, texts: pa.Array) -> Arrays:
        best_index = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if len(self.names) > 1 and has_letters.any():
            lowercased = list(Texts(pc.utf8_lower(texts.filter(has_letters))))
            sizes = np.array(
                [
                    [_compressed_size(c, text) for text in lowercased]
                    for c in self.compressors
                ]
            )
            best_index[has_letters] = sizes[:-1].argmin(axis=0)
            margin[has_letters] = 1 - sizes[:-1].min(axis=0) / np.sort(sizes, axis=0)[1]
        return (
            self.names[best_index],
            margin,
            (best_index < 0) | (margin < self.min_margin),
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=parameters)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: memoryview) -> int:
    starts = range(0, len(text), _CHUNK_BYTES)
    return sum(len(compressor.compress(text[i : i + _CHUNK_BYTES])) for i in starts)
