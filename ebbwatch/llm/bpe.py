"""Distributed divide-and-conquer BPE encoding, and decoding.

Long texts are recursively split at the midpoint, regardless of word boundaries, into short leaf
chunks. The chunks are encoded in parallel across the cluster, then merged pairwise up the tree.
Tokens near a chunk boundary may be wrong, so a window around it is re-encoded and expanded until
its leading tokens match the left encoding and its trailing tokens match the right encoding.

The result is exact: a token sequence is the BPE encoding of its text if every adjacent pair is,
and after a merge every adjacent pair comes from an encoding that had sufficient context.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import InputError, require_columns
from ebbwatch.llm.blocks import (
    BLOCK_BYTES,
    Texts,
    binary_array,
    flatten_lists,
    list_array,
    rebatch_by_text_bytes,
    split_by_weight,
)
from ebbwatch.llm.documents import (
    Arrays,
    arrow_schema,
    compute_text_metrics,
    require_document_columns,
    to_batch,
    valid_text,
    with_struct_fields,
)
from ebbwatch.llm.vocabulary import Vocabulary, load_vocabulary

CHUNK_BYTES = 2**14

# Maximum number of bytes on either side of a position needed to determine a word boundary.
_CONTEXT_BYTES = 20
_CHUNK_DDL = "doc_id long, origin int, digest binary, number long, leaf binary"


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    with_decoded: bool = False,
    leaf_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenise each document, returning its `doc_id` and token `ids`, one row per input row.

    The ids match the `tokenizers` library without added special tokens, truncation or padding.
    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD.
    `with_decoded` adds a `decoded` text column for round-trip validation in the same pass.
    Only texts longer than `leaf_bytes` are shuffled; this setting never affects the result.
    Null ids and duplicate rows are kept, other columns are ignored, and empty input gives no rows.
    """
    require_document_columns(docs)
    if leaf_bytes < 8:
        raise InputError("leaf_bytes must be at least 8")
    get_vocabulary = load_vocabulary(docs.sparkSession, tokenizer_path)
    ddl = "doc_id long, ids array<int>" + (", decoded string" if with_decoded else "")
    schema = arrow_schema(ddl)

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        decoded = [get_vocabulary().decode(ids, offsets)] if with_decoded else []
        return to_batch([doc_ids, list_array(ids, offsets), *decoded], schema)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_bytes(batches, 4 * BLOCK_BYTES):
            yield build_batch(block["doc_id"], *get_vocabulary().encode(block["text"]))

    def encode_chunks(chunks: pa.Array) -> Arrays:
        return [list_array(*get_vocabulary().encode(chunks))]

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunks in enumerate(batch["leaves"]):
                ids = merge_encodings(
                    get_vocabulary(), [c.values.to_numpy() for c in chunks]
                )
                result = build_batch(
                    batch["doc_id"][row : row + 1], ids, np.array([0, len(ids)])
                )
                yield from repeat(result, batch["count"][row].as_py())

    texts = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    is_long = F.octet_length("text") > leaf_bytes
    chunks = (
        texts.filter(is_long)
        .withColumn("origin", F.spark_partition_id())
        .mapInArrow(partial(_split_into_chunks, leaf_bytes=leaf_bytes), _CHUNK_DDL)
        # The shuffle spreads a text's chunks across tasks and collapses duplicates into a count.
        # Deduplicate only within each source partition, so no single task has to re-emit them all.
        .groupBy("doc_id", "origin", "digest", "number", "leaf")
        .count()
    )
    encoded = with_struct_fields(
        chunks, compute_text_metrics(encode_chunks, "ids array<int>", F.col("leaf"))
    )
    chunk_tokens = F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"]
    by_doc = encoded.groupBy("doc_id", "origin", "digest", "count").agg(
        chunk_tokens.alias("leaves")
    )
    encoded_short = texts.filter(~is_long).mapInArrow(encode_short_texts, ddl)
    return encoded_short.unionByName(by_doc.mapInArrow(merge_chunks, ddl))


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and incomplete
    UTF-8 sequences decode to U+FFFD.
    """
    require_columns(encoded.columns, ["ids"], "the encoded documents")
    get_vocabulary = load_vocabulary(encoded.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        ranges = split_by_weight(
            ids.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
        )
        return pa.concat_arrays(
            [get_vocabulary().decode(*flatten_lists(ids[a:b])) for a, b in ranges]
        )

    return encoded.withColumn("decoded", decode(F.array_compact("ids")))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, origin, text in zip(
            batch["doc_id"], batch["origin"], Texts(batch["text"])
        ):
            offsets = np.array(
                [*_chunk_starts(text, 0, len(text), leaf_bytes), len(text)]
            )
            n_chunks = len(offsets) - 1
            yield pa.record_batch(
                {
                    "doc_id": pa.repeat(doc_id, n_chunks),
                    "origin": pa.repeat(origin, n_chunks),
                    "digest": pa.repeat(sha256(text).digest(), n_chunks),
                    "number": np.arange(n_chunks),
                    "leaf": binary_array(text, offsets),
                }
            )


def _chunk_starts(
    text: memoryview, start: int, end: int, leaf_bytes: int
) -> Iterator[int]:
    """Yield chunk start offsets for a byte range, moving splits back to a character boundary."""
    if end - start <= leaf_bytes:
        yield start
        return
    mid = (start + end) // 2
    while text[mid] & 0xC0 == 0x80:
        mid -= 1
    yield from _chunk_starts(text, start, mid, leaf_bytes)
    yield from _chunk_starts(text, mid, end, leaf_bytes)


def merge_encodings(vocabulary: Vocabulary, chunks: Sequence[np.ndarray]) -> np.ndarray:
    """Recursively merge consecutive encoded chunks into the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    halves = merge_encodings(vocabulary, chunks[:mid]), merge_encodings(
        vocabulary, chunks[mid:]
    )
    return _merge_encoding_pair(vocabulary, *halves)


def _merge_encoding_pair(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    # Tokens are at least one byte long, so this many cover the context plus any special token.
    overlap = _CONTEXT_BYTES + vocabulary.longest_added
    n_left = n_right = 2 * overlap
    while True:
        start = max(len(left) - n_left, 0)
        stop = min(n_right, len(right))
        while start > 0 and vocabulary.starts_mid_character[left[start]]:
            start -= 1
        while stop < len(right) and vocabulary.starts_mid_character[right[stop]]:
            stop += 1
        old_ids = np.concatenate([left[start:], right[:stop]])
        new_ids, _ = vocabulary.encode(
            vocabulary.spell(old_ids, np.array([0, len(old_ids)]))
        )

        left_matches = start == 0 or np.array_equal(
            new_ids[:overlap], old_ids[:overlap]
        )
        right_matches = stop == len(right) or np.array_equal(
            new_ids[-overlap:], old_ids[-overlap:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new_ids, right[stop:]])
        n_left *= 1 if left_matches else 2
        n_right *= 1 if right_matches else 2
