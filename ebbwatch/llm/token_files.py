"""Read and write a tokenised corpus as compact binary files, ordered by document id.

Token ids are replaced by their frequency rank in the corpus, so the most frequent tokens take one
byte in Stream VByte encoding. The output folder contains:

* `ids_by_rank.u32`: the token id of each rank.
* `part-NNNNNN.svb`: a sequence of frames, each containing whole documents. A frame has a header of
  three counts (documents, tokens, data bytes), an index of each document's id, token count and
  id validity flag, then all control bytes, then all data bytes.
* `manifest`: a Parquet table listing each file's document count, token count and `start`, the
  offset of its first token in the corpus. It is written last, and only the files it lists are
  part of the corpus.

All numbers are little-endian. Tasks access the folder through `pyarrow.fs`.
"""

import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.errors import InputError
from ebbwatch.llm import stream_vbyte
from ebbwatch.llm.blocks import (
    BLOCK_BYTES,
    binary_array,
    list_array,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from ebbwatch.llm.documents import (
    DOC_KEY,
    arrow_schema,
    key_columns,
    require_document_columns,
    to_batch,
    valid_text,
)
from ebbwatch.llm.vocabulary import Vocabulary, load_vocabulary
from ebbwatch.sources import files
from ebbwatch.sources.workspace import write_table

_RANKS_FILE = "ids_by_rank.u32"
_FRAME_HEADER = "<QQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
_FRAME_TEXT_BYTES = 4 * BLOCK_BYTES


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenise each text, append `end_id`, write to a new `folder` and return its manifest.

    A null or empty text encodes to just `end_id`. Rows are neither truncated nor deduplicated.
    Null document ids sort last, duplicate ids are ordered by text hash, and ties in token frequency
    are broken by token id. Extra columns are ignored, and empty input produces an empty manifest.

    The first pass counts token frequencies; the second range-partitions and sorts the texts by
    document id and writes one file per partition. Each file is written to a temporary path and
    renamed when complete, so task retries are safe.
    """
    require_document_columns(docs)
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise InputError(f"{folder} exists already")
    if not 0 <= end_id < 2**24:
        raise InputError("end_id must be a token id")
    uri = _resolve_uri(spark, folder)
    encode = partial(
        _encode, vocabulary=load_vocabulary(spark, tokenizer_path), end_id=end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), *key_columns(), valid_text().alias("text")
    )

    ids_by_rank = _ids_by_frequency(texts.select("text"), encode)
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    with file_system.open_output_stream(f"{root}/{_RANKS_FILE}") as out:
        out.write(ids_by_rank)

    file_stats_df = (
        # Include the source partition id so duplicate rows can be split across range partitions.
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*DOC_KEY, "origin")
        .sortWithinPartitions(*DOC_KEY)
        .mapInArrow(
            partial(_write_file, encode=encode, ids_by_rank=ids_by_rank, uri=uri),
            "number int, file string, n_docs long, n_tokens long",
        )
    )
    # An unpartitioned window is safe here: there is only one row per shuffle partition.
    preceding_files = Window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("n_tokens").over(preceding_files), F.lit(0))
    return write_table(file_stats_df.withColumn("start", start), f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    If `packed` is set, `ids` is binary with four little-endian bytes per id, ready for a data
    loader to map. The job fails if a file's token count does not match the manifest.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(
        _read_files,
        uri=_resolve_uri(spark, folder),
        packed=packed,
        schema=arrow_schema(ddl),
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, ddl
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so tasks use the same file system as Spark."""
    file_system, path = files.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    return re.sub("^s3a:", "s3:", uri)


def _encode(
    texts: pa.Array, vocabulary: Callable[[], Vocabulary], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = vocabulary().encode(texts)
    return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1


def _ids_by_frequency(texts: DataFrame, encode: Callable) -> np.ndarray:
    """Return the distinct token ids, ordered by descending frequency and then by id.

    The result collected to the driver is bounded by the vocabulary size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for block in rebatch_by_text_bytes(batches, _FRAME_TEXT_BYTES):
            counts = np.bincount(encode(block["text"])[0], minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "n": totals[seen_ids]})

    partial_counts = texts.mapInArrow(count_tokens, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ranked = totals.sort_by([("n", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    encode: Callable,
    ids_by_rank: np.ndarray,
    uri: str,
) -> Iterator[pa.RecordBatch]:
    blocks = rebatch_by_text_bytes(batches, _FRAME_TEXT_BYTES)
    first_block = next(blocks, None)
    if first_block is None:
        return
    ranks_by_id = np.zeros(ids_by_rank.max() + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    file_system, root = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}.svb"
    n_docs = 0
    n_tokens = 0

    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as out:
        for block in chain([first_block], blocks):
            ids, lengths = encode(block["text"])
            out.write(_serialize_frame(block["doc_id"], lengths, ranks_by_id[ids]))
            n_docs, n_tokens = n_docs + len(block), n_tokens + len(ids)
    file_system.move(temp_path, f"{root}/{file_name}")
    entry = {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    yield pa.record_batch({"number": pa.array([partition_id], pa.int32()), **entry})


def _serialize_frame(
    doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    index["doc_id"], index["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    index["n_tokens"] = lengths
    control, data = stream_vbyte.encode(ranks)
    header = struct.pack(_FRAME_HEADER, len(index), len(ranks), len(data))
    return b"".join([header, index.tobytes(), control, data])


def read_frames(stream: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and token ranks of each frame in an open file."""
    while header := stream.read(struct.calcsize(_FRAME_HEADER)):
        n_docs, n_tokens, n_data_bytes = struct.unpack(_FRAME_HEADER, header)
        index = np.frombuffer(
            stream.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE, n_docs
        )
        control, data = (
            np.frombuffer(stream.read(n), np.uint8, n)
            for n in (-(-n_tokens // 4), n_data_bytes)
        )
        yield index, stream_vbyte.decode(control, data, n_tokens)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    with file_system.open_input_stream(f"{root}/{_RANKS_FILE}") as stream:
        ids_by_rank = np.frombuffer(stream.read(), "<u4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with file_system.open_input_stream(f"{root}/{entry['file']}") as stream:
            for index, ranks in read_frames(stream):
                ids, offsets = ids_by_rank[ranks], lengths_to_offsets(index["n_tokens"])
                doc_ids = pa.array(index["doc_id"].copy(), mask=~index["has_id"])
                tokens = (
                    binary_array(ids, 4 * offsets)
                    if packed
                    else list_array(ids, offsets)
                )
                yield to_batch(
                    [doc_ids, start + offsets[:-1], np.diff(offsets), tokens], schema
                )
                start += len(ids)
        if (n_tokens_read := start - entry["start"]) != entry["n_tokens"]:
            raise InputError(
                f"{entry['file']} holds {n_tokens_read:,} of {entry['n_tokens']:,} tokens"
            )
