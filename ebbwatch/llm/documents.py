"""Shared Spark helpers for document keys and per-text metrics."""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.errors import require_columns
from ebbwatch.llm.blocks import split_by_text_bytes

# Composite key that identifies a document and defines the corpus sort order. Both are non-null.
DOC_KEY = ("id_order", "text_hash")
DOC_KEY_DDL = "id_order long, text_hash long"

Arrays = Sequence[pa.Array | np.ndarray | list]


def require_document_columns(docs: DataFrame, *extra_columns: str) -> None:
    require_columns(
        docs.columns, ["doc_id", "text", *extra_columns], "the document table"
    )


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    max_long = F.lit(np.iinfo(np.int64).max)
    values = F.coalesce(F.col("doc_id").cast("long"), max_long), F.xxhash64(
        text_bytes()
    )
    return [value.alias(name) for value, name in zip(values, DOC_KEY)]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all input columns in `row` to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def compute_text_metrics(
    func: Callable[..., Arrays], ddl: str, texts: Column, *extra_columns: Column
) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF, returning a struct with schema `ddl`."""
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def compute_metrics(*arrays: pa.Array) -> pa.Array:
        blocks = [
            to_batch(func(*[values[start:stop] for values in arrays]), schema)
            for start, stop in split_by_text_bytes(arrays[0])
        ]
        return pa.concat_batches(blocks).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for filters on its result.
    return compute_metrics.asNondeterministic()(texts, *extra_columns)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Flatten `struct` into top-level columns, overwriting any columns with the same names."""
    name = temp_column_name()
    packed = docs.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that lazily calls `factory(*args)` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. The result is cached
    in the broadcast value, which each worker reuses across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(*state["arguments"])
        return state["tool"]

    return get_or_create
