"""Tests for skew from one heavily duplicated row, which no content hash can spread across partitions."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbwatch.llm import passages
from ebbwatch.llm.bpe import encode_documents
from ebbwatch.llm.hot_keys import salted_join
from ebbwatch.llm.phrase_dedup import remove_repeated_phrases
from ebbwatch.llm.simhash import drop_near_duplicates
from ebbwatch.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import generate_text

N_ROWS, REPEATED_ID = 2000, 5
TEXT = generate_text(1, 60)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def docs(spark):
    """Return rows with identical text: one each for ids 0 to 4, and the rest with id 5."""
    df = spark.range(N_ROWS, numPartitions=16)
    return df.select(
        F.least("id", F.lit(REPEATED_ID)).alias("doc_id"), F.lit(TEXT).alias("text")
    )


@pytest.fixture(scope="module")
def ids(tokenizer_path):
    return (
        Tokenizer.from_file(tokenizer_path).encode(TEXT, add_special_tokens=False).ids
    )


def collect_with_partition_ids(df):
    return df.withColumn("task", F.spark_partition_id()).toPandas()


def test_salted_join_distributes_rows_with_identical_salts(spark):
    skewed_df = spark.range(80_000, numPartitions=16).selectExpr("least(id, 5) as key")
    joined_pdf = collect_with_partition_ids(
        salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], F.xxhash64("key")
        )
    )
    assert (
        len(joined_pdf) == 80_000
        and joined_pdf.task.value_counts().max() < len(joined_pdf) / 2
    )


def test_near_dedup_drops_duplicate_rows_before_shuffle(docs, capsys):
    deduped_df = drop_near_duplicates(docs)
    deduped_df.explain()
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial", capsys.readouterr().out
    )
    assert deduped_df.collect() == [(0, TEXT)]


def test_passages_are_deduplicated_within_batch():
    keys = {"id_order": [1, 1, 2, 1, 1], "text_hash": [7, 7, 7, 8, 7]}
    deduped_batch = passages._deduplicate_batch(pa.record_batch(keys))
    assert deduped_batch.to_pydict() == {"id_order": [1, 2, 1], "text_hash": [7, 7, 8]}


@pytest.mark.parametrize("first_id", [0, REPEATED_ID])
def test_phrase_dedup_treats_duplicate_rows_as_one_document(docs, first_id):
    cleaned_pdf = remove_repeated_phrases(
        docs.where(F.col("doc_id") >= first_id)
    ).toPandas()
    assert len(cleaned_pdf) == N_ROWS - first_id
    assert (cleaned_pdf.n_removed == 60 * (cleaned_pdf.doc_id > first_id)).all()


def test_long_text_encoding_is_distributed_across_partitions(docs, ids):
    encoded_pdf = collect_with_partition_ids(encode_documents(docs, leaf_bytes=100))
    assert [list(token_ids) for token_ids in encoded_pdf.ids] == [ids] * N_ROWS
    assert encoded_pdf.task.value_counts().max() < N_ROWS / 2


def test_duplicate_rows_are_distributed_across_token_files(spark, docs, ids, tmp_path):
    output_dir = str(tmp_path / "tokens")
    expected_ids = [*ids, 2]
    assert (
        max(entry.n_docs for entry in write_token_files(docs, output_dir, 2).collect())
        < N_ROWS / 2
    )
    assert read_token_files(spark, output_dir).orderBy("start").collect() == [
        (min(i, REPEATED_ID), i * len(expected_ids), len(expected_ids), expected_ids)
        for i in range(N_ROWS)
    ]
