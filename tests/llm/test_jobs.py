"""Tests for the built-in jobs and the pipeline, using a small corpus and the supplied tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ebbwatch import cli
from ebbwatch.llm import jobs
from tests.llm import brute_force, corpus
from tests.llm.corpus import SYLLABLES, generate_text, table
from tests.support import assert_same_rows

DDL = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(999, 60)
CLEAN_DOC_IDS = range(90)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_corpus_rows():
    languages = list(SYLLABLES)
    rows = [
        (i, generate_text(i, 400, languages[i % 3]), languages[i % 3], f"s{i % 4}")
        for i in CLEAN_DOC_IDS
    ]
    rows += [
        (100, *rows[0][1:]),
        (101, rows[3][1].replace(" ", "  "), "north", "s1"),
        (102, f"{generate_text(102, 200)}\n{PASSAGE}", None, None),
        (103, f"{PASSAGE}\n{generate_text(103, 200)}", "north", "s2"),
        (104, PASSAGE, "north", "s2"),
        (105, None, "north", "s2"),
        (106, "12345 678", None, "s2"),
        (None, generate_text(107, 200), "north", "s3"),
        rows[1],
    ]
    return [(*row, row[1] and len(row[1])) for row in rows]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = corpus.with_clashing_columns(table(spark, make_corpus_rows(), DDL))
    output_columns = dict.fromkeys(
        ["score", "held_out", "n_words", "topic", "selected"], F.lit("mine")
    )
    docs.withColumns(output_columns).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


@pytest.fixture(scope="module")
def supplied(supplied_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{supplied_dir}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.repeated_phrases, jobs.REPEATED_PHRASES_SQL),
        (jobs.nearest_embeddings, jobs.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["phrases", "embeddings"],
)
def test_job_matches_reference_sql(spark, supplied_dir, supplied, job, sql):
    result = job(spark, supplied_dir)
    expected = supplied.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, supplied_dir, supplied):
    labels = dict(supplied.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = jobs.languages(spark, supplied_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_quality_bands_agree_with_labels(spark, supplied_dir, supplied):
    verdicts_pdf = (
        jobs.quality_verdicts(spark, supplied_dir).where("NOT base_failed").toPandas()
    )
    pass_rates = (
        verdicts_pdf.merge(supplied.sql("FROM labels").df())
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.65


def test_jobs_return_expected_counts_and_digests(spark, corpus_dir, tokenizer_path):
    def collect_sample_outputs(job):
        rows = job(spark, corpus_dir).collect()
        assert len(rows) == len(make_corpus_rows())
        return [next(row for row in rows if row.doc_id == i)[1:] for i in (0, 105)]

    text = make_corpus_rows()[0][1]
    empty_digest = sha256("")
    token_ids = Tokenizer.from_file(tokenizer_path).encode(text).ids
    checksums = [
        zlib.crc32(np.array(values, "<u4").tobytes())
        for values in ([*token_ids, 2], [2])
    ]
    normalized_text = " ".join(text.split())
    n_bytes = len(text.encode())
    fingerprint = brute_force.fingerprint(text)
    assert collect_sample_outputs(jobs.repeated_phrases) == [
        (400, 0, sha256(normalized_text)),
        (0, 0, empty_digest),
    ]
    assert collect_sample_outputs(jobs.repeated_bytes) == [
        (n_bytes, 0, 0, sha256(text)),
        (0, 0, 0, empty_digest),
    ]
    assert collect_sample_outputs(jobs.near_duplicates) == [
        (f"{fingerprint:016x}", 0),
        ("0" * 16, 105),
    ]
    assert collect_sample_outputs(jobs.bpe_round_trip) == [
        (len(token_ids), sha256(",".join(map(str, token_ids))), sha256(text)),
        (0, empty_digest, empty_digest),
    ]
    first_row, null_text_row = collect_sample_outputs(jobs.token_file_checksums)
    assert first_row == (0, len(token_ids) + 1, checksums[0]) and null_text_row[1:] == (
        1,
        checksums[1],
    )
    assert collect_sample_outputs(jobs.license_findings) == [([], []), ([], [])]
    assert collect_sample_outputs(jobs.source_mix)[1] == (
        "s2",
        "north",
        None,
        0,
        0,
        False,
    )


def test_jobs_run_from_cli(spark, corpus_dir, capsys):
    assert len(cli.discover_jobs([jobs])) == 10
    assert cli.main(["languages", corpus_dir], modules=[jobs]) == 0
    assert "lang_pred" in capsys.readouterr().out


def test_pipeline_stages_produce_expected_output(
    spark, corpus_dir, tokenizer_path, tmp_path
):
    encoded = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    schema = spark.read.parquet(f"{corpus_dir}/documents.parquet").schema
    assert all(df.schema == schema for df in stage_dfs)
    identified, doc_deduped, passage_deduped, mixed = (df.collect() for df in stage_dfs)

    def get_sorted_ids(rows):
        return sorted(-1 if row.doc_id is None else row.doc_id for row in rows)

    assert get_sorted_ids(identified) == sorted(
        [-1, 1, *CLEAN_DOC_IDS, 100, 101, 102, 103, 104]
    )
    assert get_sorted_ids(doc_deduped) == [-1, *CLEAN_DOC_IDS, 102, 103, 104]
    assert get_sorted_ids(passage_deduped) == [-1, *CLEAN_DOC_IDS, 102, 103]
    expected = {row[0]: row[1] for row in make_corpus_rows()} | {
        103: generate_text(103, 200)
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in passage_deduped
    )
    assert [row.lang for row in passage_deduped if row.doc_id == 102] == ["north"]

    assert set(mixed) < set(passage_deduped) and 30 < len(mixed) < 63
    corpus.assert_clashing_columns_unchanged(mixed)
    assert all(
        row.score == row.n_words == row.topic == row.selected == "mine" for row in mixed
    )
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == {
        row.doc_id: sha256(row.text) for row in mixed
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "nulls"])
def test_pipeline_stages_handle_empty_input_and_null_rows(spark, tokenizer_path, rows):
    docs = table(spark, rows, DDL)
    counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 2, 0, 2] if rows else [0] * 5)
