"""Corpus pipeline: language ID, near and substring deduplication, source mixing, BPE encoding.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the input columns, including extra ones. See `ebbwatch.llm`
and each stage's operator for how null, empty and duplicate rows are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import require_columns
from ebbwatch.llm.bpe import encode_documents
from ebbwatch.llm.jobs import BALANCED_MIX, MIX_TOKEN_SHARE, round_trip_digests
from ebbwatch.llm.language import identify_languages, learn_dictionaries
from ebbwatch.llm.mixing import mix_sources, with_tokens_and_topic
from ebbwatch.llm.phrase_dedup import remove_repeated_phrases
from ebbwatch.llm.simhash import SimHashConfig, drop_near_duplicates
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import resolve_output_dir, write_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language and fill null `lang` with the prediction.

    Dictionaries are learned from the existing labels, so a fully unlabelled input returns no rows.
    """

    def transform(docs: DataFrame) -> DataFrame:
        identified = identify_languages(docs, learn_dictionaries(docs)).filter(
            ~F.col("rejected")
        )
        return identified.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _apply_preserving_columns(docs, transform)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` in each group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 20-word phrases and drop documents emptied as a result."""

    def transform(docs: DataFrame) -> DataFrame:
        is_modified = F.col("n_removed") > 0
        deduplicated = remove_repeated_phrases(docs, window_words=20)
        filtered = deduplicated.filter(
            ~is_modified | (F.col("n_removed") < F.col("n_words"))
        )
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        return filtered.withColumn("n_chars", n_chars)

    return _apply_preserving_columns(docs, transform)


def draw_balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents totalling half of the tokens, balanced by source, language and topic."""

    def transform(docs: DataFrame) -> DataFrame:
        mixed = mix_sources(with_tokens_and_topic(docs), BALANCED_MIX, MIX_TOKEN_SHARE)
        return mixed.filter("selected")

    return _apply_preserving_columns(docs, transform)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    encoded = encode_documents(docs, with_decoded=True)
    return encoded.select("doc_id", *round_trip_digests(), "ids")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_phrases),
    ("source_mixing", draw_balanced_mix),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet for the next stage to read."""
    corpus_dir = resolve_output_dir(spark, "corpus", output_dir)
    docs = SourceTables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{corpus_dir}/{name}")
    return docs


def _apply_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` with extra columns temporarily renamed so its output cannot overwrite them."""
    require_columns(docs.columns, DOCUMENT_COLUMNS, "the document table")
    aliases = [
        c if c in DOCUMENT_COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)
    ]
    return func(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
