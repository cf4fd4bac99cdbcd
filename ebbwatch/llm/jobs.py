"""Jobs that run each operator on a full table in a data directory, using production settings.

Results are compact reports: any text or token ids an operator returns are replaced by a digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.bpe import encode_documents
from ebbwatch.llm.language import identify_languages, learn_dictionaries
from ebbwatch.llm.licenses import scan_licenses
from ebbwatch.llm.mixing import Marginal, mix_sources, with_tokens_and_topic
from ebbwatch.llm.phrase_dedup import remove_repeated_phrases
from ebbwatch.llm.quality import fit_bands, evaluate_quality
from ebbwatch.llm.simhash import near_duplicate_groups
from ebbwatch.llm.suffix_dedup import remove_repeated_bytes
from ebbwatch.llm.token_files import read_token_files, write_token_files
from ebbwatch.llm.top_k import quantise, top_inner_products
from ebbwatch.sources.tables import SourceTables
from ebbwatch.sources.workspace import resolve_output_dir

# Downweight large sources, languages and topics. Sources are rebalanced most strongly.
BALANCED_MIX = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal("topic", exponent=0.7),
)
MIX_TOKEN_SHARE = 0.5
END_OF_DOCUMENT = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).read("documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about half of the tokens, rebalancing by source, language and topic."""
    docs = with_tokens_and_topic(_read_documents(spark, data_dir))
    mixed = mix_sources(docs, BALANCED_MIX, MIX_TOKEN_SHARE)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in duplicate 20-word phrases and hash the rest, joined by single spaces."""
    cleaned = remove_repeated_phrases(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    text = F.coalesce("text", F.lit(""))
    normalised = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalised, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language dictionaries on 75% of the documents and predict every document's language."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    # Rows with a null id cannot be assigned to the training split, so they are held out.
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(True))
    )
    predicted = identify_languages(
        docs, learn_dictionaries(docs.filter(~F.col("held_out")))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, quantised in steps of 1/256."""
    embeddings = SourceTables(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return top_inner_products(queries, vectors, k=5, exclude_own_id=True)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes in duplicate 100-byte substrings and hash the remaining bytes."""
    cleaned = remove_repeated_bytes(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and check each document's compression ratio against corpus prose."""
    docs = _read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_bands(docs)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            "reason",
            "ratio",
            "repetitive_share",
            "incompressible_share",
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, with the offsets of each match."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    token_dir = resolve_output_dir(spark, "tokens", output_dir)
    write_token_files(
        _read_documents(spark, data_dir), token_dir, END_OF_DOCUMENT, tokenizer_path
    )
    tokens = read_token_files(spark, token_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, then hash its token ids and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), tokenizer_path, with_decoded=True
    )
    return encoded.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the hashes of comma-joined `ids` and of `decoded`."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


# DuckDB reference queries for two of the jobs. The tests compare them with the Spark results.

REPEATED_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, list(word) OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM phrases WHERE len(phrase) = 20
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""
