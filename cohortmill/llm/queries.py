"""Predefined jobs with production parameters. Each takes a SparkSession and a directory of Parquet tables.

Jobs return digests instead of large outputs, which is enough to compare two runs or two implementations row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    substring_index,
)

from cohortmill.llm import (
    bpe,
    language,
    line_quality,
    neighbours,
    packing,
    simhash,
    warc,
)
from cohortmill.llm.token_counts import count_tokens
from cohortmill.llm.token_store import TokenStore
from cohortmill.llm.vocabulary import load_vocabulary, pack_ids
from cohortmill.runtime import new_workspace
from cohortmill.sources.parquet import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_LIMIT = 1024
STORED_END_ID = 0
PACKED_END_ID = 1
SEQUENCE_TOKENS = 4096

# DuckDB SQL equivalents of `archive_round_trip` and the base metrics of `quality_assessments`.
ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""
TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a new cache by default."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    counts = count_tokens(
        docs, vocabulary, cache or new_workspace(spark, "token-counts")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    store = TokenStore(spark, new_workspace(spark, "token-store"))
    store.write(
        read_table(spark, data_dir, "documents"),
        load_vocabulary(BYTE_VOCABULARY),
        STORED_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32(pack_ids(col("ids"))).alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the token count and SHA-256 digests of both results."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary(WORD_VOCABULARY)
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the third marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 3 == 1)
    predictions = language.predict(docs, language.train(docs.filter(~col("held_out"))))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and the checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(WORD_VOCABULARY)
    pieces = packing.chunk_documents(docs, vocabulary, SEQUENCE_TOKENS, PACKED_END_ID)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each record's type and the payload it contains or references."""
    archive_dir = new_workspace(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    digest = coalesce(sha2("payload", 256), substring_index("payload_digest", ":", -1))
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the number of characters cleaning removes, and whether it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assessments = line_quality.assess(read_table(spark, data_dir, "documents"))
    return assessments.select("doc_id", *metric_cols, "kept", "removed_chars")
