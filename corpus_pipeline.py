"""Turn raw documents into packed training sequences: language identification, cleaning, deduplication and packing.

Each stage takes the Spark session, the previous stage's output and the folder of the input tables. All stages except
the last return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cohortmill.llm import language, line_quality, packing, simhash
from cohortmill.llm.queries import PACKED_END_ID, SEQUENCE_TOKENS, WORD_VOCABULARY
from cohortmill.llm.vocabulary import load_vocabulary
from cohortmill.runtime import materialize_as_parquet
from cohortmill.sources.parquet import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language."""
    return language.filter_identified(docs, language.train(docs))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules, and recompute `n_chars` if present."""
    cleaned_df = line_quality.filter_and_clean(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack the documents, returning each chunk's packed token ids, checksum and position.

    Use `packing.assemble_sequences` to concatenate the chunks into sequences.
    """
    chunks = packing.chunk_documents(
        docs, load_vocabulary(WORD_VOCABULARY), SEQUENCE_TOKENS, PACKED_END_ID
    )
    return packing.pack(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared folder."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_as_parquet(stage(spark, df, sf_dir), name)
    return df
