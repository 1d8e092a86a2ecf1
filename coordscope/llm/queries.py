"""The corpus operators applied to the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.llm import contamination as C
from coordscope.llm import exact_dedup, language, line_templates, packing, passages, quality, simhash, token_counts, toxicity, warc
from coordscope.llm.common import fold_of, read_table

TOKENIZER_DIR = "TOKENIZER_DIR"  # environment variable that names the folder of vocabulary files


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies: SimHash fingerprint and smallest linked document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    vocabulary = os.path.join(os.environ[TOKENIZER_DIR], "byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary, limit=1024).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out for checking."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ[TOKENIZER_DIR], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), vocabulary, capacity=2048)
    return packing.pack(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, make them seekable, and read every record back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), least_bytes=0)
    records = warc.read_records(warc.normalise(spark, archives))
    return records.select(warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_of("refers_to").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of ten-word passages of the benchmark, and of which items."""
    found = C.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=10)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines whose template recurs in ten or more documents, or in two if they are long."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out for checking.

    If the others name no language, every document is ``und``.
    """
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    known = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = language.NOTHING_LEARNED if known.isEmpty() else language.fit_languages(known)
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the labels is held out for checking."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 13 words or more from earlier documents, and what is left without them."""
    left = passages.drop_repeated_passages(read_table(spark, folder, "documents"), size=13)
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
