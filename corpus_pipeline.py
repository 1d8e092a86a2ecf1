"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept. All but the last return documents with their columns
unchanged: low-quality texts go, then exact copies, near copies, and texts that hold passages of the
benchmark. The last places the tokens of what is left in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.llm import contamination, exact_dedup, packing, quality, simhash
from coordscope.llm.common import new_folder, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches 0.7, by a classifier fitted on the labelled ones."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")), threshold=0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints over four-word shingles link within four bits."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"), size=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequence and offset of each piece of a document, in sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, vocabulary, capacity=2048)
    return packing.pack(pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
