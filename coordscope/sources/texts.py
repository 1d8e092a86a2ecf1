"""Texts sent in for scoring: declared schema, text-column detection, CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("text_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("channel", T.StringType(), False),
        T.StructField("content", T.StringType()),
        T.StructField("lang_hint", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("watch_id", T.LongType(), False),
        T.StructField("author_prefix", T.StringType(), False),
        T.StructField("label", T.StringType()),
        T.StructField("added_at", T.TimestampType(), False),
    ]
)

# Names tried, in this order, for the text column of an uploaded batch.
TEXT_COLUMN_CANDIDATES = ["text", "metin", "content", "body", "post", "message", "original_text"]


def read_incoming(spark: SparkSession, path: str) -> DataFrame:
    """The submitted batch with the columns it is stored with, so its text column can be found."""
    return spark.read.parquet(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCHLIST_SCHEMA).parquet(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded CSV batch: header row, quoted fields may hold newlines, all columns strings."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def detect_text_column(df: DataFrame) -> str:
    """The first candidate name present, else the first column of string type."""
    for name in TEXT_COLUMN_CANDIDATES:
        if name in df.columns:
            return name
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            return field.name
    raise ValueError("the batch has no string column to score")


def text_rows(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """``(id, text_column, text)`` rows of a batch, null text read as ''."""
    name = detect_text_column(df)
    cols = [F.col(id_column)] if id_column else []
    return df.select(
        *cols,
        F.lit(name).alias("text_column"),
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text"),
    )


def distinct_texts(df: DataFrame, id_column: str = "text_id") -> DataFrame:
    """One row per submission id (twice-delivered rows are exact copies)."""
    return df.dropDuplicates([id_column])
