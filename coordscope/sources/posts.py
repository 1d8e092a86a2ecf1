"""The post table: declared schema, typed load, de-duplication of re-delivered rows.

The collector delivers some posts twice; the copies are equal in every column, so one row per
``post_id`` is kept. Aggregating whole posts sorts and shuffles all of their texts. So the ids are counted
first, and only posts that came more than once are aggregated; all others stay where they are. Within each
map task a repeated post becomes one row, however often it is there. The result is written and read by
all jobs (see ``coordscope.plans.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coordscope.artifacts import is_small, settle
from coordscope.functions import posts as P

# Posts whose files total at most this many bytes are aggregated whole, which also deals them over all tasks.
WHOLE_BYTES = 32 << 20
# The ids of repeated posts are sent to all tasks up to this many bytes.
REPEATED_BYTES = 16 << 20

RAW_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), False),
        T.StructField("original_text", T.StringType()),
        T.StructField("english_keywords", T.StringType()),
        T.StructField("sentiment", T.FloatType()),
        T.StructField("main_emotion", T.StringType()),
        T.StructField("primary_theme", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("author_hash", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
)

# Columns a post table must have for the feature jobs.
REQUIRED_COLUMNS = [
    "post_id",
    "original_text",
    "english_keywords",
    "sentiment",
    "main_emotion",
    "primary_theme",
    "language",
    "url",
    "author_hash",
    "date",
]

STORED_COLUMNS = REQUIRED_COLUMNS

TYPED_COLUMNS = [
    "post_id",
    "original_text",
    "english_keywords",
    "sentiment",
    "main_emotion",
    "primary_theme",
    "language",
    "url",
    "author_hash",
    "ts",
    "domain",
    "has_author",
    "ingested_at",
]


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Raw posts with the declared schema (never inferred)."""
    return spark.read.schema(RAW_POSTS_SCHEMA).parquet(path)


# Columns the copy lookups and the post-level features read from the stored posts.
SCAN_COLUMNS = ["post_id", "original_text", "english_keywords", "sentiment", "author_hash"]


def scan_posts(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] = tuple(SCAN_COLUMNS)) -> DataFrame:
    """The stored posts, typed by the declared schema, with only ``columns`` read from the files.

    Rows are as stored (re-delivered copies included); the reader skips every other column.
    """
    return read_posts(spark, path).select(*columns)


def distinct_posts(raw: DataFrame, metrics: Observation | None = None, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """One row per post_id (re-delivered copies are equal, so any one of them is kept).

    ``metrics`` observes the stored rows (see ``ingest_metrics``) when the result is read.
    """
    spark, key = raw.sparkSession, ["post_id"]
    stored = raw.observe(metrics, *ingest_metrics()) if metrics else raw
    if is_small(spark, raw, whole_bytes):
        return stored.dropDuplicates(key)
    repeated = settle(raw.groupBy("post_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("post_id").alias("__id")), "repeated-posts")
    if not is_small(spark, repeated, REPEATED_BYTES):
        return stored.dropDuplicates(key)
    listed = F.col("post_id").eqNullSafe(F.col("__id"))
    again = raw.join(F.broadcast(repeated), listed, "left_semi").dropDuplicates(key)
    return stored.join(F.broadcast(repeated), listed, "left_anti").unionByName(again)


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add ``ts`` (lenient UTC parse of ``date``), ``domain`` and ``has_author``."""
    return (
        df.withColumn("ts", P.parse_timestamp("date"))
        .withColumn("domain", P.domain("url"))
        .withColumn("has_author", P.has_author("author_hash"))
    )


def typed_posts(raw: DataFrame, metrics: Observation | None = None) -> DataFrame:
    """One row per post: the typed columns (time and domain parsed, author flagged) and the text of the date."""
    return with_typed_columns(distinct_posts(raw, metrics)).select(*TYPED_COLUMNS, "date")


def ingest_metrics() -> list:
    """Metrics of the stored rows for ``DataFrame.observe``: rows, and dates present but unreadable."""
    bad = F.col("date").isNotNull() & P.parse_timestamp("date").isNull()
    return [F.count(F.lit(1)).alias("stored_rows"), F.sum(F.when(bad, 1).otherwise(0)).alias("bad_dates")]
