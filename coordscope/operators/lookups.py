"""Cross-author copy lookups and the joins that attach their counts to posts.

``dup_lookup``: per exact post text (MD5), the number of distinct authors who posted it.
``kw_lookup``: the same per keyword fingerprint. Only keys shared by two or more authors are kept,
so both tables stay small next to the post table. The distinct count is planned by Spark as an
aggregation on (key, author) followed by a count per key, so a text copied by a huge number of
accounts is spread over many tasks before it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.functions import posts as P
from coordscope.functions import text as X


def dup_lookup(posts: DataFrame) -> DataFrame:
    """``(text_hash, cross_author_dup_count)`` for texts posted by at least two authors.

    Rows with null or '' author are left out; the SHA-1 of '' counts as an author here.
    Repeated rows change nothing, so no de-duplication is needed.
    """
    return (
        posts.where(P.counts_as_author("author_hash"))
        .select(X.text_hash("original_text").alias("text_hash"), "author_hash")
        .where(F.col("text_hash") != "")
        .groupBy("text_hash")
        .agg(F.countDistinct("author_hash").alias("cross_author_dup_count"))
        .where(F.col("cross_author_dup_count") >= 2)
    )


def kw_lookup(posts: DataFrame) -> DataFrame:
    """``(kw_fingerprint, kw_fingerprint_shared)`` for fingerprints used by at least two authors."""
    return (
        posts.where(P.counts_as_author("author_hash"))
        .select(X.kw_fingerprint("english_keywords").alias("kw_fingerprint"), "author_hash")
        .where(F.col("kw_fingerprint") != "")
        .groupBy("kw_fingerprint")
        .agg(F.countDistinct("author_hash").alias("kw_fingerprint_shared"))
        .where(F.col("kw_fingerprint_shared") >= 2)
    )


def join_key(df: DataFrame, key: str, matchable: Column) -> Column:
    """``key`` for a shuffle join of ``df``, with the rows that can't match dealt over all tasks.

    Such rows often share the most frequent value ('' or null). They get a digest of their own
    columns instead, marked so that it equals no hash.
    """
    return F.when(matchable, F.col(key)).otherwise(F.concat(F.lit("~"), F.xxhash64(*df.columns).cast("string")))


def attach_count(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, count: str,
                 spark: SparkSession | None = None) -> DataFrame:
    """Left-join a lookup count onto ``df`` by ``key``; a missing key gives 0.

    A lookup whose files are small is broadcast (no shuffle of ``df``). Otherwise ``df`` is shuffled with
    all its columns, so select only those that are needed before.
    """
    renamed = lookup.select(F.col(lookup_key).alias("__lk"), F.col(count).alias("__cnt"))
    if spark is not None and artifacts.is_small(spark, lookup):
        joined = df.join(F.broadcast(renamed), F.col(key) == F.col("__lk"), "left")
    else:
        keyed = df.withColumn("__key", join_key(df, key, F.col(key) != ""))
        joined = keyed.join(renamed, F.col("__key") == F.col("__lk"), "left").drop("__key")
    return joined.withColumn(count, F.coalesce(F.col("__cnt"), F.lit(0)).cast("bigint")).drop("__lk", "__cnt")


def copied_text_authors(spark: SparkSession, typed: DataFrame, dup: DataFrame) -> DataFrame:
    """Real authors with at least one post whose exact text another account also posted.

    ``posts``, ``copied_posts``, ``copied_ratio`` and the largest number of authors sharing one of
    their copied texts (``max_sharing``).
    """
    df = typed.where(F.col("has_author") == 1).select(
        "post_id", "author_hash", X.text_hash("original_text").alias("text_hash"))
    df = attach_count(df, dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    copied = F.col("cross_author_dup_count") > 0
    return (
        df.groupBy("author_hash")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.when(copied, 1).otherwise(0)).cast("bigint").alias("copied_posts"),
            F.max(F.when(copied, F.col("cross_author_dup_count"))).alias("max_sharing"),
        )
        .where(F.col("copied_posts") > 0)
        .select(
            "author_hash",
            "posts",
            "copied_posts",
            (F.col("copied_posts") / F.col("posts")).alias("copied_ratio"),
            "max_sharing",
        )
    )
