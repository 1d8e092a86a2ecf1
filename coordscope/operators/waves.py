"""Waves of copying: the same text posted by several accounts in quick succession.

The posts of one text belong to one wave while each follows the one before within ``gap`` seconds.
Time is cut into slots of that length. Posts of a text in one slot are always in the same wave, so
they are summed up first, and waves are found over slots: a text has at most one row per slot, however
often it was posted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.operators.components import components
from coordscope.operators.stats import splittable

GAP_SECONDS = 300


def wave_members(typed: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """``(text_hash, wave, author_hash, domain, last, posts)``: who took part in each wave, lone authors included.

    ``wave`` is the time of its first post and ``last`` that of the member's last one in a slot, both in microseconds.
    Posts without a real author, a text or a readable time are left out.
    """
    width = gap * 1_000_000
    posts = typed.where(P.is_real_author("author_hash") & F.col("ts").isNotNull()).select(
        X.text_hash("original_text").alias("text_hash"), "author_hash", "domain", F.unix_micros("ts").alias("us"))
    parts = posts.where("text_hash <> ''").groupBy(
        "text_hash", F.floor(F.col("us") / width).alias("slot"), "author_hash", "domain").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count("*").alias("posts"))
    slots = parts.groupBy("text_hash", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("text_hash").orderBy("slot")
    before = F.lag("last").over(by_time)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before > width), F.col("first")))
    waves = starts.select("text_hash", "slot", F.last("start", ignorenulls=True).over(by_time).alias("wave"))
    return parts.join(splittable(waves), ["text_hash", "slot"]).select(
        "text_hash", "wave", "author_hash", "domain", "last", "posts")


def copy_waves(typed: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per wave with at least two authors: its span, posts, authors and platform domains."""
    return (
        wave_members(typed, gap).groupBy("text_hash", "wave")
        .agg(F.max("last").alias("last"), F.sum("posts").alias("posts"),
             F.countDistinct("author_hash").alias("authors"), F.countDistinct("domain").alias("domains"))
        .where("authors >= 2")
        .select("text_hash", F.timestamp_micros("wave").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
                "posts", "authors", "domains")
    )


def coordinated_groups(typed: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Authors who share a wave, directly or through others: group (its smallest author), size and number of waves."""
    members = wave_members(typed, gap).select("text_hash", "wave", "author_hash").distinct()
    # A link of each author to the smallest one of the wave connects all of them.
    lead = members.groupBy("text_hash", "wave").agg(F.min("author_hash").alias("lead"), F.count("*").alias("authors"))
    shared = members.join(splittable(lead.where("authors >= 2")), ["text_hash", "wave"])
    groups = components(shared.select(F.col("author_hash").alias("a"), F.col("lead").alias("b")))
    waves = shared.groupBy("author_hash").agg(F.count("*").alias("waves"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        groups.join(splittable(sizes), "component").withColumnRenamed("node", "author_hash").join(waves, "author_hash")
        .select("author_hash", F.col("component").alias("group_id"), "group_size", "waves")
    )
