"""Who copies whom: starters and followers of texts, company of watch-listed accounts, and copies in changed wordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.operators.lookups import attach_count
from coordscope.operators.quantiles import grouped_percentiles
from coordscope.operators.stats import splittable


def copy_starters(typed: DataFrame) -> DataFrame:
    """``(author_hash, started, followed, followers, median_delay_sec)`` of real authors with a text that others posted too.

    All authors with the earliest time of a text start it, the others follow. Posts without a text or a readable time are
    left out. ``followers`` adds up the followers of all started texts.
    """
    posts = typed.where(P.is_real_author("author_hash") & F.col("ts").isNotNull()).select(
        X.text_hash("original_text").alias("text_hash"), "author_hash", F.unix_micros("ts").alias("us"))
    firsts = posts.where("text_hash <> ''").groupBy("text_hash", "author_hash").agg(F.min("us").alias("us"))
    moments = firsts.groupBy("text_hash", "us").agg(F.count("*").alias("n"))
    starts = (moments.groupBy("text_hash").agg(F.min(F.struct("us", "n")).alias("first"), F.sum("n").alias("authors"))
              .where("authors >= 2").select("text_hash", F.col("first.us").alias("start"), (F.col("authors") - F.col("first.n")).alias("later")))
    shared = artifacts.settle(
        firsts.join(splittable(starts), "text_hash").select("author_hash", "later", ((F.col("us") - F.col("start")) / 1e6).alias("delay")),
        "copied-texts")
    follows = F.col("delay") > 0
    sums = shared.groupBy("author_hash").agg(
        F.count_if(~follows).alias("started"), F.count_if(follows).alias("followed"),
        F.sum(F.when(follows, 0).otherwise(F.col("later"))).alias("followers"))
    delays = grouped_percentiles(shared.where(follows), "author_hash", "delay", [0.5])
    return sums.join(delays, "author_hash", "left").select(
        "author_hash", "started", "followed", "followers", F.col("q")[0].alias("median_delay_sec"))


def listed_authors(authors: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The rows of ``authors`` whose hash starts with a watch-listed prefix, trimmed and in any case.

    Each author is looked up by its first characters, once for every length of prefix. A blank prefix is the start of every
    hash; a null one matches nothing.
    """
    prefixes = watchlist.select(F.lower(X.strip_ws("author_prefix")).alias("prefix")).where("prefix is not null").distinct()
    lengths = sorted(r[0] for r in prefixes.select(F.length("prefix")).distinct().collect())
    if not lengths:
        return authors.limit(0)
    heads = F.array(*[F.substring(F.lower("author_hash"), 1, n) for n in lengths])
    found = authors.select("author_hash", F.explode(F.array_distinct(heads)).alias("prefix")).join(prefixes, "prefix", "left_semi")
    return found.select("author_hash").distinct()


def watchlist_candidates(typed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``(author_hash, posts, shared_posts, shared_texts, listed_authors)`` of real authors who post the texts of watch-listed ones.

    The listed authors of a text travel as bitmaps of their numbers, so a text that very many accounts share costs each of
    them one row per 32,768 listed authors instead of one per listed author.
    """
    spark = typed.sparkSession
    texts = artifacts.settle(
        typed.where(P.is_real_author("author_hash")).groupBy("author_hash", X.text_hash("original_text").alias("text_hash"))
        .agg(F.count("*").alias("posts")), "author-texts")
    listed = artifacts.settle(listed_authors(texts.select("author_hash").distinct(), watchlist)
                              .withColumn("number", F.monotonically_increasing_id()), "listed-authors")
    small = F.broadcast(listed) if artifacts.is_small(spark, listed) else listed
    number = F.col("number")
    theirs = (texts.where("text_hash <> ''").join(small, "author_hash")
              .groupBy("text_hash", F.bitmap_bucket_number(number).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("listed")))
    others = texts.join(small, "author_hash", "left_anti")
    shared = others.where("text_hash <> ''").join(splittable(theirs), "text_hash")
    company = (shared.groupBy("author_hash", "bucket").agg(F.bitmap_or_agg("listed").alias("listed"))
               .groupBy("author_hash").agg(F.sum(F.bitmap_count("listed")).alias("listed_authors")))
    copied = (others.join(splittable(theirs.select("text_hash").distinct()), "text_hash", "left_semi")
              .groupBy("author_hash").agg(F.sum("posts").alias("shared_posts"), F.count("*").alias("shared_texts")))
    posts = others.groupBy("author_hash").agg(F.sum("posts").alias("posts"))
    return posts.join(copied, "author_hash").join(company, "author_hash").select(
        "author_hash", "posts", "shared_posts", "shared_texts", "listed_authors")


def core_text(text: Column | str) -> Column:
    """The words of a text in lower case, without tags, mentions, punctuation and symbols, joined by one space."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(text, X.WS + "+"), lambda w: ~w.startswith("#") & ~w.startswith("@"))
    bare = F.transform(words, lambda w: F.regexp_replace(w, r"[\p{P}\p{S}]+", ""))
    return F.lower(F.array_join(F.filter(bare, lambda w: w.rlike(r"[\p{L}\p{N}]")), " "))


def varied_copies(typed: DataFrame, dup: DataFrame) -> DataFrame:
    """``(core_text, wordings, posts, authors, missed_posts)`` of texts that two or more real authors posted in different wordings.

    ``missed_posts`` have a wording that only one account used, so the lookup of exact copies ``dup`` doesn't hold it.
    Hashes stand for the texts until the result is known.
    """
    cores = typed.where(P.is_real_author("author_hash") & F.col("original_text").isNotNull()).select(
        core_text("original_text").alias("core_text"), X.text_hash("original_text").alias("wording"), "author_hash"
    ).where("core_text <> ''").withColumn("core", F.md5("core_text"))
    used = cores.groupBy("core", "wording", "author_hash").agg(F.count("*").alias("posts"))
    counted = attach_count(used, dup, "wording", "text_hash", "cross_author_dup_count", typed.sparkSession)
    found = artifacts.settle(
        counted.groupBy("core").agg(
            F.countDistinct("wording").alias("wordings"), F.sum("posts").alias("posts"), F.countDistinct("author_hash").alias("authors"),
            F.sum(F.when(F.col("cross_author_dup_count") == 0, F.col("posts")).otherwise(0)).alias("missed_posts"))
        .where("authors >= 2 and wordings >= 2"), "varied-copies")
    small = F.broadcast(found) if artifacts.is_small(typed.sparkSession, found) else splittable(found)
    texts = cores.select("core", "core_text").join(small, "core", "left_semi").groupBy("core").agg(F.min("core_text").alias("core_text"))
    return texts.join(found, "core").select("core_text", "wordings", "posts", "authors", "missed_posts")
