"""Per-author behaviour features.

Input is the typed post table (one row per post). Only real authors take part. Each feature is
an aggregation keyed by ``author_hash``; Spark combines partial aggregates on the map side, so a
very active account costs one partial row per map task, not one row per post.

Two features need order or sets and are planned so that no author's posts end up in one task:

* shortest gap: posts are bucketed by (author, minute). Gaps inside a bucket come from a window
  over that bucket only; gaps across buckets come from the first and last post of neighbouring
  non-empty buckets. Together they are exactly the gaps between consecutive posts.
* keyword-set similarity: at most 50 sets per author (the smallest MD5 of ``post_id``) are kept
  by a ``row_number() <= 50`` filter, which Spark turns into a per-task group limit before the
  shuffle; the 50 x 49 / 2 pair similarities are then computed inside the JVM by higher-order
  array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.operators import lookups
from coordscope.operators.quantiles import grouped_percentiles
from coordscope.operators.stats import percentiles

AUTHOR_FEATURES = [
    "author_posts_per_day",
    "author_min_interval_sec",
    "author_sentiment_std",
    "author_unique_themes",
    "author_duplicate_ratio",
    "author_mean_jaccard",
]

# Posts per author used for the keyword-set similarity.
JACCARD_CAP = 50

# Width of the time buckets that split an author's timeline (microseconds).
GAP_BUCKET_MICROS = 60 * 1_000_000


def real_author_posts(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("has_author") == 1)


def _rate_columns(ts: str = "ts"):
    return [
        F.count(F.lit(1)).alias("posts"),
        F.min(F.unix_micros(F.col(ts))).alias("__min_us"),
        F.max(F.unix_micros(F.col(ts))).alias("__max_us"),
    ]


def _posts_per_day():
    span_days = F.coalesce((F.col("__max_us") - F.col("__min_us")) / 1e6, F.lit(0.0)) / P.SECONDS_PER_DAY
    return F.col("posts") / (span_days + 1.0)


def posts_per_day(typed: DataFrame) -> DataFrame:
    """``(author_hash, posts, author_posts_per_day)``: posts over the active span in fractional days."""
    return (
        real_author_posts(typed)
        .groupBy("author_hash")
        .agg(*_rate_columns())
        .select("author_hash", "posts", _posts_per_day().alias("author_posts_per_day"))
    )


def _bucketed_times(typed: DataFrame) -> DataFrame:
    return (
        real_author_posts(typed)
        .where(F.col("ts").isNotNull())
        .select("author_hash", F.unix_micros("ts").alias("us"))
        .withColumn("bucket", F.floor(F.col("us") / GAP_BUCKET_MICROS))
    )


def post_gaps(typed: DataFrame) -> DataFrame:
    """``(author_hash, gap_sec)``: every gap between consecutive timed posts of each real author."""
    t = _bucketed_times(typed)
    inside = Window.partitionBy("author_hash", "bucket").orderBy("us")
    within = t.select(
        "author_hash", "bucket", "us", (F.col("us") - F.lag("us").over(inside)).alias("gap")
    )
    buckets = t.groupBy("author_hash", "bucket").agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    across = buckets.select(
        "author_hash",
        (F.col("lo") - F.lag("hi").over(Window.partitionBy("author_hash").orderBy("bucket"))).alias("gap"),
    )
    gaps = within.select("author_hash", "gap").unionByName(across)
    return gaps.where(F.col("gap").isNotNull()).select("author_hash", (F.col("gap") / 1e6).alias("gap_sec"))


def min_interval(typed: DataFrame) -> DataFrame:
    """``(author_hash, author_min_interval_sec)``; 86400 for fewer than two timed posts."""
    t = _bucketed_times(typed)
    inside = Window.partitionBy("author_hash", "bucket").orderBy("us")
    per_bucket = (
        t.withColumn("gap", F.col("us") - F.lag("us").over(inside))
        .groupBy("author_hash", "bucket")
        .agg(F.min("gap").alias("in_gap"), F.min("us").alias("lo"), F.max("us").alias("hi"))
    )
    across = Window.partitionBy("author_hash").orderBy("bucket")
    gaps = (
        per_bucket.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(across))
        .groupBy("author_hash")
        .agg(F.least(F.min("in_gap"), F.min("cross_gap")).alias("gap"))
    )
    authors = real_author_posts(typed).select("author_hash").distinct()
    return authors.join(gaps, "author_hash", "left").select(
        "author_hash",
        F.coalesce(F.col("gap") / 1e6, F.lit(P.NO_GAP_SECONDS)).alias("author_min_interval_sec"),
    )


def _sentiment_std():
    s = P.sentiment_filled("sentiment").cast("double")
    return F.coalesce(F.stddev_samp(s), F.lit(0.0))


def sentiment_std(typed: DataFrame) -> DataFrame:
    """``(author_hash, author_sentiment_std)``: sample std, null read as 0, 0 for one post."""
    return real_author_posts(typed).groupBy("author_hash").agg(_sentiment_std().alias("author_sentiment_std"))


def unique_themes(typed: DataFrame) -> DataFrame:
    return (
        real_author_posts(typed)
        .groupBy("author_hash")
        .agg(F.countDistinct("primary_theme").cast("bigint").alias("author_unique_themes"))
    )


def duplicate_ratio(spark: SparkSession, typed: DataFrame, dup: DataFrame) -> DataFrame:
    """``(author_hash, posts, author_duplicate_ratio)``: share of posts whose text >1 authors share."""
    df = real_author_posts(typed).select("post_id", "author_hash", X.text_hash("original_text").alias("text_hash"))
    df = lookups.attach_count(df, dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    return df.groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.when(F.col("cross_author_dup_count") > 1, 1.0).otherwise(0.0)).alias("author_duplicate_ratio"),
    )


def mean_jaccard(typed: DataFrame, cap: int = JACCARD_CAP) -> DataFrame:
    """``(author_hash, n_sets, author_mean_jaccard)`` over the author's keyword sets.

    Sets are the distinct untrimmed comma parts; null or '' keywords give no set. Authors with
    more than ``cap`` sets use the ``cap`` sets with the smallest hex MD5 of ``post_id`` (as decimal
    text), ties by ``post_id``: a fixed, content-independent choice.
    """
    real = real_author_posts(typed)
    sets = real.select("author_hash", "post_id", X.keyword_set("english_keywords").alias("kw_set")).where(
        F.col("kw_set").isNotNull()
    )
    order = Window.partitionBy("author_hash").orderBy(F.md5(F.col("post_id").cast("string")), "post_id")
    capped = (
        sets.withColumn("__rn", F.row_number().over(order))
        .where(F.col("__rn") <= cap)
        .groupBy("author_hash")
        .agg(F.collect_list("kw_set").alias("sets"))
        .select("author_hash", X.pairwise_mean_jaccard("sets").alias("author_mean_jaccard"))
    )
    counts = real.groupBy("author_hash").agg(
        F.count(F.when(F.col("english_keywords").isNotNull() & (F.col("english_keywords") != ""), 1)).alias(
            "n_sets"
        )
    )
    return counts.join(capped, "author_hash", "left").select(
        "author_hash", "n_sets", F.coalesce("author_mean_jaccard", F.lit(0.0)).alias("author_mean_jaccard")
    )


def author_features(spark: SparkSession, typed: DataFrame, dup: DataFrame) -> DataFrame:
    """The six behaviour features per real author (one row per author)."""
    real = real_author_posts(typed).select("post_id", "author_hash", "ts", "sentiment", "primary_theme",
                                           X.text_hash("original_text").alias("text_hash"))
    real = lookups.attach_count(real, dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    base = real.groupBy("author_hash").agg(
        *_rate_columns(),
        _sentiment_std().alias("author_sentiment_std"),
        F.countDistinct("primary_theme").cast("bigint").alias("author_unique_themes"),
        F.avg(F.when(F.col("cross_author_dup_count") > 1, 1.0).otherwise(0.0)).alias("author_duplicate_ratio"),
    )
    base = base.select(
        "author_hash",
        _posts_per_day().alias("author_posts_per_day"),
        "author_sentiment_std",
        "author_unique_themes",
        "author_duplicate_ratio",
    )
    gaps = min_interval(typed)
    jac = mean_jaccard(typed).select("author_hash", "author_mean_jaccard")
    return base.join(gaps, "author_hash").join(jac, "author_hash").select("author_hash", *AUTHOR_FEATURES)


def join_author_features(posts: DataFrame, features: DataFrame) -> DataFrame:
    """Attach the six author columns to each post; posts without a real author keep nulls.

    Posts without a real author (the most frequent author value) are dealt over all tasks of the join.
    """
    cols = [F.col(c).cast("double").alias(c) for c in AUTHOR_FEATURES]
    feats = features.select(F.col("author_hash").alias("__key"), *cols)
    keyed = posts.withColumn("__key", lookups.join_key(posts, "author_hash", P.is_real_author("author_hash")))
    return keyed.join(feats, "__key", "left").drop("__key")


def author_medians(features: DataFrame) -> dict[str, float]:
    """Interpolated median of each author column over authors (not weighted by posts)."""
    q = percentiles(features, AUTHOR_FEATURES, [0.5])
    return {c: (float(q[c][0]) if q[c][0] is not None else 0.0) for c in AUTHOR_FEATURES}


def impute_author_medians(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace null author columns by the medians over authors; non-null values stay."""
    for c in AUTHOR_FEATURES:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(medians[c]).cast("double")))
    return df


def author_activity(typed: DataFrame) -> DataFrame:
    """Per real author: posts, distinct languages, median gap between posts, distinct themes."""
    base = real_author_posts(typed).groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("language").alias("languages"),
        F.countDistinct("primary_theme").alias("themes"),
    )
    med = grouped_percentiles(post_gaps(typed), "author_hash", "gap_sec", [0.5]).select(
        "author_hash", F.col("q")[0].alias("median_interval_sec"))
    return base.join(med, "author_hash", "left").select(
        "author_hash",
        "posts",
        F.col("languages").cast("bigint"),
        "median_interval_sec",
        F.col("themes").cast("bigint"),
    )


def burst_authors(typed: DataFrame, burst_seconds: float = 1.0, alike: float = 0.5) -> DataFrame:
    """Real authors with a gap under a second, or with keyword sets alike (mean Jaccard > 0.5)."""
    posts = real_author_posts(typed).groupBy("author_hash").agg(F.count(F.lit(1)).alias("posts"))
    gaps = min_interval(typed).withColumnRenamed("author_min_interval_sec", "min_interval_sec")
    jac = mean_jaccard(typed).select("author_hash", F.col("author_mean_jaccard").alias("mean_jaccard"))
    df = posts.join(gaps, "author_hash").join(jac, "author_hash")
    return df.where((F.col("min_interval_sec") < burst_seconds) | (F.col("mean_jaccard") > alike)).select(
        "author_hash",
        "posts",
        "min_interval_sec",
        (F.col("min_interval_sec") < burst_seconds).alias("sub_second"),
        "mean_jaccard",
    )
