"""Cluster-level reports: summary, categories, over-representation and language x domain maps.

Every function takes a *clustered* post frame: one row per post with ``post_id``, ``cluster``
(-1 is noise), ``organic_score``, ``language``, ``domain`` and feature columns where named.
Cluster-level tables are tiny (one row per cluster), so they are computed by aggregation and
joined back by broadcast after their size is checked.
"""

from __future__ import annotations

from statistics import median

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordscope.operators.stats import dbl
from coordscope.session import checkpoint_dir

CLUSTER_FEATURES = [
    "text_len",
    "kw_count",
    "kw_density",
    "sentiment",
    "sentiment_extreme",
    "is_duplicate",
    "has_author",
    "cross_author_dup_count",
    "kw_fingerprint_shared",
]

CATEGORIES = ["Manipulation", "Grey", "Organic"]
SUSPICIOUS = ["Manipulation", "Grey"]
MANIPULATION_BELOW = 0.50
GREY_BELOW = 0.75
TOP_SHARES = 5
OVERREP_TOP = 20
MAP_TOP = 15

# Clusters per fitted model stay far below this; a cluster table is broadcast only under it.
MAX_BROADCAST_CLUSTERS = 100_000


def _small(df: DataFrame) -> DataFrame:
    """A per-cluster table, computed once (reliable checkpoint) and broadcast while its row count
    is under ``MAX_BROADCAST_CLUSTERS``: the count reads the checkpoint, not the posts again."""
    checkpoint_dir(df.sparkSession)
    done = df.checkpoint(eager=True)
    return F.broadcast(done) if done.count() <= MAX_BROADCAST_CLUSTERS else done


def category_of(cluster: Column, mean_score: Column) -> Column:
    return (
        F.when(cluster == -1, "Noise")
        .when(mean_score < MANIPULATION_BELOW, "Manipulation")
        .when(mean_score < GREY_BELOW, "Grey")
        .otherwise("Organic")
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """``(cluster, posts, cluster_mean_score, category)``, one row per cluster."""
    return (
        clustered.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("cluster_mean_score"))
        .withColumn("category", category_of(F.col("cluster"), F.col("cluster_mean_score")))
    )


def with_category(clustered: DataFrame) -> DataFrame:
    """Add ``cluster_mean_score`` and ``category``; clusters unknown to the summary are Noise."""
    means = _small(cluster_means(clustered).select("cluster", "cluster_mean_score", "category"))
    return clustered.join(means, "cluster", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("Noise"))
    )


def is_suspicious(category: Column) -> Column:
    return category.isin(*SUSPICIOUS)


def _top_shares(clustered: DataFrame, column: str, k: int) -> DataFrame:
    """Per cluster: map of the ``k`` most frequent non-null values to their share (ties by value)."""
    counts = clustered.where(F.col(column).isNotNull()).groupBy("cluster", column).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("cluster").agg(F.sum("n").alias("total"))
    # The rank window stands alone so Spark keeps only k rows per cluster and task before the
    # shuffle; the totals come from their own (one row per cluster) aggregation.
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc(column)))
    ranked = (counts.withColumn("rk", rank).where(F.col("rk") <= k)
              .join(totals, "cluster").withColumn("share", F.col("n") / F.col("total")))
    return (
        ranked
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("rk", F.col(column).alias("key"), "share"))).alias("e"))
        .select("cluster", F.map_from_entries(F.transform("e", lambda x: F.struct(x["key"], x["share"]))).alias(
            f"top_{column}s" if not column.endswith("s") else f"top_{column}"))
    )


def cluster_summary(clustered: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Per cluster: count, mean score, mean of each feature, top-5 language and domain shares."""
    base = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg("organic_score").alias("mean_organic_score"),
        *[F.avg(dbl(c)).alias(f"mean_{c}") for c in features],
    )
    langs = _top_shares(clustered, "language", TOP_SHARES)
    doms = _top_shares(clustered, "domain", TOP_SHARES)
    return (
        base.join(langs, "cluster", "left")
        .join(doms, "cluster", "left")
        .select(
            F.col("cluster").cast("int").alias("cluster"),
            (F.col("cluster") == -1).alias("is_noise"),
            "post_count",
            "mean_organic_score",
            *[f"mean_{c}" for c in features],
            "top_languages",
            "top_domains",
        )
    )


def category_counts(categorized: DataFrame) -> DataFrame:
    total = F.sum("posts").over(Window.partitionBy())
    counts = categorized.groupBy("category").agg(F.count(F.lit(1)).alias("posts"))
    return counts.select("category", "posts", (100.0 * F.col("posts") / total).alias("pct"))


def _long_means(df: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    wide = df.groupBy(group).agg(*[F.avg(dbl(c)).alias(c) for c in features])
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in features])
    return wide.select(group, F.explode(items).alias("x")).select(group, "x.*")


def category_profile(categorized: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Mean of each feature per category and its z-score across the category means."""
    means = _long_means(categorized, "category", features)
    w = Window.partitionBy("feature")
    m = F.avg("mean").over(w)
    s = F.coalesce(F.stddev_samp("mean").over(w), F.lit(0.0))
    return means.select("category", "feature", "mean", ((F.col("mean") - m) / (s + 1e-9)).alias("z"))


def category_radar(categorized: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Post-weighted means per category over real clusters, divided by the largest category value.

    Weighting cluster means by cluster size equals the plain mean over the category's posts.
    """
    means = _long_means(categorized.where(F.col("cluster") >= 0), "category", features).withColumnRenamed(
        "mean", "weighted"
    )
    top = F.max("weighted").over(Window.partitionBy("feature"))
    return means.select(
        "category", "feature", "weighted", F.when(top > 0, F.col("weighted") / top).otherwise(F.lit(0.0)).alias("value")
    )


def _shares(df: DataFrame, column: str) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0]
    return counts.withColumn("share", F.col("n") / F.lit(total).cast("double"))


def overrepresentation(categorized: DataFrame, column: str, top: int = OVERREP_TOP) -> DataFrame:
    """Values over-represented among suspicious posts: share there / share overall, top 20."""
    manip = _shares(categorized.where(is_suspicious(F.col("category"))), column)
    base = _shares(categorized, column)
    top_m = manip.orderBy(F.desc("n"), F.asc(column)).limit(top).select(column)
    top_b = base.orderBy(F.desc("n"), F.asc(column)).limit(top).select(column)
    cands = top_m.union(top_b).distinct()
    joined = (
        cands.join(manip.select(column, F.col("share").alias("manip_share")), column, "left")
        .join(base.select(column, F.col("share").alias("base_share")), column, "left")
        .select(
            F.col(column).alias("value"),
            F.coalesce("manip_share", F.lit(0.0)).alias("manip_share"),
            F.coalesce("base_share", F.lit(1e-9)).alias("base_share"),
        )
        .withColumn("ratio", F.round(F.col("manip_share") / F.col("base_share"), 3))
    )
    best = joined.orderBy(F.desc("ratio"), F.asc("value")).limit(top)
    w = Window.orderBy(F.desc("ratio"), F.asc("value"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "value", "manip_share", "base_share", "ratio")


def _leading(df: DataFrame, column: str, k: int) -> list:
    rows = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(column)).limit(k)
    return [r[column] for r in rows.collect()]


def _grid(df: DataFrame, languages: list, domains: list) -> DataFrame:
    """All (language, domain) pairs of two short lists, built by exploding literal arrays."""
    spark = df.sparkSession
    lang = F.explode(F.array(*[F.lit(v) for v in languages])) if languages else None
    dom = F.explode(F.array(*[F.lit(v) for v in domains])) if domains else None
    if lang is None or dom is None:
        return spark.createDataFrame([], "language string, domain string")
    return spark.range(1).select(lang.alias("language")).select("language", dom.alias("domain"))


def manip_map(categorized: DataFrame, k: int = MAP_TOP) -> DataFrame:
    """Suspicious post counts on the grid of the 15 leading languages x 15 leading domains."""
    sus = categorized.where(is_suspicious(F.col("category")) & F.col("language").isNotNull() & F.col("domain").isNotNull())
    langs, doms = _leading(sus, "language", k), _leading(sus, "domain", k)
    counts = (
        sus.where(F.col("language").isin(langs) & F.col("domain").isin(doms))
        .groupBy("language", "domain").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = _grid(categorized, langs, doms)
    return grid.join(F.broadcast(counts), ["language", "domain"], "left").select(
        "language", "domain", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def manip_map_ratio(categorized: DataFrame, k: int = MAP_TOP) -> DataFrame:
    """Suspicious / (all + 1) on the same grid, rounded to 3 places."""
    sus = categorized.where(is_suspicious(F.col("category")) & F.col("language").isNotNull() & F.col("domain").isNotNull())
    langs, doms = _leading(sus, "language", k), _leading(sus, "domain", k)
    cell = F.col("language").isin(langs) & F.col("domain").isin(doms)
    counts = (
        categorized.where(cell)
        .groupBy("language", "domain")
        .agg(F.sum(F.when(is_suspicious(F.col("category")), 1).otherwise(0)).alias("manip"),
             F.count(F.lit(1)).alias("base"))
    )
    grid = _grid(categorized, langs, doms)
    out = grid.join(F.broadcast(counts), ["language", "domain"], "left").select(
        "language", "domain",
        F.coalesce("manip", F.lit(0)).cast("bigint").alias("manip"),
        F.coalesce("base", F.lit(0)).cast("bigint").alias("base"),
    )
    return out.withColumn("manip_share", F.round(F.col("manip") / (F.col("base") + 1), 3))


def mean_score_map(clustered: DataFrame) -> DataFrame:
    return (
        clustered.where(F.col("language").isNotNull() & F.col("domain").isNotNull())
        .groupBy("language", "domain")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("mean_score"))
    )


def manipulation_clusters(clustered: DataFrame) -> DataFrame:
    """Real clusters whose mean score is below the median of all cluster means (noise included)."""
    # Computed once: a mean summed again in another order can differ from itself in the last digit.
    means = [(int(r["cluster"]), int(r["posts"]), r["cluster_mean_score"])
             for r in cluster_means(clustered).select("cluster", "posts", "cluster_mean_score").dropna().collect()]
    middle = median(m for _, _, m in means) if means else 0.0
    return clustered.sparkSession.createDataFrame([m for m in means if m[0] >= 0 and m[2] < middle],
                                                  "cluster int, posts bigint, mean_score double")
