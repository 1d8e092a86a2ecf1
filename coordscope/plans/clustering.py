"""Density clusters of posts, their reports, and cluster labels for new texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.operators import clusters as C
from coordscope.operators import density as D
from coordscope.operators import inference as INF
from coordscope.operators import scaling as SC
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables

# Count features log-transformed before the clustering scaler.
CLUSTER_LOG1P = ["text_len", "kw_count", "cross_author_dup_count", "kw_fingerprint_shared"]


def _scaled(df: DataFrame, scaler: dict, key: str) -> DataFrame:
    prepared = SC.prepare_matrix(df, C.CLUSTER_FEATURES, CLUSTER_LOG1P, [key])
    return SC.apply_robust_scaler(prepared, scaler, C.CLUSTER_FEATURES, [key])


def cluster_model(spark: SparkSession, folder: str, rebuild: bool = False) -> tuple[dict, DataFrame]:
    """Fit (or reuse) the clustering scaler and the fitted cell table."""
    t = PostTables(spark, folder)
    pf = t.post_features
    prepared = SC.prepare_matrix(pf, C.CLUSTER_FEATURES, CLUSTER_LOG1P, ["post_id"])
    scaler_df = artifacts.build_or_reuse(
        spark, t.base("cluster_scaler"), lambda: SC.fit_robust_scaler(spark, prepared, C.CLUSTER_FEATURES), rebuild)
    scaler = SC.scaler_values(scaler_df)

    def fit_cells():
        post_cells = D.cells(_scaled(pf, scaler, "post_id"), C.CLUSTER_FEATURES)
        return D.fit(spark, post_cells, len(C.CLUSTER_FEATURES), pf.count())

    table = artifacts.build_or_reuse(spark, t.base("density_cells"), fit_cells, rebuild)
    return scaler, table


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted cell table: cell, weight, dense flag, cluster id and strength."""
    return cluster_model(spark, folder)[1]


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster id (-1 noise) and membership strength of every post."""
    t = PostTables(spark, folder)
    scaler, table = cluster_model(spark, folder)
    post_cells = D.cells(_scaled(t.post_features, scaler, "post_id"), C.CLUSTER_FEATURES)
    return D.assign(post_cells, table)


def post_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with cluster, strength, organic score, language, domain and the nine features (written once)."""
    t = PostTables(spark, folder)

    def build() -> DataFrame:
        scores = TR.post_scores(spark, folder).select("post_id", "organic_score")
        return (
            t.post_features.select("post_id", "author_hash", "language", "domain", *C.CLUSTER_FEATURES)
            .join(cluster_assign(spark, folder), "post_id")
            .join(scores, "post_id")
            .select("post_id", "author_hash", "cluster", "cluster_prob", "organic_score", "language", "domain",
                    *C.CLUSTER_FEATURES)
        )

    return artifacts.build_or_reuse(spark, t.base("clustered_posts"), build)


def post_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean scores and features, and top shares of each fitted cluster, lowest mean score first.

    Written once as parquet and CSV.
    """
    t = PostTables(spark, folder)
    summary = artifacts.build_or_reuse(spark, t.base("post_cluster_summary"),
                                       lambda: C.cluster_summary(post_clusters(spark, folder)))
    if artifacts.latest_version(spark, t.base("post_cluster_summary_csv")) is None:
        # CSV has no map type: the two top-share maps are written as JSON objects there.
        flat = summary.withColumn("top_languages", F.to_json("top_languages")).withColumn("top_domains", F.to_json("top_domains"))
        artifacts.write_csv(flat, t.base("post_cluster_summary_csv"))
    return summary.orderBy("mean_organic_score", "cluster")


def manipulation_map(spark: SparkSession, folder: str, below: float = 0.75) -> DataFrame:
    """``(language, domain, posts, mean_organic_score, suspicious_posts)`` of every pair that occurs (written once).

    Suspicious posts belong to a cluster whose mean score is under ``below``. Posts without a language or a domain are left out.
    """
    def build() -> DataFrame:
        suspicious = post_cluster_summary(spark, folder).where((F.col("cluster") >= 0) & (F.col("mean_organic_score") < below)).select(
            "cluster", F.lit(True).alias("suspicious"))
        return (post_clusters(spark, folder).where("language is not null and domain is not null")
                .join(F.broadcast(suspicious), "cluster", "left").groupBy("language", "domain")
                .agg(F.count("*").alias("posts"), F.avg("organic_score").alias("mean_organic_score"),
                     F.count("suspicious").alias("suspicious_posts")))

    return artifacts.build_or_reuse(spark, PostTables(spark, folder).base(f"manipulation_map_{below}"), build)


def place_texts(spark: SparkSession, folder: str, feats: DataFrame) -> DataFrame:
    """``(text_id, cluster_id, is_manipulation_cluster, cluster_mean_organic)`` of texts with their features.

    Uses the written clusters and fails if there are none. A manipulation cluster is a real one whose mean
    score is below the median of all clusters' means, noise included. Noise has no mean.
    """
    t = PostTables(spark, folder)
    parts = [artifacts.latest_version(spark, t.base(n)) for n in ("cluster_scaler", "density_cells", "post_cluster_summary")]
    if None in parts:
        raise FileNotFoundError("the post clusters are missing; fit them first (post_cluster_summary)")
    scaler, table, summary = (spark.read.parquet(p) for p in parts)
    as_post = feats.select(
        "text_id", "text_len", "kw_count", "kw_density",
        F.lit(0.0).alias("sentiment"), F.lit(0).alias("sentiment_extreme"), "is_duplicate",
        F.lit(0).alias("has_author"), "cross_author_dup_count", "kw_fingerprint_shared")
    new_cells = D.cells(_scaled(as_post, SC.scaler_values(scaler), "text_id"), C.CLUSTER_FEATURES, key="text_id")
    placed = D.place(new_cells, table, len(C.CLUSTER_FEATURES))
    middle = summary.agg(F.median("mean_organic_score")).first()[0]  # one row per cluster
    info = summary.where("cluster >= 0").select(
        "cluster", F.round("mean_organic_score", 3).alias("cluster_mean_organic"),
        (F.col("mean_organic_score") < F.lit(middle)).alias("is_manipulation_cluster"))
    return placed.join(F.broadcast(info), "cluster", "left").select(
        "text_id", F.col("cluster").alias("cluster_id"),
        F.coalesce("is_manipulation_cluster", F.lit(False)).alias("is_manipulation_cluster"), "cluster_mean_organic")


def text_cluster_label(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each submitted text, whether it is a manipulation cluster, and its mean score."""
    t = PostTables(spark, folder)
    post_cluster_summary(spark, folder)
    return place_texts(spark, folder, INF.text_features(spark, INF.texts_of(t.incoming), t.dup, t.kw))


def text_origins(spark: SparkSession, folder: str) -> DataFrame:
    """``(text_id, cluster_id, post_count, top_languages, top_domains)`` of each submitted text.

    The last three describe the posts of the text's cluster and are null for noise. The clusters are fitted
    only if none are stored yet.
    """
    t = PostTables(spark, folder)
    about = post_cluster_summary(spark, folder).where("cluster >= 0").select(
        F.col("cluster").alias("cluster_id"), "post_count", "top_languages", "top_domains")
    placed = place_texts(spark, folder, INF.text_features(spark, INF.texts_of(t.incoming), t.dup, t.kw))
    return placed.select("text_id", "cluster_id").join(F.broadcast(about), "cluster_id", "left").select(
        "text_id", "cluster_id", "post_count", "top_languages", "top_domains")
