"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

A folder holds ``posts.parquet``, ``incoming_texts.parquet`` and ``watchlist.parquet``. Jobs that
the pipeline needs later (lookups, feature tables) write their table and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.operators import authors as A
from coordscope.operators import copying as CP
from coordscope.operators import inference as INF
from coordscope.operators import keywords as KW
from coordscope.operators import lookups
from coordscope.operators import post_features as PF
from coordscope.operators import profiling as PR
from coordscope.operators import scaling as SC
from coordscope.operators import waves as W
from coordscope.plans import clustering as CL
from coordscope.plans import refresh as RF
from coordscope.plans import scoring as SCR
from coordscope.plans import stability as STB
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables
from coordscope.sources import posts as S
from coordscope.sources import texts as TX
from coordscope.streaming import copy_alerts as CA

# ---------------------------------------------------------------- ingest and post-level columns


def ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed post table: declared schema, time and domain parsed, re-delivered rows dropped."""
    return PostTables(spark, folder).typed


def scan_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scan of the stored posts reading only the columns the lookups and features need."""
    return S.scan_posts(spark, PostTables(spark, folder).posts_path)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    df = t.posts
    return df.select("post_id", "ts", (F.col("date").isNotNull() & F.col("ts").isNull()).alias("bad_date"))


def domain_parse(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", "domain")


def has_author(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", "has_author")


def post_text_len(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", X.text_len("original_text").alias("text_len"))


def post_kw_count(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", X.kw_count("english_keywords").alias("kw_count"))


def post_kw_density(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    density = X.kw_count("english_keywords") / (X.text_len("original_text") + 1)
    return df.select("post_id", density.cast("double").alias("kw_density"))


def sentiment_extreme(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select(
        "post_id",
        P.sentiment_filled("sentiment").alias("sentiment"),
        P.sentiment_extreme("sentiment").alias("sentiment_extreme"),
    )


def text_hash(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", X.text_hash("original_text").alias("text_hash"))


def kw_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    df = PostTables(spark, folder).posts
    return df.select("post_id", X.kw_fingerprint("english_keywords").alias("kw_fingerprint"))


# ---------------------------------------------------------------- lookups and joins


def dup_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Write (or reuse) the cross-author duplicate-text lookup."""
    return PostTables(spark, folder).dup


def kw_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Write (or reuse) the cross-author keyword-fingerprint lookup."""
    return PostTables(spark, folder).kw


def refresh_lookups(spark: SparkSession, folder: str, since: str = "2026-03-11 00:00:00") -> DataFrame:
    """Bring both copy lookups up to date with the posts collected since a time, and report what changed."""
    return RF.refresh_lookups(spark, folder, [since])


def join_dup_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    df = t.posts.select("post_id", X.text_hash("original_text").alias("text_hash"))
    df = lookups.attach_count(df, t.dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    return df.select(
        "post_id",
        "text_hash",
        "cross_author_dup_count",
        F.when(F.col("cross_author_dup_count") > 0, 1).otherwise(0).cast("int").alias("is_duplicate"),
    )


def join_kw_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    df = t.posts.select("post_id", X.kw_fingerprint("english_keywords").alias("kw_fingerprint"))
    df = lookups.attach_count(df, t.kw, "kw_fingerprint", "kw_fingerprint", "kw_fingerprint_shared", spark)
    return df.select("post_id", "kw_fingerprint", "kw_fingerprint_shared")


def copied_text_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Real authors who post texts other accounts also post, with the share of such posts."""
    t = PostTables(spark, folder)
    return lookups.copied_text_authors(spark, t.typed, t.dup)


def copy_waves(spark: SparkSession, folder: str) -> DataFrame:
    """When several accounts posted the same text in quick succession."""
    return W.copy_waves(PostTables(spark, folder).typed)


def coordinated_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts linked by posting the same texts within minutes."""
    return W.coordinated_groups(PostTables(spark, folder).typed)


def copy_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the posts as a stream and return an alert per text that more than ten accounts posted."""
    t = PostTables(spark, folder)
    base = artifacts.stream_base(spark, "copy_alerts_by_part", t.posts_path)
    return CA.run_to_end(spark, t.posts_path, f"{base}/sink", f"{base}/checkpoint")


def copy_starters(spark: SparkSession, folder: str) -> DataFrame:
    """Which accounts start copied texts, which pass them on, and how soon."""
    return CP.copy_starters(PostTables(spark, folder).typed)


def watchlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are not on the watch list but post the texts of accounts that are."""
    t = PostTables(spark, folder)
    return CP.watchlist_candidates(t.typed, t.watchlist)


def varied_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that several accounts post in slightly changed wordings."""
    t = PostTables(spark, folder)
    return CP.varied_copies(t.typed, t.dup)


# ---------------------------------------------------------------- author features


def author_posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.posts_per_day(PostTables(spark, folder).typed)


def author_min_interval(spark: SparkSession, folder: str) -> DataFrame:
    return A.min_interval(PostTables(spark, folder).typed)


def author_sentiment_std(spark: SparkSession, folder: str) -> DataFrame:
    return A.sentiment_std(PostTables(spark, folder).typed)


def author_unique_themes(spark: SparkSession, folder: str) -> DataFrame:
    return A.unique_themes(PostTables(spark, folder).typed)


def author_duplicate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    return A.duplicate_ratio(spark, t.typed, t.dup)


def author_mean_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    return A.mean_jaccard(PostTables(spark, folder).typed)


def author_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write (or reuse) the six-feature author table."""
    return PostTables(spark, folder).author_features


def join_author_features(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    posts = t.typed.select("post_id", "author_hash")
    return A.join_author_features(posts, t.author_features).select("post_id", "author_hash", *A.AUTHOR_FEATURES)


def impute_author_medians(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    medians = t.medians
    posts = t.typed.select("post_id", "author_hash")
    df = A.impute_author_medians(A.join_author_features(posts, t.author_features), medians)
    extra = [F.lit(medians[c]).cast("double").alias(f"median_{c}") for c in A.AUTHOR_FEATURES]
    return df.select("post_id", *A.AUTHOR_FEATURES, *extra)


def post_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write (or reuse) the 15-feature post table."""
    return PostTables(spark, folder).post_features


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    return A.author_activity(PostTables(spark, folder).typed)


def burst_authors(spark: SparkSession, folder: str) -> DataFrame:
    return A.burst_authors(PostTables(spark, folder).typed)


# ---------------------------------------------------------------- table and feature profiles


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns of the stored post table with their types, row and post-id counts."""
    stored = spark.read.parquet(PostTables(spark, folder).posts_path)
    return PR.table_profile(spark, stored, S.REQUIRED_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PR.null_profile(spark.read.parquet(PostTables(spark, folder).posts_path))


def sample_posts(spark: SparkSession, folder: str, frac: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable hash sample of about ``frac`` of the distinct posts."""
    # Copies share their post_id, so sampling first de-duplicates only the sampled rows.
    sampled = PR.hash_sample(PostTables(spark, folder).raw, frac, seed)
    return S.distinct_posts(sampled).select(*S.STORED_COLUMNS)


def known_authors(spark: SparkSession, folder: str, min_posts: int = 3) -> DataFrame:
    posts = PostTables(spark, folder).posts
    return PR.known_authors(posts, min_posts).select(*S.STORED_COLUMNS)


def detect_text_column(spark: SparkSession, folder: str) -> DataFrame:
    """The text column of the submitted batch, its texts with nulls as ''."""
    return TX.text_rows(PostTables(spark, folder).incoming, "text_id")


def eda_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = PostTables(spark, folder)
    return PR.eda_summary(spark, t.typed, t.dup)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    return PR.quality_checks(PostTables(spark, folder).post_features)


def feature_describe(spark: SparkSession, folder: str) -> DataFrame:
    return PR.describe(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    binary = ["sentiment_extreme", "is_duplicate", "has_author"]
    columns = binary + ["language", "main_emotion", "primary_theme", "domain"]
    return PR.value_counts(PostTables(spark, folder).post_features, columns)


def histogram(spark: SparkSession, folder: str, bins: int = 60, clip: bool = False) -> DataFrame:
    return PR.histogram(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES, bins, clip)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return PR.iqr_outliers(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES)


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return PR.pearson_matrix(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES)


def high_corr_pairs(spark: SparkSession, folder: str) -> DataFrame:
    matrix = PR.pearson_matrix(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES)
    return PR.high_corr_pairs(matrix, PF.PROFILED_FEATURES)


def vif(spark: SparkSession, folder: str) -> DataFrame:
    return PR.vif(PostTables(spark, folder).post_features, PF.PROFILED_FEATURES)


# ---------------------------------------------------------------- feature matrix


def clean_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return SC.clean_matrix(PostTables(spark, folder).post_features, PF.ALL_FEATURES)


def log1p_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return SC.prepare_matrix(PostTables(spark, folder).post_features, PF.ALL_FEATURES)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale every feature by median and IQR; the fitted scaler is written as a table."""
    t = PostTables(spark, folder)
    matrix = SC.prepare_matrix(t.post_features, PF.ALL_FEATURES)
    scaler = artifacts.build_or_reuse(
        spark, t.base("robust_scaler"), lambda: SC.fit_robust_scaler(spark, matrix, PF.ALL_FEATURES)
    )
    return SC.apply_robust_scaler(matrix, SC.scaler_values(scaler), PF.ALL_FEATURES)


# ---------------------------------------------------------------- new texts


def extract_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Token-rule keywords of each submitted text."""
    texts = INF.texts_of(PostTables(spark, folder).incoming)
    kws = X.extract_keywords("text")
    return texts.select("text_id", kws.alias("keywords"), F.size(kws).cast("bigint").alias("kw_count"))


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    """The six text-scorer features of each submitted text, with lookups built over the posts."""
    t = PostTables(spark, folder)
    feats = INF.text_features(spark, INF.texts_of(t.incoming), t.dup, t.kw)
    return feats.select("text_id", *INF.TEXT_FEATURES)


# ---------------------------------------------------------------- models


def post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Isolation-forest organic score per post (writes post, author and lowest-author tables)."""
    return TR.post_scores(spark, folder)


def iforest_trees(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted 300-tree forest of the post scorer as a node table."""
    return TR.forest_nodes(spark, folder)


def iforest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw isolation score of every post under the fitted forest."""
    return TR.forest_raw_scores(spark, folder)


def inference_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or reuse) the six-feature text scorer; its scaler, forest size and clip bounds."""
    return SCR.inference_model(spark, folder)


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the submitted texts in one batch, after fitting the text scorer if it is new to these posts."""
    SCR.inference_model(spark, folder)
    return SCR.score_batch(spark, folder)


def score_batch_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Score the submitted texts and place each in the post clusters, after fitting what is new to these posts."""
    SCR.inference_model(spark, folder)
    CL.post_cluster_summary(spark, folder)
    return SCR.score_batch(spark, folder, with_clusters=True)


def score_new_posts(spark: SparkSession, folder: str, since: str = "2026-03-11 00:00:00") -> DataFrame:
    """Score posts collected from ``since`` on, after fitting the post scorer on the earlier ones if it is new."""
    TR.post_model(spark, folder, until=since)
    return SCR.score_new_posts(spark, folder, since)


def feature_drift(spark: SparkSession, folder: str, since: str = "2026-03-11 00:00:00") -> DataFrame:
    """Day by day, how far the features of posts collected from ``since`` on have moved from the earlier posts."""
    return SCR.feature_drift(spark, folder, since)


def explain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature lowers the score of every post found manipulative, after fitting the scorer if it is new."""
    TR.post_scores(spark, folder)
    return SCR.explain_flags(spark, folder)


def author_scores_model(spark: SparkSession, folder: str) -> DataFrame:
    """Real authors with their mean organic score and features, lowest first."""
    return TR.author_scores_model(spark, folder)


def spot_check(spark: SparkSession, folder: str) -> DataFrame:
    """All posts of the 50 lowest-scoring real authors."""
    return TR.spot_check(spark, folder)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the submitted texts as a stream; returns the sink table."""
    return SCR.score_stream(spark, folder)


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit density clusters on the nine scaled post features; the fitted cell table."""
    return CL.density_clusters(spark, folder)


def cluster_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster id or -1 and membership strength of every post."""
    return CL.cluster_assign(spark, folder)


def post_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clustered posts with their organic score (written table)."""
    return CL.post_clusters(spark, folder)


def post_cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fitted cluster: size, mean score, feature means, top languages and domains."""
    return CL.post_cluster_summary(spark, folder)


def manipulation_map(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, mean score and suspicious posts of every language and platform."""
    return CL.manipulation_map(spark, folder)


def text_cluster_label(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted cluster of each submitted text with its manipulation flag and mean score."""
    return CL.text_cluster_label(spark, folder)


def text_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Where posts like each submitted text appear: leading languages and platforms of its cluster."""
    return CL.text_origins(spark, folder)


def seed_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How much the lowest 5% of posts changes when the forest seed changes."""
    return STB.seed_stability(spark, folder)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score change when each feature is replaced by its median."""
    return STB.feature_importance(spark, folder)


def keyword_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best statistical single-word keywords of each submitted text."""
    return KW.keyword_scores(INF.texts_of(PostTables(spark, folder).incoming))


def distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best keywords of each submitted text without nearly identical spellings."""
    return KW.distinct_keywords(INF.texts_of(PostTables(spark, folder).incoming))
