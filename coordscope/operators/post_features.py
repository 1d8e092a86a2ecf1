"""The 15-feature post table: nine post features, two copy counts and six author features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.operators import authors as A
from coordscope.operators import lookups

POST_FEATURES = [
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

ALL_FEATURES = POST_FEATURES + A.AUTHOR_FEATURES

# Features described, profiled and correlated: the author keyword-set similarity is left out,
# since its value for authors with more than 50 keyword sets depends on which 50 are used.
PROFILED_FEATURES = [f for f in ALL_FEATURES if f != "author_mean_jaccard"]

ID_COLUMNS = ["post_id", "author_hash", "ts", "language", "domain", "main_emotion", "primary_theme"]


def post_level_features(spark: SparkSession, typed: DataFrame, dup: DataFrame, kw: DataFrame,
                        keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """The nine post features and the columns in ``keep`` of each post of the typed table."""
    # Texts and keyword lists end here: the joins only carry their lengths and hashes.
    df = typed.withColumn("__parts", X.keyword_parts("english_keywords")).select(
        *keep,
        X.text_len("original_text").alias("text_len"),
        F.size("__parts").cast("bigint").alias("kw_count"),
        P.sentiment_filled("sentiment").alias("sentiment"),
        P.sentiment_extreme("sentiment").alias("sentiment_extreme"),
        "has_author",
        X.text_hash("original_text").alias("text_hash"),
        X.fingerprint_of(F.col("__parts")).alias("kw_fingerprint"),
    )
    df = lookups.attach_count(df, dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    df = lookups.attach_count(df, kw, "kw_fingerprint", "kw_fingerprint", "kw_fingerprint_shared", spark)
    return df.select(
        *keep,
        "text_len",
        "kw_count",
        (F.col("kw_count") / (F.col("text_len") + 1)).cast("double").alias("kw_density"),
        "sentiment",
        "sentiment_extreme",
        F.when(F.col("cross_author_dup_count") > 0, 1).otherwise(0).cast("int").alias("is_duplicate"),
        "has_author",
        "cross_author_dup_count",
        "kw_fingerprint_shared",
    )


def post_features(spark: SparkSession, typed: DataFrame, dup: DataFrame, kw: DataFrame,
                  features: DataFrame, medians: dict[str, float] | None = None) -> DataFrame:
    """Post features joined with author features; unmatched posts get the medians over authors.

    With ``medians`` None (scoring new data) missing author columns become 0.
    """
    posts = post_level_features(spark, typed, dup, kw)
    joined = A.join_author_features(posts, features)
    if medians is None:
        medians = {c: 0.0 for c in A.AUTHOR_FEATURES}
    joined = A.impute_author_medians(joined, medians)
    return joined.select(*ID_COLUMNS, *ALL_FEATURES)
