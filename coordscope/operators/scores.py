"""Analyses of post organic scores: author means, lowest lists, percentiles, thresholds, rank
correlation with features, bucketed means, within-author consistency and set overlaps.

Every function takes a *scored* post frame: one row per post with at least ``post_id``,
``author_hash`` and ``organic_score`` (plus feature columns where named).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.functions import posts as P
from coordscope.functions.text import strip_ws
from coordscope.operators import ranks
from coordscope.operators.authors import AUTHOR_FEATURES
from coordscope.operators.stats import dbl, percentiles, splittable

SCORE_PERCENTILES = [0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]
SWEEP_THRESHOLDS = [0.05, 0.10, 0.15, 0.20, 0.30]
DUP_BUCKET_EDGES = [0, 1, 2, 5, 10, 50, 100]
TOP_BOTS = 1000

# Means are ordered after rounding to this many places, so that authors whose means are equal up
# to floating-point summation order tie and are ordered by hash.
ORDER_PLACES = 12
TOP_POSTS = 20
# A watch list is broadcast to the author scan only while it holds at most this many prefixes.
MAX_BROADCAST_PREFIXES = 100_000
MIN_POSTS_CONSISTENCY = 5
INCONSISTENT_STD = 0.2


def author_means(scored: DataFrame) -> DataFrame:
    """``(author_hash, posts, mean_organic_score)`` over real authors."""
    return (
        scored.where(P.is_real_author("author_hash"))
        .groupBy("author_hash")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("mean_organic_score"))
    )


def author_scores(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Mean organic score per real author with the six author features, lowest first."""
    feats = features.select("author_hash", *[F.col(c).cast("double").alias(c) for c in AUTHOR_FEATURES])
    return (
        author_means(scored)
        .join(feats, "author_hash", "left")
        .select("author_hash", "mean_organic_score", *AUTHOR_FEATURES)
        .orderBy("mean_organic_score", "author_hash")
    )


def author_score_table(scored: DataFrame, features: DataFrame) -> DataFrame:
    """Per real author: posts, mean, lowest and highest organic score, and the six author features."""
    feats = features.select("author_hash", *[F.col(c).cast("double").alias(c) for c in AUTHOR_FEATURES])
    totals = scored.where(P.is_real_author("author_hash")).groupBy("author_hash").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("mean_organic_score"),
        F.min("organic_score").alias("min_score"), F.max("organic_score").alias("max_score"))
    return totals.join(feats, "author_hash", "left").select(
        "author_hash", "posts", "mean_organic_score", "min_score", "max_score", *AUTHOR_FEATURES)


def spot_check(posts: DataFrame, scored: DataFrame, author_table: DataFrame, k: int = 50) -> DataFrame:
    """All posts of the ``k`` authors with the lowest mean score (ties by hash), for reading by a person.

    ``author_table`` must be a written table, so that its means are the same each time they are read.
    """
    order = ["mean_organic_score", "author_hash"]
    top = author_table.select(*order).orderBy(*order).limit(k)
    top = F.broadcast(top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    texts = posts.join(top.select("author_hash"), "author_hash", "left_semi").select("post_id", "ts", "url", "original_text")
    return scored.select("post_id", "author_hash", "organic_score").join(top, "author_hash").join(texts, "post_id").select(
        "rank", "author_hash", "mean_organic_score", "post_id", "organic_score", "ts", "url", "original_text")


def top_bots(author_table: DataFrame, k: int = TOP_BOTS) -> DataFrame:
    """The ``k`` authors with the lowest mean score (ties by hash), ranked 1..k."""
    key = F.round("mean_organic_score", ORDER_PLACES)
    top = author_table.select("author_hash", "mean_organic_score").orderBy(key, "author_hash").limit(k)
    w = Window.orderBy(key, "author_hash")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "author_hash", "mean_organic_score")


def score_percentiles(scored: DataFrame) -> DataFrame:
    probs = [p / 100.0 for p in SCORE_PERCENTILES]
    q = percentiles(scored, ["organic_score"], probs)["organic_score"]
    row = scored.agg(F.avg("organic_score").alias("mean"), F.stddev_samp("organic_score").alias("std"))
    items = [F.struct(F.lit(f"p{p}").alias("stat"), F.lit(v).cast("double").alias("value"))
             for p, v in zip(SCORE_PERCENTILES, q)]
    items += [F.struct(F.lit("mean").alias("stat"), F.col("mean").alias("value")),
              F.struct(F.lit("std").alias("stat"), F.col("std").alias("value"))]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Posts and real authors (by mean score) below each threshold, with percents."""
    posts = scored.agg(F.count(F.lit(1)).alias("n"),
                       *[F.sum(F.when(F.col("organic_score") < t, 1).otherwise(0)).alias(f"p{i}")
                         for i, t in enumerate(thresholds)])
    authors = author_means(scored).agg(F.count(F.lit(1)).alias("m"),
                                       *[F.sum(F.when(F.col("mean_organic_score") < t, 1).otherwise(0)).alias(f"a{i}")
                                         for i, t in enumerate(thresholds)])
    p, a = posts.first(), authors.first()
    rows = []
    for i, t in enumerate(thresholds):
        pb, ab = int(p[f"p{i}"] or 0), int(a[f"a{i}"] or 0)
        rows.append((float(t), pb, 100.0 * pb / p["n"] if p["n"] else None, ab, 100.0 * ab / a["m"] if a["m"] else None))
    return scored.sparkSession.createDataFrame(
        rows, "threshold double, posts_below bigint, posts_pct double, authors_below bigint, authors_pct double"
    )


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def spearman_vs_score(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Spearman rho (average ranks for ties) of each feature with the score, p-value, direction.

    The posts are joined to the ranks of their scores once. From then on a feature is a table of its distinct values, each with
    its number of posts and the sum of their score ranks, which is all that the correlation needs.
    """
    scored = scored.where("organic_score is not null")
    score = scored.groupBy(dbl("organic_score").alias("score")).agg(F.count("*").alias("n")).withColumn("all", F.lit(0))
    score = ranks.average_ranks(score, "all", "score", "n").select("score", "n", F.col("avg_rank").alias("ry")).checkpoint(eager=True)
    total = score.agg(F.sum("n")).first()[0] or 0
    middle = (total + 1) / 2
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), dbl(c).alias("value")) for c in features])
    values = (scored.select(dbl("organic_score").alias("score"), pairs.alias("pairs")).join(splittable(score), "score")
              .select(F.explode("pairs").alias("p"), "ry").groupBy("p.feature", "p.value")
              .agg(F.count("*").alias("n"), F.sum(F.col("ry") - middle).alias("dy")))
    dx = F.col("avg_rank") - middle
    stats = (ranks.average_ranks(values, "feature", "value", "n").groupBy("feature")
             .agg(F.sum(dx * F.col("dy")).alias("xy"), F.sum(F.col("n") * dx * dx).alias("xx"), F.sum("n").alias("n")).collect())
    yy = score.agg(F.sum(F.col("n") * (F.col("ry") - middle) ** 2)).first()[0]
    by_feature = {s["feature"]: s for s in stats}
    rows = []
    for f in features:
        s = by_feature.get(f)
        rho = p = None
        if s is not None and s["xx"] and yy:
            rho = max(-1.0, min(1.0, s["xy"] / math.sqrt(s["xx"] * yy)))
            n = s["n"]
            if n > 2:
                t = math.inf if abs(rho) >= 1.0 else rho * math.sqrt((n - 2) / (1.0 - rho * rho))
                p = t_two_sided_p(t, n - 2)
        direction = None if rho is None else ("negative" if rho < -0.05 else "positive" if rho > 0.05 else "none")
        rows.append((f, rho, p, direction))
    return scored.sparkSession.createDataFrame(rows, "feature string, rho double, p_value double, direction string")


def bucketed_mean(scored: DataFrame, column: str = "cross_author_dup_count",
                  edges: Sequence[int] = DUP_BUCKET_EDGES) -> DataFrame:
    """Mean score per left-closed bucket of ``column``; the last bucket ends at max + 1."""
    top = scored.agg(F.max(column)).first()[0]
    if top is None:
        return scored.sparkSession.createDataFrame([], "lower bigint, upper bigint, posts bigint, mean_score double")
    bounds = list(edges) + [int(top) + 1]
    lower = F.lit(None).cast("bigint")
    upper = F.lit(None).cast("bigint")
    x = F.col(column)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        lower = F.when((x >= lo) & (x < hi), F.lit(lo)).otherwise(lower)
        upper = F.when((x >= lo) & (x < hi), F.lit(hi)).otherwise(upper)
    b = scored.select(lower.cast("bigint").alias("lower"), upper.cast("bigint").alias("upper"), "organic_score")
    return (
        b.where(F.col("lower").isNotNull())
        .groupBy("lower", "upper")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("mean_score"))
    )


def author_consistency(scored: DataFrame, min_posts: int = MIN_POSTS_CONSISTENCY,
                       limit: float = INCONSISTENT_STD) -> DataFrame:
    df = (
        scored.where(P.is_real_author("author_hash"))
        .groupBy("author_hash")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("organic_score").alias("mean_score"),
             F.coalesce(F.stddev_samp("organic_score"), F.lit(0.0)).alias("std_score"))
        .where(F.col("posts") >= min_posts)
    )
    return df.withColumn("inconsistent", F.col("std_score") > limit)


def top_vs_rest(author_table: DataFrame, k: int = TOP_BOTS) -> DataFrame:
    """Mean of each author feature in the ``k`` lowest-scoring authors and in all others.

    The table is read twice, so it is written first; otherwise all posts would be summed up once for each time.
    """
    author_table = settle(author_table.select("author_hash", "mean_organic_score", *AUTHOR_FEATURES), "author-table")
    top = author_table.select("author_hash", "mean_organic_score").orderBy(
        F.round("mean_organic_score", ORDER_PLACES), "author_hash").limit(k)
    flagged = author_table.join(F.broadcast(top.select("author_hash", F.lit(True).alias("__top"))), "author_hash", "left")
    is_top = F.coalesce(F.col("__top"), F.lit(False))
    row = flagged.agg(
        *[F.avg(F.when(is_top, dbl(c))).alias(f"{c}__t") for c in AUTHOR_FEATURES],
        *[F.avg(F.when(~is_top, dbl(c))).alias(f"{c}__r") for c in AUTHOR_FEATURES],
    )
    items = [
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__t").alias("top_mean"), F.col(f"{c}__r").alias("rest_mean"),
                 F.when(F.col(f"{c}__r") != 0, F.col(f"{c}__t") / F.col(f"{c}__r")).alias("ratio"))
        for c in AUTHOR_FEATURES
    ]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def author_rank(author_table: DataFrame, author: str) -> DataFrame:
    """Where one author's mean score stands: authors at or below it and their percent."""
    me = author_table.where(F.col("author_hash") == author).select("mean_organic_score").first()
    schema = "author_hash string, mean_score double, at_or_below bigint, percent double"
    if me is None:
        return author_table.sparkSession.createDataFrame([], schema)
    mine = me[0]
    # Rounded, since equal means summed in another order can differ in the last digit.
    below = F.round("mean_organic_score", ORDER_PLACES) <= F.round(F.lit(mine), ORDER_PLACES)
    row = author_table.agg(F.count(F.lit(1)).alias("n"), F.count_if(below).alias("k")).first()
    return author_table.sparkSession.createDataFrame(
        [(author, float(mine), int(row["k"]), 100.0 * row["k"] / row["n"])], schema
    )


def top_posts(scored: DataFrame, k: int = TOP_POSTS) -> DataFrame:
    top = scored.select("post_id", "author_hash", "original_text", "organic_score") \
        .orderBy("organic_score", "post_id").limit(k)
    w = Window.orderBy("organic_score", "post_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "post_id", "author_hash",
                      "original_text", "organic_score")


def topk_overlap(a: DataFrame, b: DataFrame, frac: float = 0.05) -> DataFrame:
    """Overlap of the ``floor(frac * n)`` lowest posts under two scores (ties by post_id).

    ``a`` and ``b`` hold ``(post_id, organic_score)`` for the same posts. The lowest sets are cut
    by exact global rank, so they may be arbitrarily large.
    """
    n = a.count()
    k = int(math.floor(frac * n))
    la = ranks.lowest(a.select("post_id", "organic_score"), k, ["organic_score", "post_id"]).select("post_id")
    lb = ranks.lowest(b.select("post_id", "organic_score"), k, ["organic_score", "post_id"]).select("post_id")
    inter = la.join(lb, "post_id").count()
    union = 2 * k - inter
    return a.sparkSession.createDataFrame(
        [(k, inter, union, inter / union if union else 0.0)],
        "k bigint, intersection bigint, union_size bigint, jaccard double",
    )


def author_lookup(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watch-listed prefixes (trimmed, case-insensitive) matched against real author hashes.

    The watch list is broadcast while it holds at most ``MAX_BROADCAST_PREFIXES`` rows; each author is matched by its first
    characters for every distinct prefix length, so there is no pairing of all authors with all
    prefixes. A blank prefix is the start of every hash; a null one matches nothing.
    """
    prefixes = watchlist.select("watch_id", F.lower(strip_ws("author_prefix")).alias("author_prefix"))
    lengths = [r[0] for r in prefixes.select(F.length("author_prefix")).distinct().collect() if r[0] is not None]
    stats = (
        scored.where(P.is_real_author("author_hash"))
        .groupBy("author_hash")
        .agg(F.count(F.lit(1)).alias("posts"), F.min("organic_score").alias("min_score"),
             F.max("organic_score").alias("max_score"), F.avg("organic_score").alias("mean_score"))
    )
    keys = F.array(*[F.struct(F.lit(n).alias("len"), F.substring(F.lower("author_hash"), 1, n).alias("head"))
                     for n in sorted(lengths)]) if lengths else F.array().cast("array<struct<len:int,head:string>>")
    heads = (stats.select("*", F.explode(keys).alias("k")).where(F.length("k.head") == F.col("k.len"))
             .select("*", "k.head").drop("k"))
    small = prefixes.count() <= MAX_BROADCAST_PREFIXES
    return heads.join(F.broadcast(prefixes) if small else prefixes, heads["head"] == prefixes["author_prefix"]).select(
        "watch_id", "author_prefix", "author_hash", "posts", "min_score", "max_score", "mean_score"
    )

