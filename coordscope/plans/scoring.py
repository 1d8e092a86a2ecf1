"""Scoring new texts with the six-feature text model, in batch.

``score_texts`` is one DataFrame transformation (features -> scaler -> forest -> clip bounds ->
verdict -> reasons), used unchanged by the batch job and by the stream in
``coordscope.streaming.score_stream``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coordscope import artifacts
from coordscope.operators import iforest as IF
from coordscope.operators import inference as INF
from coordscope.operators import post_features as PF
from coordscope.operators import scaling as SC
from coordscope.operators.authors import AUTHOR_FEATURES
from coordscope.operators.drift import feature_drift as drift
from coordscope.plans import clustering as CL
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables
from coordscope.sources import texts as TX

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = [
    "text_id", "text", "organic_score", "verdict", "signals", "text_len", "kw_count", "kw_density",
    "cross_author_dup_count", "kw_fingerprint_shared", "is_duplicate",
    "cluster_id", "is_manipulation_cluster", "cluster_mean_organic",
]

_EMPTY_DUP = "text_hash string, cross_author_dup_count bigint"
_EMPTY_KW = "kw_fingerprint string, kw_fingerprint_shared bigint"


def require_model(model: TR.ForestModel | None) -> TR.ForestModel:
    if model is None:
        raise FileNotFoundError("the scoring model is missing; fit it first")
    return model


def lookups_or_empty(spark: SparkSession, dup: DataFrame | None, kw: DataFrame | None):
    """The copy lookups, or empty ones (all counts 0) with a warning when they are missing."""
    if dup is None:
        log.warning("duplicate-text lookup missing: copy counts of new texts are 0")
        dup = spark.createDataFrame([], _EMPTY_DUP)
    if kw is None:
        log.warning("keyword-fingerprint lookup missing: fingerprint counts of new texts are 0")
        kw = spark.createDataFrame([], _EMPTY_KW)
    return dup, kw


def score_texts(spark: SparkSession, texts: DataFrame, model: TR.ForestModel | None,
                dup: DataFrame | None, kw: DataFrame | None, clusters: DataFrame | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Score ``(text_id, text, keep...)`` rows: score, verdict, reasons, features, cluster fields.

    ``clusters`` optionally gives ``(text_id, cluster_id, is_manipulation_cluster,
    cluster_mean_organic)``; without it the three fields are null.
    """
    model = require_model(model)
    dup, kw = lookups_or_empty(spark, dup, kw)
    feats = INF.text_features(spark, texts, dup, kw)
    carry = ["text", *keep, *INF.TEXT_FEATURES]
    scored = model.score(feats, "text_id", carry)
    scored = scored.withColumn("verdict", INF.verdict(F.col("organic_score")))
    scored = scored.withColumn("signals", INF.signals_text(INF.signals(F.col("verdict"))))
    scored = scored.withColumn("organic_score", F.round("organic_score", 4))
    if clusters is not None:
        scored = scored.join(clusters, "text_id", "left")
    else:
        scored = (scored.withColumn("cluster_id", F.lit(None).cast(T.IntegerType()))
                  .withColumn("is_manipulation_cluster", F.lit(None).cast(T.BooleanType()))
                  .withColumn("cluster_mean_organic", F.lit(None).cast(T.DoubleType())))
    return scored.select(*PREDICTION_COLUMNS[:1], *keep, *PREDICTION_COLUMNS[1:])


def inference_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or reuse) the text scorer; one row per feature with its scaler values and the bounds."""
    model = TR.text_model(spark, folder)
    rows = [(f, model.scaler[f][0], model.scaler[f][1], f in model.log_features, model.lo, model.hi)
            for f in model.features]
    shape = model.forest.agg(F.count(F.lit(1)).alias("trees"), F.max("psi").alias("psi")).first()
    rows = [(*r, int(shape["trees"]), int(shape["psi"])) for r in rows]
    return spark.createDataFrame(
        rows, "feature string, center double, scale double, log1p boolean, clip_lo double, clip_hi double, "
              "trees bigint, psi bigint")


def score_batch(spark: SparkSession, folder: str, with_clusters: bool = False) -> DataFrame:
    """Score the folder's submitted texts; predictions are also written as CSV with header.

    Uses the text model fitted by ``inference_model`` and fails if there is none. ``with_clusters`` also
    places each text in the written post clusters; without it the cluster fields are null.
    """
    t = PostTables(spark, folder)
    model = require_model(TR.load_text_model(spark, folder))
    texts = INF.texts_of(t.incoming)
    clusters = CL.place_texts(spark, folder, INF.text_features(spark, texts, t.dup, t.kw)) if with_clusters else None
    return _written(score_texts(spark, texts, model, t.dup, t.kw, clusters), t, "predictions")


def _written(predictions: DataFrame, t: PostTables, name: str) -> DataFrame:
    """Write predictions as Parquet and CSV, and read them back."""
    written = t.spark.read.parquet(artifacts.write_table(predictions, t.base(name)))
    log.info("predictions written to %s", artifacts.write_csv(written, t.base(f"{name}_csv")))
    return written


def score_csv(spark: SparkSession, folder: str, csv: str, text_column: str | None = None,
              id_column: str | None = None) -> DataFrame:
    """Score an uploaded CSV file against the folder's posts, one row per record; written as CSV with header.

    The text column is ``text_column``, else found by name, else the first text column. ``text_id`` is the whole
    number in ``id_column``, else numbers the records. Uses the text model fitted by ``inference_model`` and
    fails if there is none.
    """
    t = PostTables(spark, folder)
    model = require_model(TR.load_text_model(spark, folder))
    upload = TX.read_text_csv(spark, csv)
    number = F.col(id_column).cast("bigint") if id_column else F.monotonically_increasing_id()
    rows = upload.select(number.alias("text_id"),
                         F.coalesce(text_column or TX.detect_text_column(upload), F.lit("")).alias("text"))
    # Written before they are scored, so that every later step sees the same numbers.
    numbered = artifacts.settle(rows, "uploads")
    scored = score_texts(spark, numbered, model, t.dup, t.kw)
    return _written(scored.drop("cluster_id", "is_manipulation_cluster", "cluster_mean_organic"), t, "upload_predictions")


# Reasons of a scored post, in this order, each with its limit.
DEFAULT_LIMITS = {"copied_text": 10, "shared_keywords": 100, "keyword_density": 0.08}


def score_new_posts(spark: SparkSession, folder: str, since: str, limits: dict[str, float] | None = None) -> DataFrame:
    """Score the posts collected from ``since`` (UTC) on with the model and lookups of the earlier ones.

    New posts have no author history, so their author features count as 0. ``reasons`` names what makes a
    post look coordinated; ``limits`` replaces single values of ``DEFAULT_LIMITS``. Uses the model that
    ``training.post_model`` fitted on the earlier posts and fails if there is none.
    """
    limit = {**DEFAULT_LIMITS, **(limits or {})}
    known = PostTables(spark, folder, until=since)
    model = require_model(TR.load_post_model(spark, folder, until=since))
    new = PostTables(spark, folder).typed.where(F.col("ingested_at") >= F.lit(since).cast("timestamp"))
    feats = PF.post_level_features(spark, new, known.dup, known.kw).select(
        "post_id", *PF.POST_FEATURES, *[F.lit(0.0).alias(c) for c in AUTHOR_FEATURES])
    copies, shared = F.col("cross_author_dup_count"), F.col("kw_fingerprint_shared")
    reasons = [
        (copies > limit["copied_text"], "copied_text"),
        (shared > limit["shared_keywords"], "shared_keywords"),
        (F.col("sentiment_extreme") == 1, "extreme_sentiment"),
        (F.col("kw_density") > limit["keyword_density"], "keyword_density"),
        ((copies == 0) & (shared == 0), "unseen"),
    ]
    return model.score(feats, "post_id", PF.POST_FEATURES).select(
        "post_id", "organic_score", F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in reasons])).alias("reasons"),
        *PF.POST_FEATURES)


def feature_drift(spark: SparkSession, folder: str, since: str) -> DataFrame:
    """How far the nine post features of each day's posts, collected from ``since`` (UTC) on, have moved from the earlier posts.

    All posts are compared through the copy lookups of the earlier ones, as ``score_new_posts`` sees them.
    """
    known = PostTables(spark, folder, until=since)
    feats = PF.post_level_features(spark, PostTables(spark, folder).typed, known.dup, known.kw, ["ingested_at"])
    new = F.col("ingested_at") >= F.lit(since).cast("timestamp")
    return drift(feats.select(F.when(new, F.to_date("ingested_at")).alias("day"), *PF.POST_FEATURES), PF.POST_FEATURES)


def explain_flags(spark: SparkSession, folder: str, below: float = INF.VERDICT_THRESHOLD) -> DataFrame:
    """For each post scored under ``below``, how its score changes when one feature alone is set to the scaler's median.

    The largest change has rank 1. Uses the model and scores that ``training.post_scores`` stored and fails if there are none.
    """
    t = PostTables(spark, folder)
    model = require_model(TR.load_post_model(spark, folder))
    flagged = TR.post_scores(spark, folder).where(F.col("organic_score") < below).select("post_id", "organic_score")
    values = F.array(*[F.col(f).cast("double") for f in model.features])
    rows = t.post_features.select("post_id", *model.features).join(flagged, "post_id").withColumn("values", values)
    columns = model.scaled_columns()
    # The median itself is 0 after scaling.
    variants = F.array(*[F.struct(F.lit(name).alias("feature"), F.col("values")[i].alias("value"),
                                  *[(F.lit(0.0) if c == own else F.col(c)).alias(c) for c in columns])
                         for i, (name, own) in enumerate(zip(model.features, columns))])
    changed = artifacts.settle(model.matrix(rows, ["post_id", "organic_score", "values"]).select("post_id", "organic_score", F.inline(variants)),
                               "explained")
    raw = IF.score_forest(changed, model.forest, columns, keep=["organic_score", "feature", "value"])
    change = SC.organic_score(F.col("raw_score"), model.lo, model.hi) - F.col("organic_score")
    order = Window.partitionBy("post_id").orderBy(F.desc("change"), "feature")
    return raw.withColumn("change", change).select(
        "post_id", "feature", "value", "organic_score", "change", F.row_number().over(order).alias("rank"))


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's submissions as a stream (resumable from its checkpoint); the sink table."""
    from coordscope.streaming import score_stream as ST

    t = PostTables(spark, folder)
    model = TR.text_model(spark, folder)
    source = t.path("incoming_texts")
    # A folder may gain files, which the stream then adds to its sink. A single file that changes is new input.
    inputs = [t.posts_path, source] if artifacts.is_file(spark, source) else [t.posts_path]
    base = artifacts.artifact_base(spark, "score_stream", *inputs)
    return ST.run_to_end(spark, source, model, t.dup, t.kw,
                         f"{base}/sink", f"{base}/checkpoint")
