"""Checks of the post scorer: stability of the lowest 5% across seeds, feature importance."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.operators import iforest as IF
from coordscope.operators import post_features as PF
from coordscope.operators import ranks
from coordscope.operators import scaling as SC
from coordscope.operators.quantiles import series_percentiles
from coordscope.operators.stats import percentiles
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables

STABILITY_SEEDS = [42, 7, 123, 999, 2024]
STABILITY_SAMPLE = 150_000
IMPORTANCE_SAMPLE = 30_000
BOTTOM_FRACTION = 0.05
STABLE_JACCARD = 0.80


def exact_sample(df: DataFrame, size: int, seed: int = 42, key: str = "post_id") -> DataFrame:
    """Exactly ``min(size, n)`` rows chosen by a hash of the key (repeatable, split-proof)."""
    order = [F.xxhash64(F.col(key), F.lit(seed)), F.col(key)]
    return ranks.lowest(df, size, order)


def seed_stability(spark: SparkSession, folder: str, seeds: Sequence[int] = STABILITY_SEEDS,
                   sample_size: int = STABILITY_SAMPLE) -> DataFrame:
    """Jaccard of each seed's lowest-5% set with the first seed's, on a refitted sample."""
    t = PostTables(spark, folder)
    sample = exact_sample(t.post_features.select("post_id", *PF.ALL_FEATURES), sample_size)
    prepared = SC.prepare_matrix(sample, PF.ALL_FEATURES)
    scaler = SC.scaler_values(SC.fit_robust_scaler(spark, prepared, PF.ALL_FEATURES))
    scaled = SC.apply_robust_scaler(prepared, scaler, PF.ALL_FEATURES).checkpoint(eager=True)
    n = scaled.count()
    forest = IF.fit_forest(scaled, PF.ALL_FEATURES, IF.DEFAULT_TREES, IF.DEFAULT_SAMPLE, list(seeds)).checkpoint(eager=True)
    raw = IF.score_forest(scaled, forest, PF.ALL_FEATURES).checkpoint(eager=True)
    per_seed = series_percentiles(raw, [F.when(F.col("seed") == F.lit(s), F.col("raw_score")) for s in seeds],
                                  [SC.CLIP_LOW, SC.CLIP_HIGH])
    bounds = spark.createDataFrame([(int(s), b) for s, b in zip(seeds, per_seed)], "seed int, b array<double>")
    lo, hi = F.col("b")[0], F.col("b")[1]
    clipped = F.greatest(lo, F.least(hi, F.col("raw_score")))
    organic = raw.join(F.broadcast(bounds), "seed").withColumn(
        "organic_score", F.when(hi > lo, (clipped - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    k = int(math.floor(BOTTOM_FRACTION * n))
    lowest = {s: ranks.lowest(organic.where(F.col("seed") == s).select("post_id", "organic_score"), k,
                              ["organic_score", "post_id"]).select("post_id") for s in seeds}
    base = lowest[seeds[0]]
    rows = []
    for s in seeds[1:]:
        inter = base.join(lowest[s], "post_id").count()
        union = 2 * k - inter
        j = inter / union if union else 0.0
        rows.append((int(s), float(j), j > STABLE_JACCARD))
    return spark.createDataFrame(rows, "seed int, jaccard double, stable boolean")


def feature_importance(spark: SparkSession, folder: str, sample_size: int = IMPORTANCE_SAMPLE) -> DataFrame:
    """Mean absolute organic-score change when one scaled feature is set to its sample median."""
    t = PostTables(spark, folder)
    model = TR.post_model(spark, folder)
    sample = exact_sample(t.post_features.select("post_id", *PF.ALL_FEATURES), sample_size)
    scaled = model.matrix(sample, ["post_id"]).checkpoint(eager=True)
    cols = model.scaled_columns()
    medians = {c: v[1] for c, v in zip(cols, _medians(scaled, cols))}
    variants = [F.struct(F.lit("__none").alias("feature"), *[F.col(c).alias(c) for c in cols])]
    for name, col in zip(model.features, cols):
        variants.append(F.struct(F.lit(name).alias("feature"),
                                 *[(F.lit(medians[c]) if c == col else F.col(c)).alias(c) for c in cols]))
    wide = scaled.select("post_id", F.explode(F.array(*variants)).alias("v")).select("post_id", "v.*")
    raw = IF.score_forest(wide, model.forest, cols, keep=["feature"])
    scored = raw.withColumn("organic_score", SC.organic_score(F.col("raw_score"), model.lo, model.hi))
    base = scored.where(F.col("feature") == "__none").select("post_id", F.col("organic_score").alias("base"))
    changes = (
        scored.where(F.col("feature") != "__none").join(base, "post_id")
        .groupBy("feature").agg(F.avg(F.abs(F.col("organic_score") - F.col("base"))).alias("mean_abs_change"))
    )
    total = changes.agg(F.sum("mean_abs_change")).first()[0] or 0.0
    return changes.select(
        "feature", "mean_abs_change",
        (F.when(F.lit(total) > 0, 100.0 * F.col("mean_abs_change") / F.lit(total)).otherwise(F.lit(0.0))).alias("pct"))


def _medians(df: DataFrame, cols: Sequence[str]):
    q = percentiles(df, cols, [0.5])
    return [(c, float(q[c][0])) for c in cols]
