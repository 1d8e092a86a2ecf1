"""Stability of the lowest posts across seeds, and importance of each feature, on the smallest tables."""

from __future__ import annotations

import os

from coordscope.operators import post_features as PF
from coordscope.plans import stability
from coordscope.plans.tables import PostTables


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(20_000).withColumnRenamed("id", "post_id")
    first = {r[0] for r in stability.exact_sample(df, 700).collect()}
    assert len(first) == 700 and first == {r[0] for r in stability.exact_sample(df.repartition(7), 700).collect()}
    assert first != {r[0] for r in stability.exact_sample(df, 700, seed=1).collect()}


def test_same_seed_is_stable_and_others_differ(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r["seed"]: r for r in stability.seed_stability(spark, folder, seeds=[42, 7, 8]).collect()}
    assert set(rows) == {7, 8}
    assert all(0 < r["jaccard"] < 1 and r["stable"] == (r["jaccard"] > 0.8) for r in rows.values())


def test_importance_covers_all_features(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r["feature"]: r for r in stability.feature_importance(spark, folder, sample_size=300).collect()}
    assert set(rows) == set(PF.ALL_FEATURES)
    assert abs(sum(r["pct"] for r in rows.values()) - 100) < 1e-6 and min(r["mean_abs_change"] for r in rows.values()) >= 0
    constant = [f for f, in [(f,) for f in rows] if PostTables(spark, folder).post_features.select(f).distinct().count() == 1]
    assert all(rows[f]["mean_abs_change"] == 0 for f in constant)
