"""Laws of the jobs that read fitted scores and clusters, and the plan of the feature table."""

from __future__ import annotations

import os
import statistics

import numpy as np
import pytest

from coordscope import artifacts
from coordscope.operators import post_features as PF
from coordscope.plans import jobs, scoring
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_features_take_one_scan_and_no_text_through_joins(spark, folder, monkeypatch):
    t = PostTables(spark, folder)
    dup, kw, authors, medians = t.dup, t.kw, t.author_features, t.medians
    small = PF.post_features(spark, t.typed, dup, kw, authors, medians)
    monkeypatch.setattr(artifacts, "is_small", lambda *args: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = PF.post_features(spark, t.typed, dup, kw, authors, medians)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("ingested_at") == 0 and len([s for s in plan.splitlines() if "FileScan" in s and "original_text" in s]) == 1
        joins = plan.splitlines()
        lowest = max(i for i, s in enumerate(joins) if "Join" in s)
        assert not any("original_text" in s for s in joins[:lowest])
        assert df.exceptAll(small).isEmpty() and small.exceptAll(df).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_author_scores_and_spot_check_agree_with_post_scores(spark, folder):
    posts = jobs.post_scores(spark, folder).toPandas()
    authors = jobs.author_scores_model(spark, folder).toPandas()
    assert authors["mean_organic_score"].is_monotonic_increasing and authors["author_hash"].is_unique
    by_author = posts.groupby("author_hash")["organic_score"].agg(["count", "mean", "min", "max"]).loc[authors["author_hash"]]
    assert np.allclose(by_author.to_numpy(), authors[["posts", "mean_organic_score", "min_score", "max_score"]].to_numpy(float))
    sheet = jobs.spot_check(spark, folder).toPandas()
    lowest = authors.head(50)
    assert set(sheet["author_hash"]) == set(lowest["author_hash"]) and len(sheet) == lowest["posts"].sum()
    ranks = sheet.drop_duplicates("author_hash").sort_values("rank")
    assert ranks["rank"].tolist() == list(range(1, 51)) and ranks["mean_organic_score"].is_monotonic_increasing


def test_cluster_summary_covers_all_posts_and_texts_take_its_values(spark, folder):
    posts = jobs.post_clusters(spark, folder).toPandas()
    summary = jobs.post_cluster_summary(spark, folder).toPandas().set_index("cluster")
    assert summary["post_count"].sum() == len(posts) and summary["mean_organic_score"].is_monotonic_increasing
    means = posts.groupby("cluster")[["organic_score", "text_len"]].mean().loc[summary.index]
    assert np.allclose(means.to_numpy(float), summary[["mean_organic_score", "mean_text_len"]].to_numpy(float))
    middle = statistics.median(summary["mean_organic_score"])
    texts = jobs.score_batch_clusters(spark, folder).toPandas()
    assert texts["text_id"].is_unique and texts["cluster_id"].notna().all()
    for c, flag, mean in texts[["cluster_id", "is_manipulation_cluster", "cluster_mean_organic"]].drop_duplicates().itertuples(index=False):
        fitted = None if c == -1 else summary.loc[c, "mean_organic_score"]
        assert flag == (fitted is not None and fitted < middle)
        assert np.isnan(mean) if fitted is None else abs(mean - fitted) <= 0.0005001
    labels = jobs.text_cluster_label(spark, folder).toPandas().set_index("text_id")["cluster_id"]
    assert labels.loc[texts["text_id"]].tolist() == texts["cluster_id"].tolist()


def test_new_posts_need_a_model_of_the_earlier_ones(spark, folder):
    since = "2026-03-11 00:00:00"
    with pytest.raises(FileNotFoundError):
        scoring.score_new_posts(spark, folder, "2026-03-10 12:00:00")
    got = jobs.score_new_posts(spark, folder, since).toPandas()
    typed = PostTables(spark, folder).typed.selectExpr("post_id", f"ingested_at >= timestamp'{since}' AS new").toPandas()
    assert sorted(got["post_id"]) == sorted(typed.loc[typed["new"], "post_id"]) and 0 < len(got) < len(typed)
    assert got["organic_score"].between(0, 1).all()
    assert got.groupby(PF.POST_FEATURES)["organic_score"].nunique().max() == 1
    unseen = (got["cross_author_dup_count"] == 0) & (got["kw_fingerprint_shared"] == 0)
    assert (got["reasons"].map(lambda r: "unseen" in r) == unseen).all()
    assert (got["reasons"].map(lambda r: "copied_text" in r) == (got["cross_author_dup_count"] > 10)).all()
    assert TR.load_post_model(spark, folder, until=since) is not None
