"""Explanations of flagged posts and the map of manipulation agree with the tables they are drawn from."""

from __future__ import annotations

import os

import pytest

from coordscope.operators import post_features as PF
from coordscope.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_flagged_posts_have_a_change_for_every_feature(spark, folder):
    scores = {r["post_id"]: r["organic_score"] for r in jobs.post_scores(spark, folder).collect()}
    features = {r["post_id"]: r for r in jobs.post_features(spark, folder).collect()}
    flagged = {i for i, s in scores.items() if s < 0.35}
    found = {}
    for r in jobs.explain_flags(spark, folder).collect():
        found.setdefault(r["post_id"], []).append(r)
    assert flagged and found.keys() == flagged
    for post_id, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 16)) and {r["feature"] for r in rows} == set(PF.ALL_FEATURES)
        assert [(-r["change"], r["feature"]) for r in rows] == sorted((-r["change"], r["feature"]) for r in rows)
        for r in rows:
            assert r["value"] == pytest.approx(float(features[post_id][r["feature"]])) and r["organic_score"] == scores[post_id]
            assert -1e-9 <= r["organic_score"] + r["change"] <= 1 + 1e-9


def test_a_feature_at_its_median_changes_nothing(spark, folder):
    prepared = sorted(float(r["has_author"]) for r in jobs.post_features(spark, folder).collect())
    median = prepared[len(prepared) // 2]
    changes = [r["change"] for r in jobs.explain_flags(spark, folder).where("feature = 'has_author'").collect() if r["value"] == median]
    assert changes and not any(changes)


def test_map_covers_every_post_with_a_language_and_a_domain(spark, folder):
    suspicious = {r["cluster"] for r in jobs.post_cluster_summary(spark, folder).collect() if r["cluster"] >= 0 and r["mean_organic_score"] < 0.75}
    want = {}
    for r in jobs.post_clusters(spark, folder).collect():
        if r["language"] is not None and r["domain"] is not None:
            cell = want.setdefault((r["language"], r["domain"]), [0, 0.0, 0])
            cell[0] += 1
            cell[1] += r["organic_score"]
            cell[2] += r["cluster"] in suspicious
    got = {(r["language"], r["domain"]): r for r in jobs.manipulation_map(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (posts, total, bad) in want.items():
        assert (got[key]["posts"], got[key]["suspicious_posts"]) == (posts, bad)
        assert got[key]["mean_organic_score"] == pytest.approx(total / posts)
