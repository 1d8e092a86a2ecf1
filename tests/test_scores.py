"""Score analyses: Student-t p-values and Spearman correlation with tied ranks."""

from __future__ import annotations

import pytest

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from coordscope.operators import scores as SS


def test_t_two_sided_p_matches_closed_forms():
    for t in [0.0, 0.3, 1.0, 2.5, 12.706, -4.0]:
        # One degree of freedom is the Cauchy law; two have a closed form as well.
        assert math.isclose(SS.t_two_sided_p(t, 1), 1.0 - 2.0 * math.atan(abs(t)) / math.pi, rel_tol=1e-10, abs_tol=1e-12)
        assert math.isclose(SS.t_two_sided_p(t, 2), 1.0 - abs(t) / math.sqrt(2.0 + t * t), rel_tol=1e-10, abs_tol=1e-12)
    # Large df approaches the normal law: two-sided p of 1.96 is about 0.05.
    assert abs(SS.t_two_sided_p(1.96, 1e6) - math.erfc(1.96 / math.sqrt(2.0))) < 1e-6


def test_spearman_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(11)
    n = 400
    score = rng.random(n)
    pdf = pd.DataFrame({
        "post_id": np.arange(n, dtype=np.int64),
        "organic_score": score,
        "tied": rng.integers(0, 4, n).astype(float),
        "follows": -score * 3 + rng.normal(0, 0.1, n),
        "flat": np.ones(n),
    })
    got = {r["feature"]: r for r in SS.spearman_vs_score(spark.createDataFrame(pdf), ["tied", "follows", "flat"]).collect()}
    ry = pdf["organic_score"].rank(method="average")
    for f in ["tied", "follows"]:
        rho = float(np.corrcoef(pdf[f].rank(method="average"), ry)[0, 1])
        assert math.isclose(got[f]["rho"], rho, rel_tol=1e-9, abs_tol=1e-12)
        t = rho * math.sqrt((n - 2) / (1 - rho * rho)) if abs(rho) < 1 else math.inf
        assert math.isclose(got[f]["p_value"], SS.t_two_sided_p(t, n - 2), rel_tol=1e-9, abs_tol=1e-300)
    assert got["follows"]["direction"] == "negative"
    assert got["flat"]["rho"] is None and got["flat"]["direction"] is None


def test_median_cluster_is_not_below_itself(spark):
    from coordscope.operators.clusters import manipulation_clusters

    rows = [(c, (c * 37 % 11) / 10 + i / 977) for c in range(-1, 8) for i in range(300)]
    for parts in (1, 3, 8):
        df = spark.createDataFrame(rows, "cluster int, organic_score double").repartition(parts)
        assert manipulation_clusters(df).count() == 4


def test_tied_authors_rank_alike(spark):
    from coordscope.operators.scores import author_rank

    table = spark.createDataFrame([("a", 0.1 + 0.2), ("b", 0.3), ("c", 0.9)], "author_hash string, mean_organic_score double")
    assert [author_rank(table, a).first()["at_or_below"] for a in "abc"] == [2, 2, 3]


def test_watch_list_prefixes_are_trimmed_of_all_white_space(spark):
    from coordscope.operators.scores import author_lookup

    scored = spark.createDataFrame([("abcdef", 0.5), ("abc", 0.1)], "author_hash string, organic_score double")
    watch = spark.createDataFrame([(1, "\tABC\n"), (2, "abcdef")], "watch_id long, author_prefix string")
    assert sorted((r["watch_id"], r["author_hash"]) for r in author_lookup(scored, watch).collect()) == [
        (1, "abc"), (1, "abcdef"), (2, "abcdef")]


def test_scoring_without_a_fitted_model_fails(spark, tmp_path):
    from coordscope.plans import scoring

    columns = "post_id long, original_text string"
    spark.createDataFrame([(1, "x")], columns).write.parquet(str(tmp_path / "posts.parquet"))
    spark.createDataFrame([(1, "x")], "text_id long, metin string").write.parquet(str(tmp_path / "incoming_texts.parquet"))
    with pytest.raises(FileNotFoundError):
        scoring.score_batch(spark, str(tmp_path))


def test_text_column_is_found_in_the_stored_table(spark, tmp_path):
    from coordscope.plans import jobs

    for i, (names, expected) in enumerate([("text_id long, content string, metin string", "metin"), ("text_id long, note string, other string", "note")]):
        folder = tmp_path / str(i)
        spark.createDataFrame([(1, "a", None)], names).write.parquet(str(folder / "incoming_texts.parquet"))
        spark.createDataFrame([(1,)], "post_id long").write.parquet(str(folder / "posts.parquet"))
        assert jobs.detect_text_column(spark, str(folder)).first()["text_column"] == expected


def test_top_vs_rest_computes_the_author_table_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return float(i)

    table = spark.range(20).select(F.col("id").cast("string").alias("author_hash"), score.asNondeterministic()("id").alias("mean_organic_score"),
                                   *[F.col("id").cast("double").alias(c) for c in SS.AUTHOR_FEATURES])
    rows = SS.top_vs_rest(table, k=4).collect()
    assert {(r["top_mean"], r["rest_mean"]) for r in rows} == {(1.5, 11.5)}
    assert calls.value == 20
