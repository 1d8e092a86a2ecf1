"""Distributed exact percentiles equal Spark's single-task ``percentile`` aggregate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from coordscope.operators import quantiles as Q
from coordscope.operators.stats import percentiles

PROBS = [0.0, 0.001, 0.25, 0.5, 0.75, 0.99, 0.999, 1.0]


def _frame(spark, n: int, seed: int):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({
        "cont": rng.normal(size=n),
        "ties": rng.integers(0, 7, n).astype(float),
        "skew": np.where(rng.random(n) < 0.9, 0.0, rng.exponential(5.0, n)),
        "gappy": np.where(rng.random(n) < 0.3, np.nan, rng.random(n)),
    })
    df = spark.createDataFrame(pdf).withColumn("gappy", F.when(~F.isnan("gappy"), F.col("gappy")))
    return df, list(pdf.columns)


def _exact(df, cols):
    row = df.agg(*[F.percentile(F.col(c), PROBS).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def test_short_series_rank_whole_range(spark):
    df, cols = _frame(spark, 3000, 1)
    assert percentiles(df, cols, PROBS) == _exact(df, cols)


def test_brackets_and_narrowing_give_the_exact_values(spark):
    df, cols = _frame(spark, 5000, 2)
    xs = [F.col(c) for c in cols]
    # A coarse sketch and a small bracket limit force bracket misses and narrowing passes.
    got = Q.series_percentiles(df, xs, PROBS, accuracy=50, limit=40)
    assert dict(zip(cols, got)) == _exact(df, cols)


def test_few_distinct_values_need_no_brackets(spark, monkeypatch):
    df, _ = _frame(spark, 4000, 6)
    sketches = []
    monkeypatch.setattr(F, "approx_percentile", lambda *args: sketches.append(args))
    # Far more rows than the limit, but only seven values.
    assert Q.series_percentiles(df, [F.col("ties")], PROBS, limit=50) == [_exact(df, ["ties"])["ties"]]
    assert not sketches


def test_group_series_and_empty_series(spark):
    df, _ = _frame(spark, 2000, 3)
    df = df.withColumn("g", (F.rand(5) < 0.5).cast("int"))
    series = [F.when(F.col("g") == g, F.col("cont")) for g in (0, 1)] + [F.lit(None).cast("double")]
    got = Q.series_percentiles(df, series, [0.1, 0.5], accuracy=100, limit=100)
    want = df.groupBy("g").agg(F.percentile("cont", [0.1, 0.5]).alias("q")).collect()
    by_group = {r["g"]: list(r["q"]) for r in want}
    assert got == [by_group[0], by_group[1], [None, None]]


def test_grouped_percentiles_split_heavy_groups(spark):
    rng = np.random.default_rng(4)
    n = 3000
    keys = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c", None], n))
    pdf = pd.DataFrame({"k": keys, "v": rng.integers(0, 40, n).astype(float)})
    df = spark.createDataFrame(pdf)
    want = {r["k"]: list(r["q"]) for r in df.groupBy("k").agg(F.percentile("v", [0.5, 0.9]).alias("q")).collect()}
    # A limit of 500 values makes "hot" (about 1800 values) a heavy group.
    got = {r["k"]: list(r["q"]) for r in Q.grouped_percentiles(df, "k", "v", [0.5, 0.9], limit=500).collect()}
    assert got == want
