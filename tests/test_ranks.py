"""Ranks and lowest rows against plain Python, with ties and nulls, over one and many partitions."""

from __future__ import annotations

import random

import pytest

from coordscope.operators import ranks


@pytest.mark.parametrize("distinct", [1, 5, 10_000])
def test_lowest_rows_equal_a_sort(spark, distinct):
    rng = random.Random(distinct)
    rows = [(i, rng.choice([None, float(rng.randrange(distinct)), rng.randrange(distinct) / 7])) for i in range(3000)]
    df = spark.createDataFrame(rows, "post_id long, score double").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    for k in (0, 1, 150, 1234, 2999, 3000, 5000):
        assert sorted(r["post_id"] for r in ranks.lowest(df, k, ["score", "post_id"]).collect()) == sorted(r[0] for r in ordered[:k])


def test_only_rows_near_the_limit_are_sorted(spark, monkeypatch):
    seen = []
    whole = ranks.positions
    monkeypatch.setattr(ranks, "positions", lambda df, *rest: seen.append(df.count()) or whole(df, *rest))
    assert ranks.lowest(spark.range(100_000), 5_000, ["id"]).count() == 5_000
    assert seen and seen[0] < 1_000


def test_positions_restart_in_each_group(spark):
    rows = [(g, i) for g in "abc" for i in range({"a": 700, "b": 1, "c": 30}[g])]
    df = spark.createDataFrame(rows, "g string, i int").repartition(6)
    assert all(r["at"] == r["i"] and r["size"] == {"a": 700, "b": 1, "c": 30}[r["g"]] for r in ranks.positions(df, "g", ["i"]).collect())


def test_average_ranks_equal_pandas(spark):
    import pandas as pd

    rng = random.Random(2)
    frame = pd.DataFrame([(g, rng.randrange(40)) for g in "ab" for _ in range(500)], columns=["g", "v"])
    frame["rank"] = frame.groupby("g")["v"].rank()
    counts = spark.createDataFrame(frame.groupby(["g", "v"]).size().reset_index(name="n"))
    expected = {(r.g, r.v): r["rank"] for _, r in frame.iterrows()}
    assert {(r["g"], r["v"]): r["avg_rank"] for r in ranks.average_ranks(counts, "g", "v", "n").collect()} == expected
