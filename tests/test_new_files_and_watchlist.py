"""Alerts carry on when a folder of posts gains files; watch lists may be empty or hold blank prefixes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from coordscope.operators import scores
from coordscope.plans import jobs


def test_alerts_go_on_after_a_new_file(spark, data_dir, tmp_path):
    whole = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(whole, "posts.parquet")).sort_by("ingested_at")
    folder, half = tmp_path / "posts.parquet", table.num_rows // 2
    folder.mkdir()
    seen = []
    for part in (table.slice(0, half), table.slice(half)):
        pq.write_table(part, folder / f"{len(seen)}.parquet")
        seen.append({r["text_hash"]: r["alerted_at"] for r in jobs.copy_alerts(spark, str(tmp_path)).collect()})
    assert seen[1] == {r["text_hash"]: r["alerted_at"] for r in jobs.copy_alerts(spark, whole).collect()}
    assert all(seen[1][text] == time for text, time in seen[0].items())


def test_blank_prefix_matches_every_author_and_an_empty_list_none(spark):
    scored = spark.createDataFrame([("ab1", 0.1), ("ab2", 0.2), ("cd3", 0.3), ("", 0.4)], "author_hash string, organic_score double")
    listed = spark.createDataFrame([(1, " AB "), (2, "  "), (3, None), (4, "x")], "watch_id long, author_prefix string")
    assert sorted((r["watch_id"], r["author_hash"]) for r in scores.author_lookup(scored, listed).collect()) == [
        (1, "ab1"), (1, "ab2"), (2, "ab1"), (2, "ab2"), (2, "cd3")]
    assert scores.author_lookup(scored, listed.limit(0)).count() == 0
