"""Lookups updated from new posts alone equal lookups built over all posts."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coordscope import artifacts
from coordscope.operators import lookups
from coordscope.plans import refresh
from coordscope.sources import posts as S


def rows(df):
    return sorted(map(tuple, df.collect()))


def stored(spark, folder, name, time):
    digits = "".join(c for c in time if c.isalnum())
    return spark.read.parquet(artifacts.latest_version(spark, artifacts.stream_base(spark, f"lookups/{digits}/{name}", f"{folder}/posts.parquet")))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_updates_equal_a_rebuild(spark, data_dir, tmp_path, sf):
    table = pq.read_table(os.path.join(data_dir, sf, "posts.parquet")).sort_by("ingested_at")
    times = [str(table["ingested_at"][int(table.num_rows * share)].as_py())[:19] for share in (0.5, 0.8)]
    (tmp_path / "posts.parquet").mkdir()
    for part, (begin, end) in enumerate([(0, 0.3), (0.3, 1)]):
        pq.write_table(table.slice(int(table.num_rows * begin), int(table.num_rows * (end - begin)) + 1), tmp_path / "posts.parquet" / f"{part}.parquet")
    posts = S.read_posts(spark, str(tmp_path / "posts.parquet"))
    whole = {"text": rows(lookups.dup_lookup(posts)), "keywords": rows(lookups.kw_lookup(posts))}
    for since in (times[:1], times):
        changed = refresh.refresh_lookups(spark, str(tmp_path), since)
        known = posts.where(f"ingested_at < timestamp '{since[-1]}'")
        for name, table_name, build in (("text", "dup_lookup", lookups.dup_lookup), ("keywords", "kw_lookup", lookups.kw_lookup)):
            assert rows(stored(spark, tmp_path, table_name, since[-1])) == whole[name]
            before, after = dict(rows(build(known))), dict(whole[name])
            got = {r["hash"]: (r["authors_before"], r["authors_after"]) for r in changed.where(f"lookup = '{name}'").collect()}
            assert {h for h, n in after.items() if n != before.get(h)} == set(got)
            assert all(a == after[h] and b < a and (b < 2 or b == before[h]) for h, (b, a) in got.items())
        assert rows(refresh.refresh_lookups(spark, str(tmp_path), since)) == rows(changed)
