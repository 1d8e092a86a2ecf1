"""Groups of accounts and streamed alerts agree with plain computations over the same posts."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coordscope.functions import text as X
from coordscope.operators import waves as W
from coordscope.plans import jobs
from coordscope.plans.tables import PostTables
from coordscope.sources import posts as S
from coordscope.streaming import copy_alerts as CA


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_connect_the_authors_of_every_wave(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    members = {}
    for r in W.wave_members(PostTables(spark, folder).typed).collect():
        members.setdefault((r["text_hash"], r["wave"]), set()).add(r["author_hash"])
    shared = [m for m in members.values() if len(m) >= 2]
    groups = []
    for wave in shared:
        apart = [g for g in groups if not g & wave]
        groups = apart + [set(wave).union(*(g for g in groups if g & wave))]
    want = {(a, min(g), len(g), sum(a in m for m in shared)) for g in groups for a in g}
    got = [tuple(r) for r in jobs.coordinated_groups(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_alerts_do_not_depend_on_batches_or_a_stop(spark, data_dir):
    posts = os.path.join(data_dir, "sf0.01", "posts.parquet")
    firsts = (
        S.read_posts(spark, posts).where("author_hash <> ''")
        .groupBy(X.text_hash("original_text").alias("h"), "author_hash").agg(F.min("ingested_at").alias("seen"))
        .where("h <> ''").groupBy("h").agg(F.sort_array(F.collect_list("seen")).alias("seen")).where(F.size("seen") > 10))
    want = {r["h"]: r["seen"][10] for r in firsts.collect()}
    assert want
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "in")
    os.makedirs(source)
    table = pq.read_table(posts)
    half = len(table) // 2
    for i, part in enumerate([table.slice(half), table.slice(0, half)]):
        pq.write_table(part, os.path.join(source, f"p{i}.parquet"))
        got = CA.run_to_end(spark, source, f"{work}/sink", f"{work}/checkpoint", files_per_trigger=1).collect()
    assert {r["text_hash"]: r["alerted_at"] for r in got} == want and len(got) == len(want)


def test_one_call_watches_many_texts():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def posts(text, authors, start):
        return pd.DataFrame({"text_hash": text, "original_text": text.upper(), "author_hash": authors, "seen": range(start, start + len(authors))})

    watch, state = CA._watch(2), State()
    first = list(watch(("a",), iter([pd.concat([posts("ab", ["x", "y", "z"], 5), posts("ac", ["x", "y"], 1)])]), state))
    assert [f.values.tolist() for f in first] == [[["ab", "AB", 7]]]
    later = list(watch(("a",), iter([posts("ac", ["y", "z", "w"], 8), posts("ab", ["v"], 9)]), state))
    assert [f.values.tolist() for f in later] == [[["ac", "AC", 9]]]
    assert not list(watch(("a",), iter([posts("ad", ["x"], 1)]), state))
