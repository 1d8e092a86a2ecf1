from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from coordscope.artifacts import settle
from coordscope.llm import simhash as S
from coordscope.operators import components as C
from coordscope.operators.components import components


def plain_fingerprint(text, words=4):
    parts = [p for p in (text or "").encode().lower().split() if p]
    shingles = [b" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_fingerprint_counts_bits_of_all_shingles(prose):
    for text in [None, "", " \t\n", "One", "one TWO three", "É È é", prose(1, 900), "a b " * 40_000]:
        assert S.fingerprint(text, 4) == plain_fingerprint(text)


def test_codewords_are_shared_within_two_bits():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 300)
    for bits in (0, 1, 2):
        other = words.copy()
        for i in range(len(words)):
            for b in rng.choice(23, bits, replace=False):
                other[i] ^= 1 << b
        a, b = S.codeword_keys(words), S.codeword_keys(other)
        assert all(set(x[x >= 0]) & set(y[y >= 0]) for x, y in zip(a, b))


def test_any_four_bits_leave_a_shared_key():
    rng = random.Random(5)
    base = rng.getrandbits(64)
    changed = [base ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(500)]
    rows, keys = S.fuzzy_keys(np.array([base, *changed], np.uint64), 4)
    mine = set(keys[rows == 0])
    assert all(mine & set(keys[rows == i + 1]) for i in range(len(changed)))


def test_blocks_share_no_keys():
    prints = np.random.default_rng(4).integers(0, 1 << 63, 20_000).astype(np.uint64)
    _, keys = S.fuzzy_keys(prints, 4)
    assert {int(k) >> 25 for k in keys} == {b * 64 + s for b in range(5) for s in range(2)}


def test_components_that_are_stars_already_take_no_pass(spark, monkeypatch):
    written = []
    monkeypatch.setattr(C, "settle", lambda df, name: written.append(name) or settle(df, name))
    stars = [(2, 1), (3, 1), (1, 4), (6, 5)]
    assert dict(map(tuple, components(spark.createDataFrame(stars, "a long, b long")).collect())) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5}
    assert written == ["links"]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (500, 400), (400, 500)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 400: 400, 500: 400}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_linked_prints_equal_brute_force_on_dense_and_sparse_groups(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    unstable = rng.sample(range(64), 14)
    prints = {rng.getrandbits(64) for _ in range(200)}
    prints |= {centre ^ sum(1 << b for b in unstable if rng.random() < 0.25) for _ in range(400)}
    for p in list(prints)[:60]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.choice([3, 4, 5]))))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    linked = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    expected = plain_components(signed, linked)
    got = dict(map(tuple, S.linked_prints(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()))
    assert {p: got.get(p, p) for p in signed} == expected


def test_near_duplicates_with_odd_rows(spark, prose):
    base = prose(2, 600)
    rows = [(5, base, 1), (3, base.upper(), 1), (9, base + " more", 2), (4, prose(8, 600), 3), (8, None, 4), (6, "", 5),
            (6, "", 5), (None, base, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = {(r["id"], r["fingerprint"], r["component"]) for r in S.near_duplicates(docs).collect()}
    same = plain_fingerprint(base)
    assert (5, f"{same:016x}", 3) in got and (None, f"{same:016x}", 3) in got
    assert (8, "0" * 16, 6) in got and (6, "0" * 16, 6) in got and (4, f"{plain_fingerprint(prose(8, 600)):016x}", 4) in got
    assert S.near_duplicates(docs).count() == len(rows)
    kept = S.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) in ([3, 4, 6], [3, 4, 6, 9])
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_gather_no_table_on_the_driver(spark, prose):
    docs = spark.createDataFrame([(i, prose(i // 2, 60)) for i in range(40)], "doc_id long, text string")
    found = S.near_duplicates(docs)
    assert {r["id"]: r["component"] for r in found.collect()} == {i: i // 2 * 2 for i in range(40)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_python_workers_get_small_batches(spark, prose):
    docs = spark.range(0, 5000, 1, 1).selectExpr("id as doc_id", "'one' as text")
    S.fingerprints(docs)
    sizes = docs.mapInPandas(lambda batches: (b.iloc[:1].assign(doc_id=len(b)) for b in batches), docs.schema).collect()
    assert max(r["doc_id"] for r in sizes) <= 2000
