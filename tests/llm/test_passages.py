from __future__ import annotations

import random

import pytest

from coordscope.llm import passages


def plain(rows, size):
    """(id, words, removed words, text left) by comparing every window with those of all smaller ids."""
    words = [(text or "").encode().split() for _, text in rows]
    rank = [(i is None, i) for i, _ in rows]
    first = {}
    for own, r in zip(words, rank):
        for at in range(len(own) - size + 1):
            window = tuple(own[at:at + size])
            first[window] = min(first.get(window, r), r)
    result = []
    for (i, _), own, r in zip(rows, words, rank):
        gone = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < r for k in range(size)}
        result.append((str(i), len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return sorted(result)


@pytest.mark.parametrize("shard_rows, hot_rows", [(8000, 50_000), (20, 30), (8000, 0)])
@pytest.mark.parametrize("size", [13, 4])
def test_every_later_occurrence_goes(spark, shard_rows, hot_rows, size):
    rng = random.Random(size)
    shared = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randrange(3, 60))] for _ in range(8)]
    rows = [(None, "x y"), (None, None), (3, ""), (4, "   é \t\x0b "), (5, "go " * 40), (6, "go " * 13), (7, "go " * 12), (8, " lead " + "go " * 30)]
    for i in range(10, 160):
        parts = [[f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20))] for _ in range(3)]
        words = parts[0] + rng.choice(shared) + parts[1] + (rng.choice(shared)[:rng.randrange(40)] if i % 3 else []) + parts[2]
        rows.append((rng.choice([i, i, i, 50, None]), rng.choice([" ", "\n", "  "]).join(words)))
    rows += rows[-20:] + [(i + 1000, text) for i, (_, text) in enumerate(rows[-40:])]
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, doc int").repartition(5)
    got = passages.drop_repeated_passages(docs, size, shard_rows=shard_rows, hot_rows=hot_rows).collect()
    assert sorted((str(r["id"]), r["n_words"], r["n_removed"], r["text"]) for r in got) == plain(rows, size)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert passages.drop_repeated_passages(docs).count() == 0
