from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from coordscope.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf the hashes joined before and after it, level by level."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run, inside = runs[place // fanout], place % fanout
            paths[leaf].append(("".join(run[:inside]), "".join(run[inside + 1:])))
        at, nodes = [place // fanout for place in at], [sha("".join(run)) for run in runs]
    return nodes[0], paths


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, fanout):
    rows = [(i, "aa", f"text {i}") for i in range(150)] + [(i, None, "é" * (i % 5)) for i in range(200, 205)]
    rows += [(900, "lone", None), (None, "aa", "no id"), (7, "aa", "text 7"), (7, "aa", "other"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("digest", F.lit("clash")).repartition(5)
    found = merkle.manifest(docs, ["doc_id", "lang", "text"], fanout=fanout, keep=[F.col("text").alias("root")])
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()

    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, p))
    leaves = {p: sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[1] == p) for p in parts}
    trees = {p: plain_tree([leaf[2] for leaf in leaves[p]], fanout) for p in parts}
    root, across = plain_tree([trees[p][0] for p in parts], fanout)
    expected = sorted((leaf[2], trees[p][0], trees[p][1][i] + across[k]) for k, p in enumerate(parts) for i, leaf in enumerate(leaves[p]))
    assert sorted((r["leaf"], r["subroot"], [tuple(s) for s in r["path"]]) for r in found) == expected
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert sorted(str(r["kept"]["root"]) for r in found) == sorted(str(r[2]) for r in rows)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "aa", "x")], "doc_id long, lang string, text string")
    only = merkle.manifest(docs, ["text"]).first()
    assert only["leaf"] == only["subroot"] == only["root"] == sha("1:x") and only["path"] == []
    assert merkle.manifest(docs.limit(0), ["text"]).count() == 0
