"""Merkle manifest of a dataset: one root hash over all documents, and for each document the proof that it is covered.

The documents of each part (a language, say) are leaves in the order of their ids. Runs of ``fanout`` consecutive
nodes are hashed together until one node is left, the part's own root; the parts' roots are joined to
the dataset's root in the same way. Whoever holds the root can check a single document with its proof, a
few hashes, and need not read any other document.

Every node is labelled with the interval of leaf positions that it covers. An ancestor of a node is one whose
interval contains the node's, and the node's siblings cover what is left of the parent's interval. So proofs are found by
joining nodes with intervals. Levels are taken in buckets of a few at a time: nodes meet only the
ancestors of their own bucket, inside blocks of at most ``BLOCK`` nodes, and blocks carry on as the nodes of
the next bucket. A part of any size is spread over all tasks.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.operators.ranks import positions

BLOCK = 64  # nodes whose common ancestors are built together

NODE = "array<struct<level:int, first:bigint, last:bigint, parent_first:bigint, parent_last:bigint, digest:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values as text, each with its length in bytes before it, so that no two rows read alike; null is ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)).cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def block_nodes(fanout: int, levels: int):
    """Function from a block of nodes (first, last, digest) in order, and how many nodes their tree has, to all nodes above and below the top."""
    def grow(block: list, size: int) -> list[tuple]:
        nodes, found, level = [(int(n["first"]), int(n["last"]), n["digest"]) for n in block], [], 0
        while size > 1 and level < levels:
            runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
            found += [(level, first, last, run[0][0], run[-1][1], digest) for run in runs for first, last, digest in run]
            nodes = [(run[0][0], run[-1][1], hashlib.sha256("".join(n[2] for n in run).encode()).hexdigest()) for run in runs]
            size, level = -(-size // fanout), level + 1
        return found + [(level, first, last, None, None, digest) for first, last, digest in nodes]

    @F.pandas_udf(NODE)
    def nodes_of(blocks: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([grow(block, size) for block, size in zip(blocks, sizes)])

    return nodes_of


def proofs(nodes: DataFrame, fanout: int) -> DataFrame:
    """(tree, at, path, root) for nodes (tree, at, size, first, last, digest) of one level.

    ``at`` is a node's position among the ``size`` nodes of its tree. ``path`` has a step for each level up to the
    root: the hashes joined before and after the node's own.
    """
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    width = fanout ** levels
    nodes = nodes.withColumn("block", F.floor(F.col("at") / width))
    blocks = (nodes.groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("nodes"),
                                                 F.first("size").alias("size")))
    labelled = settle(blocks.select("tree", "block", "size", F.explode(block_nodes(fanout, levels)("nodes", "size")).alias("node"))
                      .select("tree", "block", "size", "node.*"), "merkle-nodes")
    tops = labelled.where("parent_first is null").select("tree", "block", "size", "level", "first", "last", "digest")

    own, other = nodes.alias("own"), labelled.where("parent_first is not null").alias("other")
    within = F.col("own.first").between(F.col("other.parent_first"), F.col("other.parent_last"))
    itself = F.col("own.first").between(F.col("other.first"), F.col("other.last"))
    siblings = (own.join(other, (F.col("own.tree") == F.col("other.tree")) & (F.col("own.block") == F.col("other.block")) & within & ~itself)
                .groupBy("own.tree", "own.block", "own.at")
                .agg(F.array_sort(F.collect_list(F.struct("other.level", (F.col("other.first") > F.col("own.first")).alias("after"),
                                                          "other.first", "other.digest"))).alias("siblings")))

    def joined(level: Column, after: bool) -> Column:
        chosen = F.filter("siblings", lambda s: (s["level"] == level) & (s["after"] == F.lit(after)))
        return F.coalesce(F.array_join(F.transform(chosen, lambda s: s["digest"]), ""), F.lit(""))

    steps = F.transform(F.when(F.col("level") > 0, F.sequence(F.lit(0), F.col("level") - 1)).otherwise(F.array().cast("array<int>")),
                        lambda level: F.struct(joined(level, False).alias("before"), joined(level, True).alias("after")))
    lower = (nodes.select("tree", "block", "at").join(siblings, ["tree", "block", "at"], "left")
             .join(tops.select("tree", "block", "level", "digest"), ["tree", "block"])
             .select("tree", "block", "at", steps.alias("path"), F.col("digest").alias("root")))
    if tops.where(F.col("size") > width).isEmpty():
        return lower.drop("block")
    above = proofs(tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / width).alias("size"), "first", "last", "digest"), fanout)
    return (lower.drop("root").join(above.select("tree", F.col("at").alias("block"), F.col("path").alias("rest"), "root"), ["tree", "block"])
            .select("tree", "at", F.concat("path", "rest").alias("path"), "root"))


def _trees(leaves: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, digest, ...) with their positions, and their proofs."""
    placed = settle(positions(leaves, "tree", order), "merkle-leaves")
    return placed, proofs(placed.select("tree", "at", "size", F.col("at").alias("first"), F.col("at").alias("last"), "digest"), fanout)


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", part_col: str = "lang", fanout: int = 2,
             keep: list[Column] | None = None) -> DataFrame:
    """(id, part, leaf, subroot, root, path, kept), one row per row of ``docs``.

    A leaf hashes the values of ``columns``. Leaves ascend by id within their part, null ids first, and repeated ids by their
    hash, so the root doesn't depend on how the rows are stored. Null is a part of its own and comes first. ``path`` leads from
    the leaf to the root (see ``fold``). ``kept`` is a struct of the columns ``keep``, unchanged. An empty table gives an
    empty manifest.
    """
    leaves = settle(docs.select(F.struct(F.col(part_col).alias("part")).alias("tree"), F.col(id_col).alias("id"),
                                leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
                                F.struct(F.lit(None).cast("int").alias("none"), *(keep or [])).alias("kept")), "merkle-digests")
    placed, inside = _trees(leaves, ["id", "digest"], fanout)
    inside = settle(inside, "merkle-proofs")
    parts = (inside.where("at = 0").select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree.part").alias("part"), F.col("root").alias("digest")))
    roots, across = _trees(parts, ["part"], fanout)
    roots = settle(roots.join(across, ["tree", "at"]).select(F.struct("part").alias("tree"), F.col("path").alias("rest"), "root"), "merkle-roots")
    return (placed.join(inside.withColumnRenamed("root", "subroot"), ["tree", "at"]).join(roots, "tree")
            .select("id", "tree.part", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "rest").alias("path"), "kept"))
