"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit
  * Every post can enter a tree. One hash of its key decides how many trees it joins and further
    hashes decide which, so that each tree is offered slightly more than ``psi = min(sample_size, n)``
    rows. About ``trees * psi`` rows are shuffled, however large the table is.
  * Each tree keeps the ``psi`` offered rows with the smallest hash and is built in its own group
    with numpy: random feature among those not constant in the node, uniform threshold between
    the node's min and max, depth limit ``ceil(log2 psi)``. The forest does not depend on how
    the data is split.
  * The forest is one row per tree with node arrays (feature, threshold, children, size, depth).

Score
  * The forest (bounded by ``trees * 2 * psi`` nodes, independent of n) is broadcast and
    ``mapInPandas`` walks all rows of a batch through one tree after the other, level by level in numpy.
    path length = depth of the leaf + c(leaf size); raw = -2^(-mean path / c(psi)).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coordscope.session import ship_package

EULER_GAMMA = 0.5772156649015329
DEFAULT_TREES = 300
DEFAULT_SAMPLE = 10_000
DEFAULT_SEED = 42

# Inputs whose files total at most this many bytes are spread over all cores before scoring.
SPREAD_BYTES = 1 << 30

UNIT = float(1 << 52)

FOREST_SCHEMA = T.StructType(
    [
        T.StructField("seed", T.IntegerType(), False),
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("psi", T.LongType(), False),
        T.StructField("feature", T.ArrayType(T.IntegerType()), False),
        T.StructField("threshold", T.ArrayType(T.DoubleType()), False),
        T.StructField("left", T.ArrayType(T.IntegerType()), False),
        T.StructField("right", T.ArrayType(T.IntegerType()), False),
        T.StructField("size", T.ArrayType(T.LongType()), False),
        T.StructField("depth", T.ArrayType(T.IntegerType()), False),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def _unit_hash(key, tree, seed):
    return F.pmod(F.xxhash64(key, tree, seed), F.lit(1 << 52)) / UNIT


def tree_rows(df: DataFrame, features: Sequence[str], trees: int, sample_size: int, seeds: Sequence[int],
              key: str = "post_id") -> tuple[DataFrame, int]:
    """``(seed, tree, draw, key, features...)`` for every row offered to a tree, and ``psi``.

    A row joins ``trees * rate`` trees on average: that number is rounded up or down by a hash of
    its key. The trees are reached from a hashed start in hashed steps that never meet the same tree twice.
    """
    n = df.count()
    psi = int(min(sample_size, n))
    if psi <= 0:
        raise ValueError("cannot fit a forest on an empty table")
    rate = min(1.0, (psi + 6 * math.sqrt(psi) + 10) / n)
    steps = [s for s in range(1, trees + 1) if math.gcd(s, trees) == 1]
    offered = df.select(key, *features, F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"))
    joins = F.floor(F.lit(trees * rate) + _unit_hash(F.col(key), F.lit(-1), F.col("seed"))).cast("int")
    start = F.pmod(F.xxhash64(key, F.lit(-2), "seed"), F.lit(trees))
    step = F.element_at(F.array(*[F.lit(s) for s in steps]),
                        (F.pmod(F.xxhash64(key, F.lit(-3), "seed"), F.lit(len(steps))) + 1).cast("int"))
    chosen = F.transform(F.sequence(F.lit(1), F.least(joins, F.lit(trees))), lambda i: F.pmod(start + i * step, F.lit(trees)).cast("int"))
    rows = offered.where(joins > 0).select("*", F.explode(chosen).alias("tree"))
    return rows.withColumn("draw", F.xxhash64(key, "tree", "seed")), psi


def _build_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree level by level; every node of a level is split in one numpy pass.

    A node is split while it is above the depth limit, holds two or more rows and has a feature
    that is not constant on its rows; the feature is drawn uniformly among those, the threshold
    uniformly between the node's min and max. Rows go left when ``x <= threshold``.
    """
    n, k = x.shape
    feature, threshold, left, right = [-1], [0.0], [-1], [-1]
    size, depth = [n], [0]
    rows = np.arange(n)
    node_of_row = np.zeros(n, dtype=np.int64)
    for d in range(max_depth):
        if rows.size == 0:
            break
        order = np.argsort(node_of_row, kind="stable")
        rows, node_of_row = rows[order], node_of_row[order]
        nodes, starts, counts = np.unique(node_of_row, return_index=True, return_counts=True)
        xs = x[rows]
        lo = np.minimum.reduceat(xs, starts, axis=0)
        hi = np.maximum.reduceat(xs, starts, axis=0)
        varying = hi > lo
        split = (counts > 1) & varying.any(axis=1)
        if not split.any():
            break
        pick = np.where(varying, rng.random((nodes.size, k)), -1.0).argmax(axis=1)
        at = np.arange(nodes.size)
        f_lo, f_hi = lo[at, pick], hi[at, pick]
        t = f_lo + rng.random(nodes.size) * (f_hi - f_lo)
        t = np.where(t >= f_hi, f_lo, t)
        member = np.repeat(at, counts)
        goes_left = xs[np.arange(rows.size), pick[member]] <= t[member]
        keep = split[member]
        base = len(feature)
        child = np.full(nodes.size, -1, dtype=np.int64)
        child[split] = base + 2 * np.arange(int(split.sum()))
        n_left = np.bincount(member[keep & goes_left], minlength=nodes.size)
        n_right = np.bincount(member[keep & ~goes_left], minlength=nodes.size)
        for i in np.flatnonzero(split):
            node = int(nodes[i])
            feature[node], threshold[node] = int(pick[i]), float(t[i])
            left[node], right[node] = int(child[i]), int(child[i]) + 1
            feature += [-1, -1]
            threshold += [0.0, 0.0]
            left += [-1, -1]
            right += [-1, -1]
            size += [int(n_left[i]), int(n_right[i])]
            depth += [d + 1, d + 1]
        rows = rows[keep]
        node_of_row = np.where(goes_left[keep], child[member[keep]], child[member[keep]] + 1)
    return feature, threshold, left, right, size, depth


def _tree_builder(features: Sequence[str], psi: int, key: str):
    """Build one tree from the rows offered to it."""
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        seed, tree = int(pdf["seed"].iloc[0]), int(pdf["tree"].iloc[0])
        x = pdf.sort_values(["draw", key])[features].to_numpy(dtype=np.float64)[:psi]
        max_depth = int(math.ceil(math.log2(max(len(x), 2))))
        f, t, lft, rgt, sz, dp = _build_tree(x, np.random.default_rng([seed, tree]), max_depth)
        return pd.DataFrame([{"seed": seed, "tree": tree, "psi": len(x), "feature": f, "threshold": t,
                              "left": lft, "right": rgt, "size": sz, "depth": dp}])

    return build


def fit_forest(df: DataFrame, features: Sequence[str], trees: int = DEFAULT_TREES,
               sample_size: int = DEFAULT_SAMPLE, seeds: Sequence[int] = (DEFAULT_SEED,),
               key: str = "post_id") -> DataFrame:
    """Fit one forest per seed on the (already scaled) feature columns; one row per tree.

    Rows are drawn by hashes of their key (see ``tree_rows``), so the forest does not depend on
    how the data is split. The trees are built in parallel, each in a group of its own.
    """
    ship_package(df.sparkSession)
    rows, psi = tree_rows(df, features, trees, sample_size, list(seeds), key)
    return rows.groupBy("seed", "tree").applyInPandas(_tree_builder(list(features), psi, key), FOREST_SCHEMA)


def node_table(forest: DataFrame) -> DataFrame:
    """The forest as one row per node (leaves have feature -1)."""
    z = F.arrays_zip("feature", "threshold", "left", "right", "size", "depth")
    return forest.select("seed", "tree", F.posexplode(z).alias("node", "n")).select(
        "seed", "tree", "node", "n.feature", "n.threshold", "n.left", "n.right", "n.size", "n.depth"
    )


class PackedForest:
    """Trees of one or more forests as padded numpy arrays, ready to broadcast."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["seed", "tree"]).reset_index(drop=True)
        self.seeds = sorted(int(s) for s in rows["seed"].unique())
        self.psi = int(rows["psi"].iloc[0])
        width = int(max(len(v) for v in rows["feature"]))
        n = len(rows)
        self.feature = np.zeros((n, width), dtype=np.int64)
        self.threshold = np.zeros((n, width))
        # Node ``j`` has its right child at ``2 * j`` and its left one at ``2 * j + 1``; a leaf leads to itself.
        self.child = np.zeros((n, 2 * width), dtype=np.int32)
        self.leaf_path = np.zeros((n, width))
        self.tree_seed = rows["seed"].to_numpy(dtype=np.int64)
        self.depth = np.zeros(n, dtype=np.int64)
        for i, r in rows.iterrows():
            m = len(r["feature"])
            leaf = np.asarray(r["feature"]) < 0
            self.feature[i, :m] = np.where(leaf, 0, r["feature"])
            self.threshold[i, :m] = r["threshold"]
            self.child[i, 0:2 * m:2] = np.where(leaf, np.arange(m), r["right"])
            self.child[i, 1:2 * m:2] = np.where(leaf, np.arange(m), r["left"])
            depth = np.asarray(r["depth"], dtype=np.float64)
            self.leaf_path[i, :m] = depth + average_path_length(np.asarray(r["size"], dtype=np.float64))
            self.depth[i] = depth.max()
        self.norm = float(average_path_length(np.array([self.psi], dtype=np.float64))[0]) or 1.0

    @classmethod
    def collect(cls, forest: DataFrame) -> PackedForest:
        return cls(forest.toPandas())

    def path_lengths(self, x: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Path length of every row through each of the given trees, shape (rows, trees).

        The trees are walked one after the other, so that the nodes of the tree in hand stay in the
        processor's cache; each step takes all rows one level down.
        """
        b = len(x)
        by_feature = np.ascontiguousarray(x.T).ravel()  # feature ``f`` of row ``i`` sits at ``f * b + i``
        rows = np.arange(b)
        out = np.empty((b, trees.size))
        # Each step writes into the same few arrays. All positions are valid, and "clip" saves numpy a copy to check them.
        at, place, value, limit, left = np.empty(b, np.int64), np.empty(b, np.int64), np.empty(b), np.empty(b), np.empty(b, bool)
        for i, tree in enumerate(trees):
            start, child, threshold = self.feature[tree] * b, self.child[tree].astype(np.int64), self.threshold[tree]
            at[:] = 0
            for _ in range(self.depth[tree]):
                start.take(at, out=place, mode="clip")
                place += rows
                by_feature.take(place, out=value, mode="clip")
                threshold.take(at, out=limit, mode="clip")
                np.less_equal(value, limit, out=left)
                at *= 2
                at += left
                child.take(at, out=place, mode="clip")
                at, place = place, at
            out[:, i] = self.leaf_path[tree].take(at)
        return out

    def raw_scores(self, x: np.ndarray, seed: int) -> np.ndarray:
        trees = np.flatnonzero(self.tree_seed == seed)
        mean_path = self.path_lengths(x, trees).mean(axis=1)
        return -np.power(2.0, -mean_path / self.norm)


def score_forest(df: DataFrame, forest: DataFrame, features: Sequence[str], key: str = "post_id",
                 keep: Sequence[str] = (), packed: PackedForest | None = None) -> DataFrame:
    """``(key, keep..., seed, raw_score)`` for every row and every fitted seed."""
    ship_package(df.sparkSession)
    packed = packed or PackedForest.collect(forest)
    shared = df.sparkSession.sparkContext.broadcast(packed)
    feats = list(features)
    key_type = df.schema[key].dataType
    fields = [T.StructField(key, key_type)] + [df.schema[c] for c in keep] + [
        T.StructField("seed", T.IntegerType()), T.StructField("raw_score", T.DoubleType())]

    def walk(batches):
        model = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=np.float64)
            for seed in model.seeds:
                out = pdf[[key, *keep]].copy()
                out["seed"] = np.int32(seed)
                out["raw_score"] = model.raw_scores(x, seed)
                yield out

    return _spread(df.select(key, *keep, *feats)).mapInPandas(walk, T.StructType(fields))


def _spread(df: DataFrame) -> DataFrame:
    """An input read from small files (up to ``SPREAD_BYTES``) is split evenly over all cores.

    Walking the trees is the costly step and runs per partition. The decision uses the sizes of
    the files the frame reads, so nothing is executed to make it; a large scan is already split
    into many partitions and is left as it is, so no shuffle is added at scale.
    """
    from coordscope import artifacts

    spark = df.sparkSession
    if artifacts.is_small(spark, df, SPREAD_BYTES):
        return df.repartition(2 * spark.sparkContext.defaultParallelism)
    return df
