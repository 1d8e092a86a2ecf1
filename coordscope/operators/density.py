"""Density clustering of posts on a grid of the scaled feature space, as Spark jobs.

The post features are mostly flags and small counts, so after robust scaling the posts fall
into far fewer grid cells than there are posts. The clustering runs on cells:

1. Every post is mapped to the cell ``floor(x / width)`` of its nine scaled features; one
   aggregation gives each cell its weight (posts) and centroid.
2. A cell is *dense* when it holds at least ``min_samples`` posts. Density level ``j`` keeps
   the cells holding at least ``min_samples * 2**j`` posts, so the levels nest.
3. Dense cells that are face neighbours (one coordinate differs by one) are linked at every
   level both reach; the connected components of all levels are found together by label
   propagation keyed by (level, cell): each round a join and a min aggregation over the edges
   plus a shortcut to the label's own label, checkpointed so the lineage stays short, until no
   label changes.
4. Components holding at least ``min_cluster_size`` posts form the condensed tree (a component's
   parent is the component one level down that contains it). Clusters are chosen from it by
   excess of mass (see ``excess_of_mass``) and numbered from 0 in the order of their smallest
   cell key; the cells of a chosen component take its number, all other posts are noise (-1).
5. A post in a sparse cell joins the cluster of its heaviest clustered face neighbour, if any.
   Membership strength = weight of the post's cell / weight of the cluster's heaviest cell.

``min_cluster_size`` scales with the table: 2000 posts per 500 000 (at least 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.session import checkpoint_dir

MIN_SAMPLES = 20
CLUSTER_SIZE_PER_500K = 2000
CELL_WIDTH = 0.5


def min_cluster_size(n: int) -> int:
    return max(2, int(round(CLUSTER_SIZE_PER_500K * n / 500_000)))


def _coords(features: Sequence[str], width: float):
    return [F.floor(F.col(c) / width).cast("int").alias(f"__c{i}") for i, c in enumerate(features)]


def _key(cols: Sequence) -> F.Column:
    return F.concat_ws(",", *[c.cast("string") for c in cols])


def cells(scaled: DataFrame, features: Sequence[str], width: float = CELL_WIDTH, key: str = "post_id") -> DataFrame:
    """``(key, cell)`` per post: the grid cell of its scaled features."""
    coords = scaled.select(key, *_coords(features, width))
    k = len(features)
    return coords.select(key, _key([F.col(f"__c{i}") for i in range(k)]).alias("cell"),
                         *[f"__c{i}" for i in range(k)])


def _neighbour_keys(k: int) -> F.Column:
    keys = []
    for i in range(k):
        for delta in (-1, 1):
            keys.append(_key([F.col(f"__c{j}") + delta if j == i else F.col(f"__c{j}") for j in range(k)]))
    return F.array(*keys)


def excess_of_mass(tree: Sequence[tuple[int, str, int, str | None]], min_samples: float) -> list[tuple[int, str]]:
    """Clusters chosen by excess of mass from the condensed tree of big components.

    ``tree`` rows are ``(level, label, size, parent label)`` of the components holding at least
    ``min_cluster_size`` posts; level ``j`` has density ``lambda_j = min_samples * 2**j``. A cluster
    is a chain of components while each has exactly one big child; it ends when none or several
    big children remain (a split). Its stability is the sum over its levels of
    ``(lambda_{j+1} - lambda_j) * size_j``, that is each post's density span inside it. Bottom up,
    a cluster is kept when its stability is at least that of the clusters chosen below it. The
    whole dense data (a single root) is never chosen as one cluster.
    """
    nodes = {(lvl, label): (size, parent) for lvl, label, size, parent in tree}
    children: dict[tuple[int, str], list[tuple[int, str]]] = {}
    for (lvl, label), (_, parent) in nodes.items():
        if lvl > 0 and (lvl - 1, parent) in nodes:
            children.setdefault((lvl - 1, parent), []).append((lvl, label))

    def chain(start: tuple[int, str]) -> tuple[float, list[tuple[int, str]], list[tuple[int, str]]]:
        stability, node = 0.0, start
        while True:
            stability += min_samples * 2.0 ** node[0] * nodes[node][0]
            kids = sorted(children.get(node, []))
            if len(kids) != 1:
                return stability, kids, [start]
            node = kids[0]

    def choose(start: tuple[int, str]) -> tuple[float, list[tuple[int, str]]]:
        stability, kids, own = chain(start)
        if len(kids) >= 2:
            below = [choose(kid) for kid in kids]
            total = sum(b[0] for b in below)
            if total > stability:
                return total, [c for b in below for c in b[1]]
        return stability, own

    roots = sorted(key for key in nodes if key[0] == 0)
    if len(roots) == 1:
        _, kids, _ = chain(roots[0])
        return [c for kid in kids for c in choose(kid)[1]] if len(kids) >= 2 else []
    return [c for root in roots for c in choose(root)[1]]


def fit(spark: SparkSession, post_cells: DataFrame, k: int, n: int,
        min_samples: int = MIN_SAMPLES, cluster_size: int | None = None) -> DataFrame:
    """Cell table ``(cell, weight, dense, cluster, strength)`` of the fitted clustering."""
    checkpoint_dir(spark)
    cluster_size = cluster_size or min_cluster_size(n)
    grid = post_cells.groupBy("cell", *[f"__c{i}" for i in range(k)]).agg(F.count(F.lit(1)).alias("weight"))
    grid = grid.checkpoint(eager=True)
    # Highest density level of a dense cell: weight >= min_samples * 2**top.
    top = F.floor(F.log2(F.col("weight") / F.lit(float(min_samples)))).cast("int")
    dense = grid.where(F.col("weight") >= min_samples).withColumn("top", top)
    nodes = dense.select("cell", "weight", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("lvl"))
    pairs = (
        dense.select(F.col("cell").alias("src"), F.col("top").alias("src_top"),
                     F.explode(_neighbour_keys(k)).alias("dst"))
        .join(dense.select(F.col("cell").alias("dst"), F.col("top").alias("dst_top")), "dst")
    )
    edges = pairs.select("src", "dst", F.explode(F.sequence(F.lit(0), F.least("src_top", "dst_top"))).alias("lvl"))
    edges = edges.checkpoint(eager=True)
    labels = nodes.select("lvl", "cell", F.col("cell").alias("label")).checkpoint(eager=True)
    while True:
        incoming = edges.join(labels.withColumnRenamed("cell", "dst"), ["lvl", "dst"]).select(
            "lvl", F.col("src").alias("cell"), "label")
        hooked = labels.unionByName(incoming).groupBy("lvl", "cell").agg(F.min("label").alias("label"))
        # Shortcut: a cell takes its label's label (labels only decrease, so this stays within the
        # component); the rounds then grow with the log of a component's diameter.
        jump = hooked.select("lvl", F.col("cell").alias("label"), F.col("label").alias("next"))
        updated = hooked.join(jump, ["lvl", "label"], "left").select(
            "lvl", "cell", F.least("label", F.coalesce("next", "label")).alias("label"))
        updated = updated.checkpoint(eager=True)
        changed = updated.join(labels.withColumnRenamed("label", "old"), ["lvl", "cell"]).where(
            F.col("label") != F.col("old")).count()
        labels = updated
        if changed == 0:
            break
    sizes = labels.join(nodes, ["lvl", "cell"]).groupBy("lvl", "label").agg(F.sum("weight").alias("size"))
    big = sizes.where(F.col("size") >= cluster_size)
    below = labels.select(F.col("lvl") + 1, "cell", F.col("label").alias("parent")).toDF("lvl", "cell", "parent")
    parents = labels.join(below, ["lvl", "cell"]).select("lvl", "label", "parent").distinct()
    # Big components of one level are disjoint, so each level has at most n / cluster_size of them.
    tree = [(r["lvl"], r["label"], int(r["size"]), r["parent"])
            for r in big.join(parents, ["lvl", "label"], "left").collect()]
    chosen = sorted(excess_of_mass(tree, float(min_samples)), key=lambda c: (c[1], c[0]))
    picked = spark.createDataFrame([(lvl, label, i) for i, (lvl, label) in enumerate(chosen)],
                                   "lvl int, label string, cluster int")
    core = labels.join(F.broadcast(picked), ["lvl", "label"]).select("cell", "cluster")
    # Sparse cells join the heaviest clustered neighbour's cluster; dense cells left outside every
    # chosen cluster stay noise.
    members = grid.join(core, "cell", "left")
    orphans = members.where(F.col("cluster").isNull() & (F.col("weight") < min_samples)).select(
        "cell", F.explode(_neighbour_keys(k)).alias("nb"))
    near = (
        orphans.join(core.withColumnRenamed("cell", "nb").withColumnRenamed("cluster", "nb_cluster"), "nb")
        .join(grid.select(F.col("cell").alias("nb"), F.col("weight").alias("nb_weight")), "nb")
        .groupBy("cell").agg(F.max_by("nb_cluster", F.struct("nb_weight", F.col("nb"))).alias("near_cluster"))
    )
    table = members.join(near, "cell", "left").select(
        "cell", "weight", (F.col("weight") >= min_samples).alias("dense"),
        F.coalesce("cluster", "near_cluster", F.lit(-1)).cast("int").alias("cluster"))
    heaviest = table.where("cluster >= 0").groupBy("cluster").agg(F.max("weight").alias("top"))
    return table.join(F.broadcast(heaviest), "cluster", "left").select(
        "cell", "weight", "dense", "cluster", F.coalesce(F.col("weight") / F.col("top"), F.lit(0.0)).cast("float").alias("strength"))


def _lookup(cells: DataFrame, table: DataFrame) -> DataFrame:
    """``cells``, taken from the written cell table, broadcast while that table is small."""
    return F.broadcast(cells) if artifacts.is_small(table.sparkSession, table) else cells


def assign(post_cells: DataFrame, table: DataFrame, key: str = "post_id") -> DataFrame:
    """``(key, cluster, cluster_prob)`` for every post; cells unknown to the table are noise."""
    return post_cells.join(_lookup(table.select("cell", "cluster", "strength"), table), "cell", "left").select(
        key,
        F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce("strength", F.lit(0.0)).cast("float").alias("cluster_prob"),
    )


def place(new_cells: DataFrame, table: DataFrame, k: int, key: str = "text_id") -> DataFrame:
    """Cluster of new points: their own cell's cluster, else the heaviest clustered face neighbour.

    Both look-ups start from the cells, which are written first: what they were derived from is computed only once.
    """
    own = artifacts.settle(new_cells, "new-cells").join(_lookup(table.select("cell", "cluster"), table), "cell", "left")
    clustered = table.where(F.col("cluster") >= 0).select(F.col("cell").alias("nb"), F.col("cluster").alias("nb_cluster"),
                                                          F.col("weight").alias("nb_weight"))
    near = (
        own.where(F.col("cluster").isNull() | (F.col("cluster") < 0))
        .select(key, F.explode(_neighbour_keys(k)).alias("nb"))
        .join(_lookup(clustered, table), "nb")
        .groupBy(key).agg(F.max_by("nb_cluster", F.struct("nb_weight", "nb")).alias("near_cluster"))
    )
    return own.join(near, key, "left").select(
        key, F.coalesce(F.when(F.col("cluster") >= 0, F.col("cluster")), "near_cluster", F.lit(-1)).cast("int")
        .alias("cluster"))

