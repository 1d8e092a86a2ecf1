"""Model operators: exact ranks, isolation forest invariants, density clusters, scoring stream."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coordscope.operators import density as D
from coordscope.operators import iforest as IF
from coordscope.operators import inference as INF
from coordscope.operators import ranks
from coordscope.plans import scoring as SCR
from coordscope.plans import training as TR
from coordscope.plans.tables import PostTables
from coordscope.streaming import score_stream as ST


def test_row_rank_matches_sort(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"id": np.arange(2000), "v": rng.integers(0, 50, 2000).astype(float)})
    got = ranks.positions(spark.createDataFrame(pdf).withColumn("all", F.lit(0)), "all", ["v", "id"]).withColumn("rank", F.col("at") + 1).toPandas().sort_values("id")
    want = pdf.sort_values(["v", "id"]).assign(rank=np.arange(1, 2001)).sort_values("id")
    assert got["rank"].tolist() == want["rank"].tolist()


def test_lowest_any_k(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = sorted(r.id for r in ranks.lowest(df, 137, ["v", "id"]).collect())
    want = sorted(sorted(range(1000), key=lambda i: ((i * 7919) % 1000, i))[:137])
    assert got == want


def test_average_ranks_ties(spark):
    pdf = pd.DataFrame({"g": ["a"] * 6 + ["b"] * 3, "v": [3.0, 1.0, 1.0, 2.0, 3.0, 3.0, 5.0, 5.0, 4.0]})
    got = ranks.average_ranks(spark.createDataFrame(pdf).groupBy("g", "v").agg(F.count("*").alias("n")), "g", "v", "n").toPandas()
    got = {(r.g, r.v): r.avg_rank for r in got.itertuples()}
    for g, part in pdf.groupby("g"):
        expected = part.assign(r=part["v"].rank(method="average")).drop_duplicates("v")
        for r in expected.itertuples():
            assert got[(g, r.v)] == r.r


def _blobs(n=5000, outliers=20, seed=3):
    # Made-up points: two dense blobs plus a few far-away outliers.
    rng = np.random.default_rng(seed)
    half = (n - outliers) // 2
    a = rng.normal(0.0, 0.3, size=(half, 4))
    b = rng.normal(5.0, 0.3, size=(n - outliers - half, 4))
    o = rng.uniform(15.0, 25.0, size=(outliers, 4)) * rng.choice([-1, 1], size=(outliers, 4))
    x = np.vstack([a, b, o])
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(4)])
    pdf.insert(0, "post_id", np.arange(len(pdf), dtype=np.int64))
    return pdf, set(range(n - outliers, n))


def test_forest_finds_planted_outliers_and_is_split_proof(spark):
    pdf, planted = _blobs()
    feats = [f"f{i}" for i in range(4)]
    df = spark.createDataFrame(pdf)
    forest = IF.fit_forest(df, feats, trees=64, sample_size=256, seeds=[42]).cache()
    a = IF.score_forest(df.repartition(7), forest, feats).toPandas().sort_values("post_id")
    b = IF.score_forest(df.repartition(3), forest, feats).toPandas().sort_values("post_id")
    assert np.array_equal(a["raw_score"].to_numpy(), b["raw_score"].to_numpy())
    assert ((a["raw_score"] >= -1.0) & (a["raw_score"] < 0.0)).all()
    lowest = set(a.nsmallest(len(pdf) // 100, "raw_score")["post_id"])
    assert len(planted & lowest) >= 18
    refit = IF.fit_forest(df.repartition(5), feats, trees=64, sample_size=256, seeds=[42])
    c = IF.score_forest(df, refit, feats).toPandas().sort_values("post_id")
    assert np.allclose(a["raw_score"].to_numpy(), c["raw_score"].to_numpy())


def test_trees_draw_from_the_whole_table(spark):
    pdf, _ = _blobs(n=20000, outliers=0)
    df = spark.createDataFrame(pdf)
    rows, psi = IF.tree_rows(df, ["f0", "f1"], trees=300, sample_size=32, seeds=[42])
    assert psi == 32
    drawn = rows.select("post_id", "tree").toPandas()
    assert not drawn.duplicated().any() and drawn["tree"].nunique() == 300
    assert drawn.groupby("tree").size().min() >= 32 and len(drawn) < 4 * 300 * 32
    assert drawn["post_id"].nunique() > 10_000  # far more posts than any one tree holds
    assert abs(drawn["post_id"].mean() / pdf["post_id"].mean() - 1) < 0.05
    forest = IF.fit_forest(df, ["f0", "f1"], trees=8, sample_size=32, seeds=[42, 7]).toPandas()
    assert len(forest) == 16 and (forest["psi"] == 32).all()
    assert all(s[0] == 32 for s in forest["size"])


def test_identical_rows_score_identically(spark):
    pdf = pd.DataFrame({"post_id": np.arange(300, dtype=np.int64), "f0": np.r_[np.zeros(150), np.arange(150)],
                        "f1": np.r_[np.ones(150), np.arange(150) % 7]})
    df = spark.createDataFrame(pdf)
    forest = IF.fit_forest(df, ["f0", "f1"], trees=32, sample_size=128)
    scores = IF.score_forest(df, forest, ["f0", "f1"]).toPandas()
    same = scores[scores.post_id < 150]["raw_score"]
    assert same.nunique() == 1


def test_density_recovers_two_blobs(spark):
    pdf, planted = _blobs(n=4000, outliers=10)
    feats = [f"f{i}" for i in range(4)]
    df = spark.createDataFrame(pdf)
    post_cells = D.cells(df, feats, width=0.5)
    table = D.fit(spark, post_cells, len(feats), len(pdf), min_samples=20, cluster_size=500)
    assigned = D.assign(post_cells, table).toPandas().set_index("post_id").sort_index()
    blob_a = assigned.loc[: (4000 - 10) // 2 - 1, "cluster"]
    blob_b = assigned.loc[(4000 - 10) // 2: 4000 - 11, "cluster"]
    assert blob_a.mode()[0] >= 0 and blob_b.mode()[0] >= 0
    assert blob_a.mode()[0] != blob_b.mode()[0]
    assert (assigned.loc[sorted(planted), "cluster"] == -1).all()


def test_new_points_are_computed_once_to_be_placed(spark):
    computed = spark.sparkContext.accumulator(0)

    def coordinate(value):
        computed.add(1)
        return value

    points = spark.createDataFrame([(1, 0), (2, 1), (3, 5)], "text_id long, value int").withColumn(
        "__c0", F.udf(coordinate, "int").asNondeterministic()("value"))
    table = spark.createDataFrame([("0", 30, 4)], "cell string, weight long, cluster int")
    placed = D.place(points.select("text_id", F.col("__c0").cast("string").alias("cell"), "__c0"), table, 1)
    assert dict(map(tuple, placed.collect())) == {1: 4, 2: 4, 3: -1}
    assert computed.value == 3


def test_stream_matches_batch_across_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = PostTables(spark, folder)
    model = TR.text_model(spark, folder, trees=16, sample_size=64)
    table = pq.read_table(os.path.join(folder, "incoming_texts.parquet")).to_pandas()
    table = table.sort_values("received_at").reset_index(drop=True)
    # A re-delivered text lands in a later file, as the collector does.
    again = table.iloc[[0]]
    parts = [table.iloc[: len(table) // 2], pd.concat([table.iloc[len(table) // 2:], again])]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "in")
    os.makedirs(source)
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    schema = pa.schema([("text_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("channel", pa.string()), ("content", pa.string()), ("lang_hint", pa.string())])
    pq.write_table(pa.Table.from_pandas(parts[0], schema=schema, preserve_index=False), os.path.join(source, "p0.parquet"))
    first = ST.run_to_end(spark, source, model, t.dup, t.kw, sink, checkpoint).count()
    pq.write_table(pa.Table.from_pandas(parts[1], schema=schema, preserve_index=False), os.path.join(source, "p1.parquet"))
    streamed = ST.run_to_end(spark, source, model, t.dup, t.kw, sink, checkpoint)
    assert first == parts[0]["text_id"].nunique()
    batch = SCR.score_texts(spark, INF.texts_of(t.incoming), model, t.dup, t.kw).toPandas().set_index("text_id").sort_index()
    got = streamed.toPandas()
    assert got["text_id"].is_unique
    got = got.set_index("text_id").sort_index()
    assert list(got.index) == list(batch.index)
    for col in ["organic_score", "verdict", "signals", "text_len", "kw_count", "cross_author_dup_count",
                "kw_fingerprint_shared", "is_duplicate"]:
        assert got[col].tolist() == batch[col].tolist(), col



def test_excess_of_mass_prefers_stable_children_and_never_the_single_root():
    # Root R (level 0) splits at level 1 into A and B; A splits again at level 2 into A1 and A2.
    tree = [(0, "R", 1000, None), (1, "A", 500, "R"), (1, "B", 400, "R"),
            (2, "A1", 240, "A"), (2, "A2", 240, "A"), (3, "A1", 200, "A1"), (3, "A2", 200, "A2")]
    # A: 2*500 = 1000; its children: A1 = 4*240 + 8*200 = 2560, A2 the same, so A1 and A2 win.
    assert D.excess_of_mass(tree, 1.0) == [(2, "A1"), (2, "A2"), (1, "B")]
    # A lone root that never splits gives no cluster; two roots are chosen as they are.
    assert D.excess_of_mass([(0, "R", 100, None), (1, "R", 90, "R")], 1.0) == []
    assert D.excess_of_mass([(0, "P", 100, None), (0, "Q", 80, None)], 1.0) == [(0, "P"), (0, "Q")]


def test_density_links_a_long_chain_of_cells(spark):
    # Made-up points: 60 dense cells in a row (one long component) and one separate blob.
    rows = [(i * 25 + j, i * 0.5 + 0.1, 0.1) for i in range(60) for j in range(25)]
    rows += [(1500 + j, 100.0, 100.0) for j in range(300)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["post_id", "a", "b"]))
    table = D.fit(spark, D.cells(df, ["a", "b"]), 2, len(rows), min_samples=20, cluster_size=200)
    sizes = sorted((r["cluster"], r["n"]) for r in table.groupBy("cluster").agg(F.sum("weight").alias("n")).collect())
    assert sizes == [(0, 1500), (1, 300)]


def test_post_scores_laws(spark, data_dir):
    from coordscope.plans import jobs

    folder = os.path.join(data_dir, "sf0.01")
    scored = jobs.post_scores(spark, folder).toPandas()
    posts = pq.read_table(os.path.join(folder, "posts.parquet"), columns=["post_id"]).to_pandas()
    assert scored["post_id"].is_unique and set(scored["post_id"]) == set(posts["post_id"])
    assert scored["organic_score"].between(0.0, 1.0).all() and np.isfinite(scored["organic_score"]).all()
    feats = PostTables(spark, folder).post_features.toPandas().set_index("post_id")
    joined = scored.set_index("post_id").join(feats[["cross_author_dup_count"]])
    # Exact copies shared by many authors score lower than typical posts.
    copied = joined[joined["cross_author_dup_count"] >= 5]["organic_score"]
    assert len(copied) > 0 and copied.median() < joined["organic_score"].median()


def test_score_batch_laws(spark, data_dir):
    from coordscope.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.score_batch(spark, folder).toPandas()
    texts = pq.read_table(os.path.join(folder, "incoming_texts.parquet"), columns=["text_id"]).to_pandas()
    assert got["text_id"].is_unique and set(got["text_id"]) == set(texts["text_id"])
    assert got["organic_score"].between(0.0, 1.0).all()
    assert (got["organic_score"] == got["organic_score"].round(4)).all()
    low = got[got["verdict"] == INF.MANIPULATIVE]["organic_score"]
    high = got[got["verdict"] == INF.ORGANIC]["organic_score"]
    assert (low <= 0.35).all() and (high >= 0.35).all()
    short = got[got["text_len"] < 30]
    assert short["signals"].str.contains(INF.MSG_SHORT, regex=False).all()


def test_density_fit_does_not_depend_on_partitioning(spark):
    pdf, _ = _blobs(n=3000, outliers=10)
    df = spark.createDataFrame(pdf)
    feats = ["f0", "f1", "f2", "f3"]
    tables = []
    for parts in (2, 7):
        cells = D.cells(df.repartition(parts), feats)
        table = D.fit(spark, cells, len(feats), len(pdf), min_samples=10, cluster_size=100)
        tables.append(sorted(tuple(r) for r in table.select("cell", "weight", "cluster").collect()))
    assert tables[0] == tables[1]
    assert {c for _, _, c in tables[0]} >= {0, 1}


def test_walking_a_forest_needs_little_memory_beside_its_result():
    import tracemalloc

    rng = np.random.default_rng(7)
    names = ["feature", "threshold", "left", "right", "size", "depth"]
    grown = [dict(zip(names, IF._build_tree(rng.normal(size=(64, 3)), rng, 6))) for _ in range(100)]
    forest = IF.PackedForest(pd.DataFrame([{"seed": 1, "tree": i, "psi": 64, **t} for i, t in enumerate(grown)]))
    x = rng.normal(size=(5000, 3))

    def plain(tree, row):
        node = 0
        while tree["feature"][node] >= 0:
            node = tree["left" if row[tree["feature"][node]] <= tree["threshold"][node] else "right"][node]
        return tree["depth"][node] + float(IF.average_path_length(np.array([tree["size"][node]]))[0])

    tracemalloc.start()
    lengths = forest.path_lengths(x, np.arange(100))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * lengths.nbytes
    assert lengths[:20].tolist() == [[plain(t, row) for t in grown] for row in x[:20]]
