"""Profiles of the post and feature tables: describe, nulls, value counts, histograms, outliers,
correlation, collinearity, sanity checks and a one-row overview.

Each profile is a fixed number of aggregation passes over the table, whatever its size; the
long (one row per feature) form is produced by exploding one aggregated row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coordscope.functions import posts as P
from coordscope.operators.stats import dbl, percentiles


def _explode(row_structs: list, df: DataFrame) -> DataFrame:
    return df.select(F.explode(F.array(*row_structs)).alias("__r")).select("__r.*")


def describe(df: DataFrame, features: Sequence[str], key: str = "feature") -> DataFrame:
    """count, mean, sample std (null below 2 values), min, q25, q50, q75, max per column."""
    aggs = []
    for c in features:
        x = dbl(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    q = percentiles(df, features, [0.25, 0.5, 0.75])
    structs = [
        F.struct(
            F.lit(c).alias(key),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            *[F.lit(v).cast("double").alias(name) for v, name in zip(q[c], ("q25", "q50", "q75"))],
            F.col(f"{c}__max").alias("max"),
        )
        for c in features
    ]
    return _explode(structs, row)


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count and percent per column of a table as stored, in column order."""
    cols = raw.columns
    row = raw.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"__{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.coalesce(F.col(f"__{i}"), F.lit(0)).cast("bigint").alias("null_count"),
            (100.0 * F.coalesce(F.col(f"__{i}"), F.lit(0)) / F.col("__n")).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return _explode(structs, row)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and non-null value: count and share of the column's non-null rows."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
            )
            for c in columns
        ]
    )
    counts = (
        df.select(F.explode(pairs).alias("__p"))
        .select("__p.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "count", (F.col("count") / total).alias("share"))


def _more_than_three_distinct(df: DataFrame, features: Sequence[str]) -> dict[str, bool]:
    """Exact test of '> 3 distinct non-null values' in three bounded aggregation passes."""
    mm = df.agg(*[F.min(dbl(c)).alias(f"{c}__lo") for c in features],
                *[F.max(dbl(c)).alias(f"{c}__hi") for c in features]).first()
    second = df.agg(
        *[F.min(F.when(dbl(c) > F.lit(mm[f"{c}__lo"]), dbl(c))).alias(c) for c in features
          if mm[f"{c}__lo"] is not None]
    ).first() if any(mm[f"{c}__lo"] is not None for c in features) else None
    result = {c: False for c in features}
    probes = []
    for c in features:
        lo, hi = mm[f"{c}__lo"], mm[f"{c}__hi"]
        if lo is None or lo == hi or second is None or second[c] is None or second[c] == hi:
            continue
        probes.append((c, second[c], hi))
    if probes:
        third = df.agg(
            *[F.count(F.when((dbl(c) > F.lit(s)) & (dbl(c) < F.lit(h)), 1)).alias(c) for c, s, h in probes]
        ).first()
        for c, _, _ in probes:
            result[c] = third[c] > 0
    return result


def histogram(df: DataFrame, features: Sequence[str], bins: int = 60, clip: bool = False) -> DataFrame:
    """Equal-width bins between min and max (or the 99th percentile when ``clip``).

    Features with at most three distinct values are left out; bins without values give no row.
    """
    wide = [c for c, ok in _more_than_three_distinct(df, features).items() if ok]
    schema = "feature string, bin int, lower double, upper double, count bigint"
    if not wide:
        return df.sparkSession.createDataFrame([], schema)
    bounds = df.agg(*[F.min(dbl(c)).alias(f"{c}__lo") for c in wide],
                    *[F.max(dbl(c)).alias(f"{c}__hi") for c in wide]).first()
    p99 = percentiles(df, wide, [0.99]) if clip else {}
    specs = []
    for c in wide:
        lo = bounds[f"{c}__lo"]
        hi = p99[c][0] if clip else bounds[f"{c}__hi"]
        specs.append((c, lo, hi, (hi - lo) / bins))
    items = []
    for c, lo, hi, w in specs:
        x = dbl(c)
        if w > 0:
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
        else:
            b = F.lit(1)
        keep = x.isNotNull() & (x <= F.lit(hi)) if clip else x.isNotNull()
        items.append(F.when(keep, F.struct(F.lit(c).alias("feature"), b.alias("bin"))))
    exploded = df.select(F.explode(F.array(*items)).alias("__b")).where(F.col("__b").isNotNull()).select("__b.*")
    counts = exploded.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    spec_df = df.sparkSession.createDataFrame([(c, float(lo), float(w)) for c, lo, _, w in specs],
                                              "feature string, lo double, w double")
    return counts.join(F.broadcast(spec_df), "feature").select(
        "feature",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        "count",
    )


def iqr_outliers(df: DataFrame, features: Sequence[str], fence: float = 3.0) -> DataFrame:
    """p1, quartiles, p99, max and the percent of rows outside Q1 - 3 IQR .. Q3 + 3 IQR."""
    q = percentiles(df, features, [0.01, 0.25, 0.5, 0.75, 0.99])
    outside = {}
    for c in features:
        p1, q25, q50, q75, p99 = q[c]
        iqr = q75 - q25
        outside[c] = (dbl(c) < F.lit(q25 - fence * iqr)) | (dbl(c) > F.lit(q75 + fence * iqr))
    any_out = F.greatest(*[F.coalesce(o, F.lit(False)).cast("int") for o in outside.values()])
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.max(dbl(c)).alias(f"{c}__max") for c in features],
        *[F.sum(F.coalesce(o, F.lit(False)).cast("int")).alias(f"{c}__out") for c, o in outside.items()],
        F.sum(any_out).alias("__any"),
    )
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(q[c][0]).cast("double").alias("p1"),
            F.lit(q[c][1]).cast("double").alias("q25"),
            F.lit(q[c][2]).cast("double").alias("q50"),
            F.lit(q[c][3]).cast("double").alias("q75"),
            F.lit(q[c][4]).cast("double").alias("p99"),
            F.col(f"{c}__max").alias("max"),
            (100.0 * F.col(f"{c}__out") / F.col("__n")).alias("outside_pct"),
        )
        for c in features
    ]
    structs.append(
        F.struct(
            F.lit("any").alias("feature"),
            *[F.lit(None).cast("double").alias(k) for k in ["p1", "q25", "q50", "q75", "p99", "max"]],
            (100.0 * F.col("__any") / F.col("__n")).alias("outside_pct"),
        )
    )
    return _explode(structs, row)


def pearson_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """r for every ordered pair, including a = b; null when a side is constant.

    Two aggregation passes: the means, then the centred second moments of all pairs (numerically
    stable for features of very different scale). Each pair is computed once and mirrored.
    """
    first = df.agg(*[F.avg(dbl(c)).alias(c) for c in features],
                   *[(F.min(dbl(c)) < F.max(dbl(c))).alias(f"{c}__varies") for c in features]).first()
    means = first
    varies = {c: bool(first[f"{c}__varies"]) for c in features}
    centred = {c: dbl(c) - F.lit(means[c] if means[c] is not None else 0.0) for c in features}
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    row = df.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}__{b}") for a, b in pairs]).first()
    structs = []
    for a in features:
        for b in features:
            i, j = sorted((a, b), key=features.index)
            saa, sbb, sab = row[f"{i}__{i}"], row[f"{j}__{j}"], row[f"{i}__{j}"]
            if not (varies[a] and varies[b]) or not saa or not sbb or saa <= 0 or sbb <= 0:
                r = None
            elif a == b:
                r = 1.0
            else:
                r = max(-1.0, min(1.0, sab / float(np.sqrt(saa) * np.sqrt(sbb))))
            structs.append((a, b, r))
    return df.sparkSession.createDataFrame(structs, "feature_a string, feature_b string, r double")


def high_corr_pairs(matrix: DataFrame, features: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Unordered pairs (a before b in ``features`` order) with |r| above the threshold."""
    order = {f: i for i, f in enumerate(features)}
    pos = F.create_map(*[x for f, i in order.items() for x in (F.lit(f), F.lit(i))])
    return matrix.where(
        (pos[F.col("feature_a")] < pos[F.col("feature_b")]) & (F.abs("r") > threshold)
    ).select("feature_a", "feature_b", "r", F.abs("r").alias("abs_r"))


def vif(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Variance inflation factor from the uncentred Gram matrix XᵀX (no intercept).

    The k(k+1)/2 sums are one aggregation; the k x k inverse is done on the driver. A singular
    Gram matrix gives null for every feature.
    """
    k = len(features)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = df.agg(*[F.sum(dbl(features[i]) * dbl(features[j])).alias(f"g{i}_{j}") for i, j in pairs]).first()
    g = np.zeros((k, k))
    for i, j in pairs:
        v = row[f"g{i}_{j}"] or 0.0
        g[i, j] = g[j, i] = v
    values: list[float | None] = [None] * k
    d = np.sqrt(np.diag(g))
    if np.all(d > 0):
        c = g / np.outer(d, d)
        if np.linalg.matrix_rank(c) == k:
            inv = np.linalg.inv(c)
            values = [float(inv[i, i]) for i in range(k)]
    rows = [(f, v) for f, v in zip(features, values)]
    out = df.sparkSession.createDataFrame(rows, T.StructType([T.StructField("feature", T.StringType()),
                                                               T.StructField("vif", T.DoubleType())]))
    status = (F.when(F.col("vif").isNull(), F.lit(None).cast("string"))
              .when(F.col("vif") > 10, "high").when(F.col("vif") > 5, "medium").otherwise("ok"))
    return out.withColumn("status", status)


QUALITY_CHECKS = [
    "density_formula",
    "duplicate_flag",
    "sentiment_range",
    "has_author_binary",
    "duplicate_ratio_range",
    "jaccard_range",
    "posts_per_day_positive",
    "text_len_nonnegative",
]


def quality_checks(features: DataFrame) -> DataFrame:
    """Eight sanity checks over the post feature table; nulls count as violations."""
    def ok(cond):
        return F.coalesce(cond, F.lit(False))

    c = F.col
    passing = {
        "density_formula": F.abs(c("kw_density") - c("kw_count") / (c("text_len") + 1)) < 1e-6,
        "duplicate_flag": (c("is_duplicate") == 1) == (c("cross_author_dup_count") > 0),
        "sentiment_range": c("sentiment").between(-1, 1),
        "has_author_binary": c("has_author").isin(0, 1),
        "duplicate_ratio_range": c("author_duplicate_ratio").between(0, 1),
        "jaccard_range": c("author_mean_jaccard").between(0, 1),
        "posts_per_day_positive": c("author_posts_per_day") > 0,
        "text_len_nonnegative": c("text_len") >= 0,
    }
    row = features.agg(*[F.sum(F.when(ok(cond), 0).otherwise(1)).alias(name) for name, cond in passing.items()])
    structs = [
        F.struct(
            F.lit(name).alias("check"),
            (F.coalesce(F.col(name), F.lit(0)) == 0).alias("passed"),
            F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violations"),
        )
        for name in QUALITY_CHECKS
    ]
    return _explode(structs, row)


def eda_summary(spark: SparkSession, typed: DataFrame, dup: DataFrame) -> DataFrame:
    """One-row overview of the typed post table.

    The leading domain and language come from one grouped pass (both columns exploded into
    ``(column, value)`` pairs), posts per author from a second, so the table is scanned a fixed
    number of times.
    """
    base = typed.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.countDistinct(F.when(F.col("has_author") == 1, F.col("author_hash"))).alias("real_authors"),
        (100.0 * F.sum("has_author") / F.count(F.lit(1))).alias("has_author_pct"),
        # As numbers: Python would turn times into its own local time zone.
        F.unix_micros(F.min("ts")).alias("min_ts"),
        F.unix_micros(F.max("ts")).alias("max_ts"),
    ).first()
    pairs = F.array(F.struct(F.lit("domain").alias("k"), F.col("domain").alias("v")),
                    F.struct(F.lit("language").alias("k"), F.col("language").alias("v")))
    counts = (typed.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("v").isNotNull())
              .groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("k").agg(F.sum("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy("k").orderBy(F.desc("n"), F.asc("v")))
    top = counts.withColumn("rk", rank).where(F.col("rk") == 1).join(totals, "k").collect()
    leaders = {r["k"]: (r["v"], 100.0 * r["n"] / r["total"]) for r in top}
    top_domain, top_domain_pct = leaders.get("domain", (None, None))
    top_language, top_language_pct = leaders.get("language", (None, None))
    per_author = typed.where(F.col("has_author") == 1).groupBy("author_hash").agg(F.count(F.lit(1)).alias("n"))
    median_posts = percentiles(per_author, ["n"], [0.5])["n"][0]
    max_authors = dup.agg(F.max("cross_author_dup_count")).first()[0] or 0
    schema = (
        "total_posts bigint, real_authors bigint, has_author_pct double, min_ts bigint, max_ts bigint, "
        "top_domain string, top_domain_pct double, top_language string, top_language_pct double, "
        "median_posts_per_author double, max_authors_per_text bigint"
    )
    return spark.createDataFrame(
        [(
            base["total_posts"], base["real_authors"], base["has_author_pct"], base["min_ts"], base["max_ts"],
            top_domain, top_domain_pct, top_language, top_language_pct,
            None if median_posts is None else float(median_posts), int(max_authors),
        )],
        schema,
    ).withColumns({c: F.timestamp_micros(c) for c in ("min_ts", "max_ts")})


def table_profile(spark: SparkSession, stored: DataFrame, required: Sequence[str]) -> DataFrame:
    """Each required column: present, Spark type name; plus stored rows and distinct post ids."""
    types = {f.name: f.dataType.simpleString().lower() for f in stored.schema.fields}
    counts = stored.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.countDistinct("post_id") if "post_id" in types else F.lit(None).cast("bigint")).alias("distinct_post_ids"),
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in types).alias("present"),
            F.lit(types.get(c)).cast("string").alias("data_type"),
            F.col("row_count"),
            F.col("distinct_post_ids").cast("bigint").alias("distinct_post_ids"),
        )
        for c in required
    ]
    return _explode(structs, counts)


def hash_sample(df: DataFrame, frac: float, seed: int, key: str = "post_id") -> DataFrame:
    """Rows kept by a pseudo-random function of the key and seed alone (repeatable, split-proof).

    A row's unit value is the first 52 bits of the hex MD5 of ``'<key>:<seed>'`` over 2**52; rows
    under ``frac`` are kept, so copies of a row are kept or dropped together.
    """
    digits = F.substring(F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}"))), 1, 13)
    unit = F.conv(digits, 16, 10).cast("bigint") / float(1 << 52)
    return df.where(unit < F.lit(frac))


def known_authors(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Posts of real authors with at least ``min_posts`` posts (semi-join on the qualifying set)."""
    real = posts.where(P.is_real_author("author_hash"))
    qualifying = real.groupBy("author_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_posts)
    return real.join(qualifying.select("author_hash"), "author_hash", "left_semi")
