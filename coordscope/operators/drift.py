"""Drift of features: how far the values of each new day have moved away from those known before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.operators import ranks


def feature_drift(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(day, feature, posts, known_mean, day_mean, drift)`` per day and feature; ``rows`` has a column ``day``, null for known rows.

    ``drift`` is the Kolmogorov-Smirnov distance: the largest difference between the shares of known rows and of the day's
    rows up to any value. Equal values are counted before anything is sorted. Between two values of a day its share stays
    the same while the known share only grows, so the difference is largest at a value or right before one. Without known
    rows ``known_mean`` and ``drift`` are null.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    counts = artifacts.settle(rows.select("day", F.inline(entries)).groupBy("day", "feature", "value").agg(F.count("*").alias("n")), "drift")
    sums = counts.groupBy("day", "feature").agg(F.sum("n").alias("posts"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    known = sums.where("day is null").select("feature", F.col("posts").alias("known_posts"), F.col("mean").alias("known_mean"))
    days = sums.where("day is not null")

    # Known rows up to each value that occurs anywhere, then the day's own rows up to each of its values.
    values = counts.groupBy("feature", "value").agg(F.sum(F.when(F.col("day").isNull(), F.col("n")).otherwise(0)).alias("known"))
    known_upto = ranks.average_ranks(values, "feature", "value", "known").select(
        "feature", "value", "known", (F.col("avg_rank") + (F.col("known") - 1) / 2).alias("known_upto"))
    new = counts.where("day is not null").join(known_upto, ["feature", "value"]).withColumn("series", F.struct("day", "feature"))
    placed = ranks.average_ranks(new, "series", "value", "n").withColumn("upto", F.col("avg_rank") + (F.col("n") - 1) / 2)
    sizes = days.join(F.broadcast(known), "feature", "left")
    at = F.abs(F.col("known_upto") / F.col("known_posts") - F.col("upto") / F.col("posts"))
    before = F.abs((F.col("known_upto") - F.col("known")) / F.col("known_posts") - (F.col("upto") - F.col("n")) / F.col("posts"))
    drift = (placed.join(F.broadcast(sizes.select("day", "feature", "posts", "known_posts")), ["day", "feature"])
             .groupBy("day", "feature").agg(F.max(F.greatest(at, before)).alias("drift")))
    return sizes.join(drift, ["day", "feature"]).select(
        "day", "feature", "posts", "known_mean", F.col("mean").alias("day_mean"), "drift")
