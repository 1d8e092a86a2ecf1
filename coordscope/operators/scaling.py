"""Preparing the feature matrix: cleaning, log transform, robust scaling, score clipping.

Every step is a column expression. Fitted values (medians, ranges, clip bounds) are computed by
one aggregation each and kept as small tables so that new data is scaled exactly like the
training data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.operators.stats import dbl, percentiles

# Heavy-tailed count features that are log-transformed before scaling (training model).
LOG1P_FEATURES = [
    "text_len",
    "kw_count",
    "cross_author_dup_count",
    "kw_fingerprint_shared",
    "author_posts_per_day",
    "author_min_interval_sec",
    "author_unique_themes",
]

# Clip bounds of raw anomaly scores, as percentiles.
CLIP_LOW = 0.001
CLIP_HIGH = 0.999


def clean(col: str) -> Column:
    """Cast to double; null, NaN and +-infinity become 0.0."""
    x = dbl(col)
    bad = x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf"))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def clean_matrix(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("post_id",)) -> DataFrame:
    return df.select(*keep, *[clean(c).alias(c) for c in features])


def prepare_matrix(df: DataFrame, features: Sequence[str], log_features: Sequence[str] = LOG1P_FEATURES,
                   keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """Clean then log-transform in one projection."""
    cols = []
    for c in features:
        x = clean(c)
        cols.append((F.log1p(x) if c in log_features else x).alias(c))
    return df.select(*keep, *cols)


def fit_robust_scaler(spark: SparkSession, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, center, scale)``: median and interquartile range (1 when the range is 0)."""
    q = percentiles(df, features, [0.25, 0.5, 0.75])
    rows = []
    for c in features:
        q25, q50, q75 = q[c]
        center = q50 if q50 is not None else 0.0
        iqr = (q75 - q25) if q75 is not None and q25 is not None else 0.0
        rows.append((c, float(center), float(iqr) if iqr != 0 else 1.0))
    return spark.createDataFrame(rows, "feature string, center double, scale double")


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (r["center"], r["scale"]) for r in scaler.collect()}


def apply_robust_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]], features: Sequence[str],
                        keep: Sequence[str] = ("post_id",)) -> DataFrame:
    return df.select(
        *keep, *[((dbl(c) - F.lit(scaler[c][0])) / F.lit(scaler[c][1])).alias(c) for c in features]
    )


def fit_clip_bounds(spark: SparkSession, raw: DataFrame, column: str = "raw_score") -> DataFrame:
    """``(lo, hi)``: the 0.1th and 99.9th percentiles of the raw scores."""
    lo, hi = percentiles(raw, [column], [CLIP_LOW, CLIP_HIGH])[column]
    return spark.createDataFrame([(lo, hi)], "lo double, hi double")


def organic_score(raw: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] then min-max to [0, 1]; 0 when the span is 0."""
    if lo is None or hi is None or hi <= lo or math.isclose(hi, lo, rel_tol=0.0, abs_tol=0.0):
        return F.lit(0.0)
    clipped = F.greatest(F.lit(lo), F.least(F.lit(hi), raw))
    return (clipped - F.lit(lo)) / F.lit(hi - lo)
