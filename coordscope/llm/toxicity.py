"""Toxic texts found by a linear classifier over character n-grams weighted by class ratios.

Every n-gram is hashed to a bucket and counts once per text. Its value is the naive Bayes log-count
ratio: how much more often toxic texts have it than others. The buckets that tell the classes apart best
are kept, and a logistic regression over these scaled values decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import labelled_sample, prepare_workers

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (4, 5)
WINDOW = 1 << 18  # bytes of a text hashed at once


def hashed_ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all byte n-grams of the lower-cased text, window by window."""
    data = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    for begin in range(0, len(data), WINDOW):
        part = data[begin:begin + WINDOW + max(LENGTHS) - 1]
        for n in LENGTHS:
            if len(part) >= n:
                size = len(part) - n + 1
                h = np.full(size, n * 0x01000193, np.uint32)
                for j in range(n):
                    h ^= part[j:j + size]
                    h *= np.uint32(0x01000193)
                h ^= h >> np.uint32(15)
                h *= np.uint32(0x85EBCA6B)
                yield h >> np.uint32(32 - BUCKET_BITS)


def present(text: str | None) -> np.ndarray:
    """Sorted buckets that occur in the text."""
    seen = np.zeros(BUCKETS, bool)
    for buckets in hashed_ngrams(text):
        seen[buckets] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class ToxicityModel:
    place: np.ndarray  # for each bucket its feature number, or -1
    weights: np.ndarray  # regression weight times log-count ratio
    constant: float

    def features(self, text: str | None) -> np.ndarray:
        found = [f[f >= 0] for f in (self.place[b] for b in hashed_ngrams(text))]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[self.features(text)].sum() + self.constant, -30, 30))))


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label), present(text)] += 1
    used = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"bucket": used, "clean": counts[0, used], "toxic": counts[1, used]})


def _regression(rows: np.ndarray, features: np.ndarray, y: np.ndarray, ratio: np.ndarray,
                steps: int = 300, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression over sparse 0/1 features times their ratio, by Adam on the whole sample."""
    w, g1, g2 = (np.zeros(len(ratio) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, (w[:-1] * ratio)[features], len(y)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y
        slope = np.append(np.bincount(features, error[rows], len(ratio)) * ratio, error.sum()) / len(y)
        slope[:-1] += ridge * w[:-1]
        g1, g2 = 0.9 * g1 + 0.1 * slope, 0.99 * g2 + 0.01 * slope**2
        w -= 0.05 * (g1 / (1 - 0.9**step)) / (np.sqrt(g2 / (1 - 0.99**step)) + 1e-8)
    return w[:-1] * ratio, float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = 6000,
                 features: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel | None:
    """Fit on about ``per_class`` labelled documents of each class (1 toxic, 0 not) and their whole texts.

    The ``features`` buckets whose ratios are most certain enter the model; the others hardly tell the classes apart. Both classes
    must occur, else ValueError. An empty table of documents gives None, with which ``toxicity_score`` is 0.5.
    """
    if docs.isEmpty():
        return None
    prepare_workers(docs.sparkSession)
    sample = settle(labelled_sample(docs, labels, label_col, per_class, id_col, text_col), "toxicity")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        raise ValueError("both classes are needed to fit the classifier")
    counts = (sample.select("text", "label").mapInPandas(_bucket_counts, "bucket int, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    clean, toxic = counts["clean"].to_numpy() + 1.0, counts["toxic"].to_numpy() + 1.0
    ratio = np.log(toxic / (sizes[1] + 2)) - np.log(clean / (sizes[0] + 2))
    certainty = np.abs(ratio) / np.sqrt(1 / clean + 1 / toxic)
    best = np.lexsort((counts["bucket"], -certainty))[:features]
    place = np.full(BUCKETS, -1, np.int16)
    place[counts["bucket"].to_numpy()[best]] = np.arange(len(best))
    chosen = ToxicityModel(place, ratio[best], 0.0)

    @F.pandas_udf("array<int>")
    def active(texts: pd.Series) -> pd.Series:
        return pd.Series([chosen.features(t).astype(np.int32) for t in texts])

    rows = sample.select("id", "label", active("text").alias("x")).orderBy("id").toPandas()
    lengths = rows["x"].map(len).to_numpy()
    weights, constant = _regression(np.repeat(np.arange(len(rows)), lengths),
                                    np.concatenate([np.asarray(x, np.int64) for x in rows["x"]]),
                                    rows["label"].to_numpy(float), ratio[best])
    return ToxicityModel(place, weights, constant)


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Score from 0 to 1 (toxic) of each whole text; null reads as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
