"""Text quality by compression: which of two dictionaries shortens a text more.

One Zstandard dictionary is built from texts labelled good and one from texts labelled bad. A text
that compresses better with the good dictionary resembles the good texts. The difference of both
compressed sizes, divided by the larger one, is turned into a probability by a logistic curve fitted on
other labelled texts, together with how far the text shrinks at all (endless repetition does).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import labelled_sample, prepare_workers

PIECE, PIECES = 1024, 8  # bytes and number of evenly spaced pieces that a text lends to a dictionary
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
BLOCK = 8192  # bytes compressed at a time, so that a dictionary counts as much in a long text as in a short one


def spread_pieces(data: bytes) -> list[bytes]:
    """Up to PIECES pieces of a text, evenly spaced from its start to its end."""
    starts = sorted({int(s) for s in np.linspace(0, max(0, len(data) - PIECE), min(PIECES, len(data) // PIECE + 1))})
    return [data[s:s + PIECE] for s in starts]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(dictionary)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)


def size_features(text: str | None, good: bytes, bad: bytes) -> tuple[float, ...]:
    """Inputs of the logistic curve: the normalised size difference, the shrinkage, and their product."""
    data = (text or "").encode("utf-8", "replace")
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)] or [data]
    with_good, with_bad = (sum(len(_compressor(d).compress(b)) for b in blocks) for d in (good, bad))
    difference = (with_bad - with_good) / max(with_good, with_bad)
    shrinkage = float(np.log(min(with_good, with_bad) / (len(data) + 16)))
    return difference, min(shrinkage, -0.5), min(shrinkage, -0.5) ** 2, difference * shrinkage


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Newton's method on standardised columns; returns means, scales and weights, the constant last."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) / len(y) + ridge * w
        curve = (z * (p * (1 - p))[:, None]).T @ z / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, w


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        z = (np.array(size_features(text, self.good, self.bad)) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30))))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = 4000,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Fit on about ``per_class`` labelled documents of each class (1 good, 0 bad).

    Half of them lend pieces to the dictionaries, the other half calibrate the score over whole
    texts. Both classes must occur with enough text for a dictionary, else ValueError. An empty table of documents
    gives None, with which ``quality_score`` is 0.5.
    """
    if docs.isEmpty():
        return None
    spark = docs.sparkSession
    prepare_workers(spark)
    sample = settle(labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
                    .withColumn("calibrates", F.pmod(F.hash("id"), F.lit(2)) == 1), "quality")

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([spread_pieces(t.encode("utf-8", "replace")) for t in texts])

    lent = sample.where("not calibrates").select("label", F.explode(pieces("text")).alias("piece")).collect()
    dictionaries = []
    for label in (1, 0):
        samples = sorted(bytes(r["piece"]) for r in lent if r["label"] == label)
        if len(samples) < 8:
            raise ValueError(f"too few documents labelled {label} to build a dictionary")
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 8))
        dictionaries.append(zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes())
    good, bad = dictionaries

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([list(size_features(t, good, bad)) for t in texts])

    rows = sample.where("calibrates").select("id", "label", features("text").alias("x")).orderBy("id").collect()
    y = np.array([r["label"] for r in rows], float)
    if not 0 < y.sum() < len(y):
        raise ValueError("both classes are needed to calibrate the score")
    return QualityModel(good, bad, *fit_logistic(np.array([r["x"] for r in rows]), y))


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Score from 0 (bad) to 1 (good) of each whole text; null reads as empty."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The documents, all columns and repeated rows included, whose score reaches ``threshold``."""
    return docs.where(quality_score(model, F.col(text_col)) >= threshold)
