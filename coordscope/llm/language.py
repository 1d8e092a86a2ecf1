"""Language of a text by its nearest centroid of character n-grams.

A text becomes a vector of hashed one- to three-byte n-grams over letters, weighted by TF-IDF and scaled to
length one. Each language has several centroids, found by clustering a bounded sample of its texts, so
plain prose and shouted or table-like texts need not share one. The closest centroid by cosine names
the language; a text farther from it than the centroid's own texts lie is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.llm.common import labelled_sample, prepare_workers

DIMENSIONS = 4096
# ASCII letters stay, other ASCII characters become spaces, bytes of other scripts stay.
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
WINDOW = 1 << 18
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    data = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-8", "replace").translate(LETTERS_ONLY), np.uint8)
    counts = np.zeros(DIMENSIONS, np.int64)
    for begin in range(0, len(data), WINDOW):
        part = data[begin:begin + WINDOW + 2].astype(np.uint32)
        h = np.zeros(len(part), np.uint32)
        for n in (1, 2, 3):
            size = len(part) - n + 1
            if size <= 0:
                break
            h = h[:size] * np.uint32(257) + part[n - 1:] + np.uint32(1)
            counts += np.bincount((h * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vector of counts times inverse document frequency."""
    vector = counts * idf
    return vector / max(np.linalg.norm(vector), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: unit centroids, and for each its members' least cosine."""
    centres = vectors[:1]
    for _ in range(min(k, len(vectors)) - 1):
        farthest = int(np.argmin((vectors @ centres.T).max(axis=1)))
        centres = np.vstack([centres, vectors[farthest]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    likeness = vectors @ centres.T
    nearest = np.argmax(likeness, axis=1)
    lowest = np.array([likeness[nearest == c, c].min(initial=1.0) for c in range(len(centres))])
    return centres, lowest


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    names: list[str]  # language of each centroid
    centres: np.ndarray
    lowest: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        if not self.names or not text or not has_letter(text):
            return UNKNOWN, 0.0, False
        likeness = self.centres @ tfidf(ngram_counts(text), self.idf).astype(np.float32)
        best = int(np.argmax(likeness))
        score = float(np.clip(likeness[best], 0, 1))
        return self.names[best], score, score >= self.lowest[best]


# Knows no language and finds every text to be ``und``.
NOTHING_LEARNED = LanguageModel(np.zeros(DIMENSIONS), [], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, texts = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        texts += len(batch)
        for text in batch["text"]:
            found += ngram_counts(text) > 0
    yield pd.DataFrame({"bucket": np.arange(-1, DIMENSIONS), "docs": np.append(texts, found)})


def fit_languages(docs: DataFrame, per_language: int = 600, centroids: int = 6, lang_col: str = "lang",
                  id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn from the texts with a known language in ``docs``.

    Document frequencies cover all of them; the centroids of each language come from about
    ``per_language`` of its texts, clustered in one task per language. Without any text of a known language
    this is a ValueError. If none of them has a letter, the result is ``NOTHING_LEARNED``.
    """
    prepare_workers(docs.sparkSession)
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = (known.select(F.col(text_col).alias("text")).mapInPandas(_document_frequencies, "bucket int, docs long")
              .groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas().set_index("bucket")["docs"])
    total = int(counts.get(-1, 0))
    if not total:
        raise ValueError("no text with a known language to learn from")
    idf = np.log((1 + total) / (1 + counts.drop(-1).sort_index().to_numpy())) + 0.05

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"])
        texts = [t for t in group["text"] if has_letter(t)]
        if not texts:
            return pd.DataFrame({"lang": [], "centre": [], "lowest": []})
        found, lowest = cluster(np.stack([tfidf(ngram_counts(t), idf) for t in texts]), centroids)
        return pd.DataFrame({"lang": group["label"].iloc[0], "centre": list(found), "lowest": lowest})

    sample = labelled_sample(known, known, lang_col, per_language, id_col, text_col)
    rows = (sample.groupBy("label").applyInPandas(centres, "lang string, centre array<double>, lowest double")
            .toPandas().sort_values("lang", kind="stable"))
    if rows.empty:
        return NOTHING_LEARNED
    return LanguageModel(idf, rows["lang"].tolist(), np.stack(rows["centre"]).astype(np.float32), rows["lowest"].to_numpy())


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score, accepted) for each whole text.

    ``lang`` is the nearest language and ``score`` its cosine; ``accepted`` is false when the text lies
    farther from the centroid than every text it was learned from. Null texts and texts without a
    letter give ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(t) for t in texts], columns=["lang", "score", "accepted"])

    return nearest(text)
