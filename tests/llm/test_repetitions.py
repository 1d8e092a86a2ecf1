from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from coordscope.llm import repetitions as R


def plain_lyndon(text):
    """Longest Lyndon word at each place: up to the next smaller suffix."""
    return [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]


def plain_runs(text, min_words, min_periods):
    found = {}
    for period in range(1, len(text) // 2 + 1):
        start = 0
        for i in range(period, len(text) + 1):
            if i == len(text) or text[i] != text[i - period]:
                if i - start >= max(min_words, min_periods * period):
                    found.setdefault((start, i - start), period)  # the smallest period of a stretch comes first
                start = i - period + 1
    return {(start, length, period) for (start, length), period in found.items()}


def fibonacci(n):
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_lyndon_words_and_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    texts = [[rng.randrange(letters) for _ in range(rng.randrange(1, 60))] for _ in range(300)]
    texts += [t[:7] * 5 + t for t in texts[:50]] + [fibonacci(120), [bin(i).count("1") % 2 for i in range(128)], list(range(40)), list(range(40))[::-1]]
    for text in texts:
        assert R.lyndon_lengths(text) == plain_lyndon(text)
        assert R.runs_of(text, 3, 3) == plain_runs(text, 3, 3)
        assert R.runs_of(text, 12, 4) == plain_runs(text, 12, 4)


def test_texts_keep_the_first_period_of_each_run(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "go " * 24, "go " * 23, " x y " * 30, "a b c " * 8 + "d", "long " * 50_000, "go " * 24 + "x " + "y z " * 20]
    for _ in range(120):
        words = [rng.choice("abcdefghijkl") for _ in range(rng.randrange(90))]
        at, period = rng.randrange(90), rng.randrange(1, 12)
        texts.append(" ".join(words[:at] + words[at:at + period] * rng.randrange(12) + words[at:]))
    docs = spark.createDataFrame([(i % 70 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = sorted(((r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in R.repeated_runs(docs.coalesce(3)).collect()))
    expected = []
    for text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 24, 3) if len(words) < 1000 else {(0, len(words), 1)}
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((len(words), sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)
    assert any(len(runs) > 1 for _, runs, _ in got)
    assert R.repeated_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_chosen_exactly(spark):
    runs = [(9, 30, 10), (5, 24, 8), (0, 24, 8), (7, 29, 10)]
    best = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:long,length:long,period:long>>").select(R.strongest(F.col("runs"))).collect()
    assert tuple(best[0][0]) == (0, 24, 8) and best[1][0] is None
