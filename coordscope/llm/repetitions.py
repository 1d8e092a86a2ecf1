"""Stretches of text that repeat themselves: the same words over and over, as in loops of generated text or page furniture.

A run is a stretch of words with a period: words that far apart are equal, and no neighbouring word carries the
pattern on. Runs are found from Lyndon words, the words smaller than all their proper suffixes. Each run starts
its pattern somewhere with the longest Lyndon word of that place, either under the order of the words or under
the reverse order. The first phase of Baier's suffix sorting groups suffixes by just these Lyndon words, so it
is run once under each order; the rest of the sorting isn't needed. Each Lyndon word that is followed by its own copy
is then extended to both sides as far as the text agrees with itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.llm.common import prepare_workers

FOUND = "n_words bigint, runs array<struct<start:bigint, length:bigint, period:bigint>>, text string"


def lyndon_lengths(text: list[int]) -> list[int]:
    """For each place the length of the longest Lyndon word that starts there.

    Suffixes are kept in groups with a common beginning, in the order of these beginnings. From the last group to the
    first, the beginning of each group is appended to that of the nearest earlier suffixes of lower groups, which
    thereby leave their group for a new one right behind it. What a beginning has grown to in the end is a Lyndon word.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, length, lower = [0] * n, [0] * n, {}, [1] * n, [-1] * n
    head = 0
    for at, suffix in enumerate(order):
        if text[suffix] != text[order[head]]:
            head = at
        place[suffix], group[suffix] = at, head
        size[head] = at - head + 1
    end = n
    while end:
        head = group[order[end - 1]]
        members = sorted(order[head:end])
        width, times = length[members[0]], {}
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= head:
                before = lower[before]
            lower[suffix] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for suffix, count in times.items():
            grown.setdefault((-count, group[suffix]), []).append(suffix)
            length[suffix] += count * width
        for (_, old), leaving in sorted(grown.items()):
            size[old] -= len(leaving)
            new = old + size[old]
            size[new] = len(leaving)
            for at, suffix in enumerate(leaving, new):
                other = order[at]
                order[place[suffix]], place[other] = other, place[suffix]
                order[at], place[suffix], group[suffix] = suffix, at, new
        end = head
    return length


def common(text: list[int], a: int, b: int) -> int:
    """How many items agree from ``a`` and from ``b`` on, with a < b."""
    same, step, growing = 0, 8, True
    while step and b + same < len(text):
        if text[a + same:a + same + step] == text[b + same:b + same + step] and b + same + step <= len(text):
            same += step
            step = step * 2 if growing else step // 2
        else:
            step, growing = step // 2, False
    return same


def runs_of(text: list[int], min_words: int, min_periods: float) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_words`` words and ``min_periods`` periods, 3 or more.

    Of a run with three periods or more, the first Lyndon word with its length is followed by a whole copy.
    """
    n, back, found = len(text), text[::-1], set()
    for ordered in (text, [-word for word in text]):
        reached: dict[int, int] = {}
        for i, period in enumerate(lyndon_lengths(ordered)):
            after = i + period
            if after < n and text[i] == text[after] and reached.get(period, 0) < after + period and text[i:after] == text[after:after + period]:
                start = i - common(back, n - after, n - i)
                end = after + common(text, i, after)
                reached[period] = end
                if end - start >= max(min_words, min_periods * period):
                    found.add((start, end - start, period))
    return found


def repeating_stretches(words: np.ndarray, window: int) -> list[tuple[int, int]]:
    """(begin, end) of the stretches in which every ``window`` consecutive words occur twice or more in the whole text."""
    if len(words) <= window:
        return []
    key = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i:len(key) + i] + np.uint64(1)
    order = np.argsort(key)
    same = np.concatenate(([False], key[order][1:] == key[order][:-1], [False]))
    if not same.any():
        return []
    twice = np.zeros(len(key) + 2, np.int8)
    twice[order + 1] = same[1:] | same[:-1]
    edge = np.diff(twice)
    return list(zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) + window - 1).tolist()))


def text_runs(text: str | None, min_words: int, min_periods: float) -> tuple[int, list[tuple[int, int, int]], str]:
    """Number of words, runs by start and period, and the text without the repetitions."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    # Any so many words of a run stand in it a second time, one period on or back; all else can't be part of one.
    window = max(1, int(min_words * (1 - 2 / min_periods)))
    runs = []
    if len(words) >= min_words and len(numbers) < len(words):
        for begin, end in repeating_stretches(np.array(ids, np.uint64), window):
            if end - begin >= min_words:
                runs += [(start + begin, length, period) for start, length, period in runs_of(ids[begin:end], min_words, min_periods)]
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [word for word, drop in zip(words, np.cumsum(dropped)) if not drop]
    return len(ids), sorted((start, period, length) for start, length, period in runs), b" ".join(words).decode()


def repeated_runs(docs: DataFrame, min_words: int = 24, min_periods: float = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, text), one row per row of ``docs``.

    ``runs`` lists (start, length, period) of every run of at least ``min_words`` words and ``min_periods`` periods, by start and
    period; words are separated by ASCII white space and numbered from 0. ``text`` has the words that are left when each
    run keeps its first period only, joined by one space. Null and empty texts have no words, no runs and an empty text. Null
    and repeated ids are allowed, other columns are ignored.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods aren't found")
    prepare_workers(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [text_runs(text, min_words, min_periods) for text in texts]
        return pd.DataFrame({"n_words": [f[0] for f in found], "text": [f[2] for f in found],
                             "runs": [[{"start": s, "length": n, "period": p} for s, p, n in f[1]] for f in found]})[["n_words", "runs", "text"]]

    return docs.select(F.col(id_col).alias("id"), find(F.col(text_col)).alias("found")).select("id", "found.*")


def strongest(runs: Column) -> Column:
    """The run with most periods, compared exactly; ties go to the smallest start, then period. Null without runs."""
    def order(a: Column, b: Column) -> Column:
        gain = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(gain != 0, -F.sign(gain)).when(a["start"] != b["start"], F.sign(a["start"] - b["start"])).otherwise(F.sign(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
