"""Exact percentiles of large columns without one task holding a whole column.

Spark's ``percentile`` aggregate is exact, but its final merge keeps every distinct value of the
column in a single task: over a table of billions of rows that task runs out of memory. Here the
same numbers (linear interpolation between the values at ranks ``floor`` and ``ceil`` of
``p * (n - 1)``, as numpy and ``percentile`` do) come from a few distributed passes:

1. ``count`` per series. A series of at most ``limit`` distinct values (flags and counts, however many
   rows they have) keeps its whole range; for the others ``approx_percentile`` (a bounded sketch per
   task) places each wanted rank between two values ``lo`` and ``hi`` (a bracket).
2. Conditional counts give, per bracket, the rows below ``lo`` and the rows inside. A bracket the
   sketch missed is opened to the whole range on that side; a bracket with more than ``limit``
   rows inside is narrowed by another ``approx_percentile`` over the rows inside only, until it
   stops shrinking (then it is held by a few tied values).
3. The rows inside the brackets are counted per distinct value; a running count within each
   bracket (one task per bracket, about ``limit`` distinct values at most) picks the values at
   the two ranks.

Series that need brackets are handled one by one, since a single pass with the conditions for all brackets of
many series was measured to be very slow.

A series is any double expression; ``None`` values are skipped, like every aggregate does, so a
``when(group_condition, x)`` series gives percentiles of one group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.operators.ranks import average_ranks

# Accuracy of the sketch: its rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Largest number of rows a bracket may hold when its values are ranked in one task.
BRACKET_LIMIT = 1_000_000
# Narrowing passes before a bracket is ranked whatever its size.
MAX_ROUNDS = 6


@dataclass
class _Bracket:
    series: int
    prob: float
    low_rank: int
    high_rank: int
    position: float
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    inside: int = 0
    counted: bool = False
    previous: int = 1 << 62
    stuck: bool = False


def _inside(x: Column, b: _Bracket) -> Column:
    cond = x.isNotNull()
    if b.lo is not None:
        cond = cond & (x >= F.lit(b.lo))
    if b.hi is not None:
        cond = cond & (x <= F.lit(b.hi))
    return cond


def _margin(accuracy: int) -> float:
    return 3.0 / accuracy


def _bound(values: list | None, index: int) -> float | None:
    if values is None or values[index] is None:
        return None
    return float(values[index])


def series_percentiles(df: DataFrame, series: Sequence[Column], probs: Sequence[float],
                       accuracy: int = ACCURACY, limit: int = BRACKET_LIMIT) -> list[list[float | None]]:
    """Exact percentiles ``probs`` of each double expression in ``series`` over ``df``."""
    probs = [float(p) for p in probs]
    if not series or not probs:
        return [[None] * len(probs) for _ in series]
    xs = [s.cast("double") for s in series]
    counts = df.agg(*[F.count(x).alias(f"n{i}") for i, x in enumerate(xs)]).first()
    sizes = [int(counts[f"n{i}"]) for i in range(len(xs))]
    long = [i for i, n in enumerate(sizes) if n > limit]
    if long:
        distinct = df.agg(*[F.approx_count_distinct(xs[i]).alias(f"d{i}") for i in long]).first()
        long = [i for i in long if distinct[f"d{i}"] > limit]
    short = [i for i in range(len(xs)) if i not in long]
    out: list[list[float | None]] = [[None] * len(probs) for _ in xs]
    for group in ([short] if short else []) + [[i] for i in long]:
        brackets = _brackets(df, [xs[i] for i in group], [sizes[i] for i in group], probs, accuracy, bool(group[0] in long))
        for i, values in zip(group, _ranked(df, [xs[i] for i in group], brackets, probs, accuracy, limit)):
            out[i] = values
    return out


def _brackets(df: DataFrame, xs: list[Column], sizes: list[int], probs: list[float], accuracy: int, sketch: bool) -> list[_Bracket]:
    """A bracket for each series and wanted rank: the whole range, or bounds from a ``sketch``."""
    delta = _margin(accuracy)
    grid = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, delta)})
    approx = df.agg(*[F.approx_percentile(x, grid, accuracy) for x in xs]).first() if sketch else None
    brackets = []
    for i, n in enumerate(sizes):
        for p in probs:
            if n == 0:
                continue
            position = (n - 1) * p
            b = _Bracket(i, p, int(math.floor(position)), int(math.ceil(position)), position)
            if approx is None:
                b.inside, b.counted, b.stuck = n, True, True
            else:
                if p - delta > 0:
                    b.lo = _bound(approx[i], grid.index(min(1.0, max(0.0, p - delta))))
                if p + delta < 1:
                    b.hi = _bound(approx[i], grid.index(min(1.0, max(0.0, p + delta))))
            brackets.append(b)
    return brackets


def _ranked(df: DataFrame, xs: list[Column], brackets: list[_Bracket], probs: list[float], accuracy: int,
            limit: int) -> list[list[float | None]]:
    """The percentiles of each series, after the brackets have been checked and narrowed."""
    if not brackets:
        return [[None] * len(probs) for _ in xs]
    rounds = 0
    while True:
        _count(df, xs, [b for b in brackets if not b.counted])
        missed = False
        for b in brackets:
            if b.below > b.low_rank:
                b.lo, b.counted, b.stuck, missed = None, False, False, True
            if b.below + b.inside < b.high_rank + 1:
                b.hi, b.counted, b.stuck, missed = None, False, False, True
        if missed:
            continue
        for b in brackets:
            # A bracket that narrowing did not shrink is held by a few tied values; grouping by
            # value in the last pass collapses them, so it is ranked as it is.
            b.stuck = b.stuck or b.inside >= b.previous or (b.lo is not None and b.lo == b.hi)
            b.previous = b.inside
        large = [b for b in brackets if b.inside > limit and not b.stuck]
        if not large or rounds >= MAX_ROUNDS:
            break
        _narrow(df, xs, large, accuracy)
        rounds += 1

    values = _pick(df, xs, brackets)
    out = [[None] * len(probs) for _ in xs]
    for b in brackets:
        key = (b.series, b.lo, b.hi)
        lower, higher = values.get((key, b.low_rank - b.below)), values.get((key, b.high_rank - b.below))
        if b.low_rank == b.high_rank or lower == higher:
            result = lower
        else:
            result = (b.high_rank - b.position) * lower + (b.position - b.low_rank) * higher
        out[b.series][probs.index(b.prob)] = result
    return out


def _count(df: DataFrame, xs: list[Column], todo: list[_Bracket]) -> None:
    if not todo:
        return
    aggs = []
    for j, b in enumerate(todo):
        x = xs[b.series]
        below = F.lit(0) if b.lo is None else F.when(x < F.lit(b.lo), 1).otherwise(0)
        aggs += [F.sum(below).alias(f"b{j}"), F.sum(F.when(_inside(x, b), 1).otherwise(0)).alias(f"i{j}")]
    row = df.agg(*aggs).first()
    for j, b in enumerate(todo):
        b.below, b.inside, b.counted = int(row[f"b{j}"] or 0), int(row[f"i{j}"] or 0), True


def _narrow(df: DataFrame, xs: list[Column], large: list[_Bracket], accuracy: int) -> None:
    delta = _margin(accuracy)
    aggs = []
    for j, b in enumerate(large):
        span = max(1, b.inside - 1)
        low = max(0.0, (b.low_rank - b.below) / span - delta)
        high = min(1.0, (b.high_rank - b.below) / span + delta)
        x = xs[b.series]
        aggs.append(F.approx_percentile(F.when(_inside(x, b), x), [low, high], accuracy).alias(f"a{j}"))
    row = df.agg(*aggs).first()
    for j, b in enumerate(large):
        values = row[f"a{j}"]
        if values is None:
            continue
        span = max(1, b.inside - 1)
        if (b.low_rank - b.below) / span - delta > 0 and values[0] is not None:
            b.lo = float(values[0])
        if (b.high_rank - b.below) / span + delta < 1 and values[1] is not None:
            b.hi = float(values[1])
        b.counted = False


def _pick(df: DataFrame, xs: list[Column], brackets: list[_Bracket]) -> dict[tuple, float]:
    """Values at the local ranks of every bracket: ``((series, lo, hi), local rank) -> value``.

    Brackets of one series with the same bounds (all of them, for a short series) share one range.
    """
    ranges: dict[tuple, set[int]] = {}
    for b in brackets:
        ranges.setdefault((b.series, b.lo, b.hi), set()).update({b.low_rank - b.below, b.high_rank - b.below})
    keys = list(ranges)
    probe = {key: _Bracket(key[0], 0.0, 0, 0, 0.0, key[1], key[2]) for key in keys}
    entries = F.array(*[
        F.when(_inside(xs[key[0]], probe[key]), F.struct(F.lit(j).alias("b"), xs[key[0]].alias("v")))
        for j, key in enumerate(keys)
    ])
    counts = (df.select(F.explode(entries).alias("r")).where(F.col("r").isNotNull())
              .select("r.b", "r.v").groupBy("b", "v").agg(F.count(F.lit(1)).alias("c")))
    upto = F.sum("c").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.create_map(*[x for j, key in enumerate(keys)
                            for x in (F.lit(j), F.array(*[F.lit(r).cast("bigint") for r in sorted(ranges[key])]))])
    ranked = counts.withColumn("upto", upto).withColumn("want", wanted[F.col("b")])
    # A value covers local ranks [upto - c, upto); keep the values covering a wanted rank.
    hit = F.exists("want", lambda r: (r >= F.col("upto") - F.col("c")) & (r < F.col("upto")))
    out: dict[tuple, float] = {}
    for r in ranked.where(hit).select("b", "v", "upto", "c", "want").collect():
        for rank in r["want"]:
            if r["upto"] - r["c"] <= rank < r["upto"]:
                out[(keys[r["b"]], rank)] = r["v"]
    return out


def grouped_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float], limit: int = BRACKET_LIMIT) -> DataFrame:
    """``(group, q)``: exact percentiles ``probs`` of ``value`` per group value, as an array.

    Groups with at most ``limit`` values use Spark's ``percentile`` (its final merge then holds at most ``limit`` values).
    Heavier groups (at most rows / ``limit`` of them) are counted per distinct value and ranked together over all
    tasks, so the number of passes doesn't depend on how many there are.
    """
    probs = [float(p) for p in probs]
    rows = df.select(group, F.col(value).cast("double").alias("__v"))
    heavy = settle(rows.groupBy(group).agg(F.count("__v").alias("__n")).where(F.col("__n") > limit), "heavy-groups")
    if heavy.isEmpty():
        return rows.groupBy(group).agg(F.percentile("__v", probs).alias("q"))
    marked = rows.join(F.broadcast(heavy), rows[group].eqNullSafe(heavy[group]), "left").select(rows[group], "__v", "__n")
    light = marked.where("__n is null").groupBy(group).agg(F.percentile("__v", probs).alias("q"))
    values = marked.where("__n is not null and __v is not null").groupBy(group, "__n", "__v").agg(F.count("*").alias("__c"))
    # A value covers the positions from 0 in [upto - c, upto).
    placed = average_ranks(values, group, "__v", "__c").withColumn("__upto", F.col("avg_rank") + (F.col("__c") - 1) / 2)

    def at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("__upto") - F.col("__c")) & (position < F.col("__upto")), F.col("__v")))

    picked = []
    for i, p in enumerate(probs):
        position = F.lit(p) * (F.col("__n") - 1)
        picked += [at(F.floor(position)).alias(f"low{i}"), at(F.ceil(position)).alias(f"high{i}")]
    quantiles = []
    for i, p in enumerate(probs):
        position, low, high = F.lit(p) * (F.col("__n") - 1), F.col(f"low{i}"), F.col(f"high{i}")
        quantiles.append(F.when(low == high, low).otherwise(
            (F.ceil(position) - position) * low + (position - F.floor(position)) * high))
    return light.unionByName(placed.groupBy(group, "__n").agg(*picked).select(group, F.array(*quantiles).alias("q")))
