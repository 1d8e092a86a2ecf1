"""Small statistics helpers: exact percentiles, long-form stat rows, safe ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dbl(name: str) -> Column:
    return F.col(name).cast("double")


def percentiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated percentiles of several columns (distributed; see ``quantiles``)."""
    from coordscope.operators.quantiles import series_percentiles

    values = series_percentiles(df, [dbl(c) for c in columns], probs)
    return dict(zip(columns, values))


def splittable(totals: DataFrame) -> DataFrame:
    """Deal the rows of an aggregate anew before it is joined back to the rows it sums up.

    Otherwise the join takes over the partitioning of the aggregate, and adaptive execution can't
    split a key that holds a large share of the rows.
    """
    return totals.hint("rebalance")


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` for a join that shuffles both tables, so that neither is ever gathered on the driver to be broadcast.

    For joins that run many times over tables that grow with the input: each looks small enough to broadcast,
    but together they fill the driver's memory.
    """
    return side.hint("merge")
