"""Exact global ranks and lowest rows of tables of any size.

A global ``row_number()`` or ``rank()`` over a whole table makes Spark move every row into one
task. Here the rows are range-partitioned on the ordering columns instead and the rows before each partition
are summed up in a small table of one row per partition and group, which is joined back. The range
partitioned frame is checkpointed, so that sums and positions see the same partitions.

To find the lowest rows nothing is sorted but the few rows near the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordscope.session import checkpoint_dir

BRACKET = 0.001  # share of all rows on either side of the limit that is looked at exactly
ACCURACY = 10_000


def _ranged(df: DataFrame, group: str, order: Sequence[Column | str], weight: Column) -> DataFrame:
    """``df`` range-partitioned by group and order, with ``__pid``, the weight ``__before`` of its group's rows in earlier partitions, and ``size`` of the group."""
    checkpoint_dir(df.sparkSession)
    partitions = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    parted = df.repartitionByRange(partitions, group, *order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    every = Window.partitionBy(group)
    earlier = every.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = parted.groupBy("__pid", group).agg(F.sum(weight).alias("n"))
    return parted.join(sums.select("__pid", group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"),
                                   F.sum("n").over(every).alias("size")), ["__pid", group])


def positions(df: DataFrame, group: str, order: Sequence[Column | str]) -> DataFrame:
    """``df`` with each row's position ``at`` (from 0) in its group by ``order``, and the group's ``size``.

    A group may span any number of partitions. Null is a group of its own if ``group`` is a struct.
    """
    inside = F.row_number().over(Window.partitionBy("__pid", group).orderBy(*order)) - 1
    return _ranged(df, group, order, F.lit(1)).withColumn("at", F.col("__before") + inside).drop("__pid", "__before")


def average_ranks(values: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """``values`` with ``avg_rank``, the mean rank of the ``count`` observations that share a row's value within its group.

    ``values`` has one row per group and distinct value.
    """
    until = Window.partitionBy("__pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("__before") + F.sum(count).over(until)
    return (_ranged(values, group, [value], F.col(count)).withColumn("avg_rank", last - (F.col(count) - 1) / 2.0)
            .drop("__pid", "__before", "size"))


def lowest(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """The ``k`` first rows by ``order``, which must be total and begin with a number; null comes first.

    A sketch gives two values between which the last wanted row should lie, and counts tell whether it does. All rows
    before the first value are taken, and only those between both are ranked. ``df`` is read several times, so write it
    first if it is costly.
    """
    if k <= 0:
        return df.limit(0)
    key = order[0] if isinstance(order[0], Column) else F.col(order[0])
    n = df.count()
    if k >= n:
        return df
    share = [max(0.0, k / n - BRACKET), min(1.0, k / n + BRACKET)]
    low, high = df.agg(F.percentile_approx(key, share, ACCURACY)).first()[0] or (None, None)
    before = F.coalesce(key < F.lit(low), F.lit(True))
    upto = F.coalesce(key <= F.lit(high), F.lit(True))
    counts = df.agg(F.count_if(before).alias("before"), F.count_if(upto).alias("upto")).first()
    taken = counts["before"]
    if taken > k:
        before, taken = F.lit(False), 0
    if counts["upto"] < k:
        upto = F.lit(True)
    near = positions(df.where(~before & upto).withColumn("__all", F.lit(0)), "__all", order)
    return df.where(before).unionByName(near.where(F.col("at") < k - taken).select(*df.columns))
