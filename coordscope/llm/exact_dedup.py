"""Exact duplicates of texts, with very frequent texts taken out before the shuffle.

Texts are compared by SHA-256. A Misra-Gries sketch over all digests names the ones that may be
frequent; their exact counts and survivors, at most ``tracked`` rows, are broadcast, so rows of frequent
texts are decided where they are read. The other digests are shuffled as usual; none of them can
be frequent, so no task gets a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import numbered, without

TRACKED = 4096  # digests a sketch follows; one with more than a few times 1 / TRACKED of all rows is always found


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Of equal texts the row with the largest id is kept; null counts as the empty text. Null ids
    come after all others. Of rows that share text and id exactly one is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    rows = settle(docs.select(F.col(id_col).alias("id"), digest.alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    sketch = rows.agg(F.expr(f"approx_top_k(digest, {tracked // 4}, {tracked})").alias("top"))
    frequent = sketch.select(F.explode("top.item").alias("digest"))
    winners = settle(rows.join(F.broadcast(frequent), "digest").groupBy("digest")
                     .agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size")), "frequent")
    heavy = (rows.join(F.broadcast(winners), "digest")
             .select("id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
                     "digest"))
    same = Window.partitionBy("digest")
    light = (rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
             .withColumn("best", F.max(F.struct("id", "row")).over(same))
             .select("id", F.col("best.id").alias("keep_id"), F.count("*").over(same).alias("group_size"),
                     (F.col("row") == F.col("best.row")).alias("kept"), "digest"))
    return heavy.union(light).withColumnRenamed("digest", "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """``docs``, all columns, with one row of each text: the one with the largest id.

    Null ids come after all others. Each row is decided by itself, whatever other rows have its id.
    """
    rows, row = numbered(docs)
    judged = exact_copies(rows.select(F.struct(F.col(id_col).alias("id"), F.col(row).alias("row")).alias("id"), F.col(text_col).alias("text")),
                          "id", "text", tracked)
    return without(rows, judged.where(~F.col("kept")).select(F.col("id.row").alias(row)), row)
