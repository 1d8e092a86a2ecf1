"""Copy lookups kept up to date without reading earlier posts again.

A lookup counts the distinct authors of each text or keyword set. Counts can't be added up, since an author may come
back, but sets of authors can be merged. So each period of collection keeps its own table of (lookup, hash, author), written
once and only with authors that no earlier period has for the hash. New posts are compared with these tables alone, and
only hashes that gained an author are counted anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.plans.tables import PostTables
from coordscope.sources import posts as S

PAIR = ["lookup", "hash", "author_hash"]


def hash_authors(posts: DataFrame) -> DataFrame:
    """(lookup, hash, author_hash), one row each, of the texts and keyword sets of posts; lookup is ``text`` or ``keywords``."""
    hashes = F.array(F.struct(F.lit("text").alias("lookup"), X.text_hash("original_text").alias("hash")),
                     F.struct(F.lit("keywords").alias("lookup"), X.kw_fingerprint("english_keywords").alias("hash")))
    return (posts.where(P.counts_as_author("author_hash")).select(F.explode(hashes).alias("key"), "author_hash")
            .select("key.*", "author_hash").where("hash <> ''").distinct())


def changes(known: DataFrame, added: DataFrame) -> DataFrame:
    """(lookup, hash, authors_before, authors_after) of the hashes that gained authors and now have two or more."""
    gained = added.groupBy("lookup", "hash").agg(F.count("*").alias("gained"))
    before = known.join(gained, ["lookup", "hash"], "left_semi").groupBy("lookup", "hash").agg(F.count("*").alias("authors_before"))
    both = gained.join(before, ["lookup", "hash"], "left").withColumn("authors_before", F.coalesce("authors_before", F.lit(0).cast("bigint")))
    return both.select("lookup", "hash", "authors_before", (F.col("authors_before") + F.col("gained")).alias("authors_after")).where("authors_after >= 2")


def updated(lookup: DataFrame, changed: DataFrame, name: str) -> DataFrame:
    """The rows of a lookup table (hash, count) with the changed counts of lookup ``name`` in place of the old ones."""
    hash_col, count_col = lookup.columns
    new = changed.where(F.col("lookup") == name).select(F.col("hash").alias(hash_col), F.col("authors_after").alias(count_col))
    return lookup.join(new, hash_col, "left_anti").unionByName(new)


def refresh_lookups(spark: SparkSession, folder: str, since: Sequence[str]) -> DataFrame:
    """Update both lookups with the posts collected from the last time in ``since`` (UTC) on, and return what changed.

    ``since`` lists the times of all updates so far, in order. Each period between them is read once, when its table is
    missing. The updated lookups are written as ``dup_lookup`` and ``kw_lookup`` below the last time's folder. Running an
    update again reads what it wrote. In a folder of post files earlier periods stay as they are when files are added.
    """
    posts = S.read_posts(spark, PostTables(spark, folder).posts_path)
    source, collected = PostTables(spark, folder).posts_path, F.col("ingested_at")

    def base(name: str, time: str) -> str:
        return artifacts.stream_base(spark, f"lookups/{''.join(c for c in time if c.isalnum())}/{name}", source)

    def period(begin: str | None, end: str | None, earlier: DataFrame | None) -> DataFrame:
        inside = posts if begin is None else posts.where(collected >= F.lit(begin).cast("timestamp"))
        inside = inside if end is None else inside.where(collected < F.lit(end).cast("timestamp"))
        found = hash_authors(inside)
        return found if earlier is None else found.join(earlier, PAIR, "left_anti")

    known = None
    for begin, end in zip([None, *since], since):
        own = artifacts.build_or_reuse(spark, base("authors", end), lambda: period(begin, end, known))
        known = own if known is None else known.unionByName(own)
    last = since[-1]
    added = artifacts.build_or_reuse(spark, base("new_authors", last), lambda: period(last, None, known))
    changed = artifacts.build_or_reuse(spark, base("changes", last), lambda: changes(known, added))
    for name, table, columns in (("text", "dup_lookup", ["text_hash", "cross_author_dup_count"]),
                                 ("keywords", "kw_lookup", ["kw_fingerprint", "kw_fingerprint_shared"])):
        def build() -> DataFrame:
            counted = known.where(F.col("lookup") == name).groupBy("hash").agg(F.count("*").alias("authors")).where("authors >= 2")
            return updated(counted.toDF(*columns), changed, name)

        artifacts.build_or_reuse(spark, base(table, last), build)
    return changed
