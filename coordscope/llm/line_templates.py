"""Boilerplate lines found by their templates and dropped from documents.

Works like a log parser with a tree of fixed depth. A line first goes to a leaf by its number of words and
its leading words; words with digits count as variable fields from the start. Within a leaf a word is part
of the template if enough documents have it at the same position, and a variable field otherwise.
Templates that recur across documents are boilerplate such as licence notes, page furniture and shared
passages: they stay in one document and are dropped from all others.

Short lines can be alike by chance and must recur in many documents; a long line that a second document has
is a copied passage. Copies are found by hashes of three quarters of the line, once for each quarter left out, so
words may have changed within one quarter.

Only leaves reached from enough documents are looked at, and equal lines are counted once, so a line that
a third of all documents share costs one row per task in each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import is_small
from coordscope.artifacts import settle

FIELD = "<*>"
LONG_WORDS = 50  # a line of more words is a passage
BROADCAST_BYTES = 16 << 20  # written size up to which a table is sent to all tasks; larger ones are joined by shuffle


def _small_side(df: DataFrame, name: str) -> DataFrame:
    written = settle(df, name)
    return F.broadcast(written) if is_small(df.sparkSession, written, BROADCAST_BYTES) else written


def _masked(line: Column) -> Column:
    """The line's words separated by one space, words with digits as variable fields."""
    spaced = F.when(line.rlike(r"\s\s|[\t\r\f]"), F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    return F.trim(F.when(line.rlike("[0-9]"), F.regexp_replace(spaced, "(?<![^ ])[^ 0-9]*+[0-9][^ ]*", FIELD)).otherwise(spaced))


def _passage_keys(words: Column) -> Column:
    """For a long line four hashes, each of its length and all words but one quarter; null for other lines."""
    n = F.size(words)
    cuts = [(n * i / 4).cast("int") for i in range(5)]
    quarters = [F.slice(words, cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in range(4)]
    return F.when(n > LONG_WORDS, F.array(*[F.xxhash64(n, F.lit(i), *quarters[:i], *quarters[i + 1:]) for i in range(4)]))


def copied_passages(lines: DataFrame) -> DataFrame:
    """(doc, line_no) of long lines that a document with a smaller id has too; ``lines`` has columns id, doc, line_no, passage."""
    passages = lines.select("id", "doc", "line_no", F.explode("passage").alias("key"))
    shared = _small_side(passages.groupBy("key").agg(F.countDistinct("doc").alias("docs"), F.min("id").alias("keep_id"))
                         .where("docs > 1").select("key", "keep_id"), "passages")
    return passages.join(shared, "key").where(~F.col("id").eqNullSafe(F.col("keep_id"))).select("doc", "line_no")


def recurring_lines(lines: DataFrame, depth: int = 3, min_docs: int = 10, min_words: int = 3, min_fixed: float = 0.7) -> DataFrame:
    """(leaf, line, template, keep_id, template_docs) for the lines of recurring templates, ``line`` as its XXH64.

    ``lines`` has columns doc, id, leaf, line (words separated by one space). A template recurs
    when at least ``min_docs`` documents have it, and counts if it has ``min_words`` words or more of which a share of
    ``min_fixed`` is fixed. ``keep_id`` is the smallest id among its documents.
    """
    distinct = lines.groupBy("leaf", "line").agg(F.countDistinct("doc").alias("docs"), F.min("id").alias("first_id"))
    # One row per word from here on, so the line itself is carried as a hash.
    words = (distinct.withColumn("words", F.split("line", " ")).withColumn("line", F.xxhash64("line"))
             .select("leaf", "line", "docs", "first_id", F.posexplode("words").alias("at", "word")))
    fixed = (words.groupBy("leaf", "at", "word").agg(F.sum("docs").alias("support"))
             .where((F.col("support") >= min_docs) | (F.col("at") < depth)).where(F.col("word") != FIELD)
             .select("leaf", "at", "word", F.lit(True).alias("fixed")))
    templates = (words.join(fixed, ["leaf", "at", "word"], "left")
                 .groupBy("leaf", "line", "docs", "first_id")
                 .agg(F.count("fixed").alias("kept"), F.count("*").alias("n"),
                      F.array_sort(F.collect_list(F.struct("at", F.when(F.col("fixed"), F.col("word")).otherwise(FIELD).alias("word"))))
                      .alias("parts"))
                 .where((F.col("n") >= min_words) & (F.col("kept") >= F.greatest(F.lit(min_words), min_fixed * F.col("n"))))
                 .select("leaf", "line", "docs", "first_id", F.array_join("parts.word", " ").alias("template")))
    recurring = (templates.groupBy("leaf", "template")
                 .agg(F.sum("docs").alias("template_docs"), F.min("first_id").alias("keep_id")).where(F.col("template_docs") >= min_docs))
    return templates.join(recurring, ["leaf", "template"]).select("leaf", "line", "template", "keep_id", "template_docs")


def drop_recurring_lines(docs: DataFrame, depth: int = 3, min_docs: int = 10, min_words: int = 3, min_fixed: float = 0.7,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_lines, n_dropped) of each document without its boilerplate lines.

    Lines whose template ``min_docs`` documents share are boilerplate, and lines of more than ``LONG_WORDS`` words that
    two documents share. Other lines keep their order and their exact text. Null texts stay null with no lines. Repeated rows are
    one document for the counts and are all returned; null ids are allowed. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    split = F.transform(F.transform(F.split("text", "\n"), _masked),
                        lambda line: F.struct(line.alias("line"), F.split(line, " ").alias("words")))
    lines = (rows.select("id", "doc", F.posexplode(split).alias("line_no", "found")).select("id", "doc", "line_no", "found.*")
             .where(F.size("words") >= min_words)
             .select("id", "doc", "line_no", "line", F.xxhash64(F.size("words"), F.slice("words", 1, depth)).alias("leaf"),
                     _passage_keys(F.col("words")).alias("passage")))
    hashed = settle(lines.drop("line"), "line-hashes")
    reached = _small_side(hashed.groupBy("leaf").agg(F.countDistinct("doc").alias("docs")).where(F.col("docs") >= min_docs)
                          .select("leaf"), "leaves")
    candidates = settle(lines.drop("passage").join(reached, "leaf", "left_semi"), "lines")
    found = recurring_lines(candidates, depth, min_docs, min_words, min_fixed)
    dropped = _small_side(candidates.withColumn("line", F.xxhash64("line")).join(found, ["leaf", "line"]).where(~F.col("id").eqNullSafe(F.col("keep_id")))
                          .select("doc", "line_no").union(copied_passages(hashed))
                          .groupBy("doc").agg(F.collect_set("line_no").alias("dropped")), "dropped")
    kept = F.filter(F.split("text", "\n"), lambda line, i: F.col("dropped").isNull() | ~F.array_contains("dropped", i))
    return rows.join(dropped, "doc", "left").select(
        "id", F.array_join(kept, "\n").alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
