"""Statistical single-word keyword scores of free texts, as Spark aggregations.

For each text the candidate terms (lower-cased words) are scored with the five statistics of
YAKE (Campos et al., 2020), lower is better:

* casing: how often the word is capitalised mid-sentence or written as an acronym;
* position: log log of (3 + median index of the sentences it appears in);
* frequency: term frequency over (mean + one standard deviation of all term frequencies);
* relatedness: variety of the words directly to its left and right (many different neighbours
  suggest a function word rather than a keyword);
* spread: share of the text's sentences that contain it.

score = relatedness * position / (casing + frequency / relatedness + spread / relatedness).

Texts are exploded into (sentence, word) rows; every statistic is a group-by over
(text, term) or a window over one sentence, and the best ``k`` terms per text are kept by a
``row_number() <= k`` limit that Spark applies per task before the shuffle. ``distinct_keywords`` also leaves out
other spellings of a better keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coordscope.functions.text import WS

TOP_KEYWORDS = 20
SENTENCE_END = r"[.!?]+"
# Punctuation stripped from both ends of a word: ASCII punctuation and the guillemets and curly quotes.
WORD_EDGE = r"\A[\p{Punct}\u00AB\u00BB\u201C\u201D\u2018\u2019]+|[\p{Punct}\u00AB\u00BB\u201C\u201D\u2018\u2019]+\z"
MIN_TERM_LENGTH = 3


def _words(texts: DataFrame, key: str) -> DataFrame:
    sentences = texts.select(key, F.posexplode(F.split(F.coalesce("text", F.lit("")), SENTENCE_END)).alias("sent", "s"))
    words = sentences.select(key, "sent", F.posexplode(F.split(F.col("s"), WS + "+")).alias("pos", "raw"))
    words = words.withColumn("raw", F.regexp_replace("raw", WORD_EDGE, ""))
    return words.where(F.length("raw") > 0).withColumn("term", F.lower("raw"))


def scored_terms(texts: DataFrame, key: str = "text_id") -> DataFrame:
    """``(key, term, score)`` for every candidate term of each text."""
    words = _words(texts, key)
    in_sentence = Window.partitionBy(key, "sent").orderBy("pos")
    words = words.withColumn("left", F.lag("term").over(in_sentence)).withColumn("right", F.lead("term").over(in_sentence))
    first_in_sentence = F.col("pos") == F.min("pos").over(Window.partitionBy(key, "sent"))
    words = words.withColumn("upper", (~first_in_sentence) & F.col("raw").rlike(r"\A\p{Lu}"))
    words = words.withColumn("acronym", (F.length("raw") > 1) & (F.col("raw") == F.upper("raw")) & F.col("raw").rlike(r"\p{Lu}"))
    per_text = words.groupBy(key).agg(F.countDistinct("sent").alias("sentences"))
    terms = words.groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf"),
        F.sum(F.col("upper").cast("int")).alias("tf_upper"),
        F.sum(F.col("acronym").cast("int")).alias("tf_acronym"),
        F.percentile("sent", 0.5).alias("median_sent"),
        F.countDistinct("sent").alias("sf"),
        F.countDistinct("left").alias("left_distinct"),
        F.count("left").alias("left_total"),
        F.countDistinct("right").alias("right_distinct"),
        F.count("right").alias("right_total"),
    )
    w = Window.partitionBy(key)
    terms = terms.withColumn("mean_tf", F.avg("tf").over(w)).withColumn(
        "std_tf", F.coalesce(F.stddev_pop("tf").over(w), F.lit(0.0))).withColumn("max_tf", F.max("tf").over(w))
    terms = terms.join(per_text, key)
    dl = F.when(F.col("left_total") > 0, F.col("left_distinct") / F.col("left_total")).otherwise(F.lit(0.0))
    dr = F.when(F.col("right_total") > 0, F.col("right_distinct") / F.col("right_total")).otherwise(F.lit(0.0))
    casing = F.greatest("tf_upper", "tf_acronym") / (1.0 + F.log(F.col("tf")))
    position = F.log(F.log(3.0 + F.col("median_sent")))
    frequency = F.col("tf") / (F.col("mean_tf") + F.col("std_tf"))
    relatedness = 1.0 + (dl + dr) * F.col("tf") / F.col("max_tf")
    spread = F.col("sf") / F.col("sentences")
    score = relatedness * position / (casing + frequency / relatedness + spread / relatedness)
    return terms.where(F.length("term") >= MIN_TERM_LENGTH).select(key, "term", score.alias("score"))


def keyword_scores(texts: DataFrame, key: str = "text_id", k: int = TOP_KEYWORDS) -> DataFrame:
    """``(key, rank, keyword, score)``: the ``k`` best single-word keywords of each text."""
    best = Window.partitionBy(key).orderBy("score", "term")
    return (
        scored_terms(texts, key).withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= k)
        .select(key, "rank", F.col("term").alias("keyword"), "score")
    )


def distinct_keywords(texts: DataFrame, key: str = "text_id", k: int = TOP_KEYWORDS, alike: int = 90) -> DataFrame:
    """``(key, rank, keyword, score)``: the ``k`` best keywords of each text, one of several nearly identical spellings.

    Taken best first, a term is left out if it is more than ``alike`` percent alike to one already taken, that is, if fewer
    than the remaining percentage of the longer word's characters must be inserted, deleted or replaced. Terms
    of a text meet in one row, so its size is bounded by the text.
    """
    def same_word(a: Column, b: Column) -> Column:
        longer = F.greatest(F.length(a), F.length(b))
        # Words of very different length are told apart without comparing them.
        near = F.abs(F.length(a) - F.length(b)) * 100 < (100 - alike) * longer
        return near & (F.levenshtein(a, b) * 100 < (100 - alike) * longer)

    def take(kept: Column, term: Column) -> Column:
        taken = F.exists(kept, lambda other: same_word(other["term"], term["term"]))
        return F.when((F.size(kept) >= k) | taken, kept).otherwise(F.concat(kept, F.array(term)))

    ordered = F.array_sort(F.collect_list(F.struct("score", "term")))
    kept = F.aggregate("terms", F.slice("terms", 1, 0), take)
    return (scored_terms(texts, key).groupBy(key).agg(ordered.alias("terms"))
            .select(key, F.posexplode(kept).alias("at", "kept"))
            .select(key, (F.col("at") + 1).alias("rank"), F.col("kept.term").alias("keyword"), "kept.score"))
