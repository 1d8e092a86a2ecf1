"""Scoring new texts: six text features, verdict, plain-language reasons and batch summaries.

The features of a new text are computed from the text alone plus the two copy lookups of the
post table, joined by broadcast when small. The same transformation serves batch and stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.functions import text as X
from coordscope.operators import lookups
from coordscope.operators.quantiles import series_percentiles
from coordscope.operators.stats import dbl
from coordscope.sources import texts as TX

TEXT_FEATURES = ["text_len", "kw_count", "kw_density", "cross_author_dup_count", "kw_fingerprint_shared",
                 "is_duplicate"]

# Count features log-transformed before scaling in the text model.
TEXT_LOG1P = ["text_len", "kw_count", "cross_author_dup_count", "kw_fingerprint_shared"]

VERDICT_THRESHOLD = 0.35
MANIPULATIVE = "Manipulatif"
ORGANIC = "Organik"

# Reason thresholds: keyword density above this is abnormal; a text shorter than this is bot-like.
DENSITY_LIMIT = 0.08
SHORT_TEXT = 30

# The reason messages, in the order they are reported; {n} is the count of accounts.
MSG_EXACT_COPY = "Bu metnin tam kopyasi {n} farkli hesap tarafindan paylasilmis."
MSG_SHARED_KEYWORDS = "Ayni anahtar kelime kombinasyonu {n} farkli hesapta gorulmus."
MSG_DENSITY = "Anahtar kelime yogunlugu anormal derecede yuksek."
MSG_SHORT = "Metin cok kisa (bot tarzi)."
MSG_FOREST_ONLY = "Izolasyon Ormani bu metni genel ornuntuden sapma olarak tespit etti."

SIGNAL_SEPARATOR = " | "


def texts_of(batch: DataFrame, id_column: str = "text_id", keep: Sequence[str] = ()) -> DataFrame:
    """``(id, text, keep...)``: one row per submission, text column detected, null read as ''."""
    name = TX.detect_text_column(batch)
    df = TX.distinct_texts(batch, id_column)
    return df.select(id_column, *keep, F.coalesce(F.col(name).cast("string"), F.lit("")).alias("text"))


def with_keywords(texts: DataFrame) -> DataFrame:
    return texts.withColumn("keywords", X.extract_keywords("text"))


def text_features(spark: SparkSession | None, texts: DataFrame, dup: DataFrame, kw: DataFrame) -> DataFrame:
    """Add the six text features (and ``keywords``) to a frame with a ``text`` column."""
    df = with_keywords(texts)
    df = df.withColumn("text_len", X.text_len("text")).withColumn("kw_count", F.size("keywords").cast("bigint"))
    df = df.withColumn("kw_density", (F.col("kw_count") / (F.col("text_len") + 1)).cast("double"))
    df = df.withColumn("text_hash", X.text_hash("text")).withColumn("kw_fingerprint", X.fingerprint_of(F.col("keywords")))
    df = lookups.attach_count(df, dup, "text_hash", "text_hash", "cross_author_dup_count", spark)
    df = lookups.attach_count(df, kw, "kw_fingerprint", "kw_fingerprint", "kw_fingerprint_shared", spark)
    return df.withColumn(
        "is_duplicate", F.when(F.col("cross_author_dup_count") > 0, 1).otherwise(0).cast("int")
    ).drop("text_hash", "kw_fingerprint")


def verdict(score: Column, threshold: float = VERDICT_THRESHOLD) -> Column:
    return F.when(score < threshold, MANIPULATIVE).otherwise(ORGANIC)


def _message(template: str, n: Column) -> Column:
    head, tail = template.split("{n}")
    return F.concat(F.lit(head), n.cast("string"), F.lit(tail))


def signals(verdict_col: Column, density_limit: float = DENSITY_LIMIT, short_text: int = SHORT_TEXT) -> Column:
    """Reasons in fixed order; the forest-only reason when none holds and the verdict is manipulative."""
    c = F.col
    found = F.filter(
        F.array(
            F.when(c("is_duplicate") == 1, _message(MSG_EXACT_COPY, c("cross_author_dup_count"))),
            F.when(c("kw_fingerprint_shared") > 1, _message(MSG_SHARED_KEYWORDS, c("kw_fingerprint_shared"))),
            F.when(c("kw_density") > density_limit, F.lit(MSG_DENSITY)),
            F.when(c("text_len") < short_text, F.lit(MSG_SHORT)),
        ),
        lambda x: x.isNotNull(),
    )
    fallback = F.when(verdict_col == MANIPULATIVE, F.array(F.lit(MSG_FOREST_ONLY))).otherwise(
        F.array().cast("array<string>")
    )
    return F.when(F.size(found) > 0, found).otherwise(fallback)


def signals_text(signal_list: Column) -> Column:
    return F.array_join(signal_list, SIGNAL_SEPARATOR)


def signal_counts(texts: DataFrame, column: str = "signals_text") -> DataFrame:
    """How often each reason occurs: split on '|', trim, drop empty parts, count."""
    parts = F.filter(F.transform(F.split(F.col(column), r"\|"), lambda x: F.trim(x)), lambda x: x != "")
    return (
        texts.select(F.explode(parts).alias("signal"))
        .groupBy("signal")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def describe_by(df: DataFrame, group: str, columns: Sequence[str],
                groups: Sequence[str] = (MANIPULATIVE, ORGANIC)) -> DataFrame:
    """Per group value (one of ``groups``) and column: count, mean, sample std, min, quartiles, max."""
    aggs = []
    for c in columns:
        x = dbl(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.where(F.col(group).isin(list(groups))).groupBy(group).agg(*aggs)
    series = [F.when(F.col(group) == F.lit(g), dbl(c)) for g in groups for c in columns]
    values = iter(series_percentiles(df, series, [0.25, 0.5, 0.75]))
    quartiles = {(g, c): next(values) for g in groups for c in columns}

    def quartile(c: str, i: int) -> Column:
        return F.coalesce(*[F.when(F.col(group) == F.lit(g), F.lit(quartiles[(g, c)][i]).cast("double"))
                            for g in groups], F.lit(None).cast("double"))

    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                 quartile(c, 0).alias("q25"), quartile(c, 1).alias("q50"), quartile(c, 2).alias("q75"),
                 F.col(f"{c}__max").alias("max"))
        for c in columns
    ])
    return wide.select(group, F.explode(items).alias("x")).select(group, "x.*")
