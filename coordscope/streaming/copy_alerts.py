"""Alerts on posts as they arrive: a text that more than ``limit`` accounts have posted.

The state of a text is the ``limit + 1`` accounts that posted it first, so it stays small however often
the text is copied. The latest of their first posts is the time of the alert. A post that arrives late can
move that time back; the stream then writes the alert again, and readers take the earliest time.
State and file sink are both kept exactly once by the checkpoint.

Most texts are posted once, so a Python call for each would take nearly all the time. Texts whose hashes begin
alike therefore share one of 4096 states, and a call handles all new posts of such a part together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from coordscope import artifacts
from coordscope.functions import posts as P
from coordscope.functions import text as X
from coordscope.session import ship_package
from coordscope.sources import posts as S
from coordscope.streaming.files import read_files

LIMIT = 10
SIGHTING = "text_hash string, original_text string, author_hash string, seen bigint"
ALERT = "text_hash string, original_text string, alerted_us bigint"
SEEN_COLUMNS = ["text_hash", "author_hash", "seen"]
STATE = "texts array<string>, authors array<string>, seen array<bigint>"


def first_authors(frame: pd.DataFrame, count: int) -> pd.DataFrame:
    """Of each text, the ``count`` authors who posted it first, with their first post."""
    ordered = frame.sort_values(["seen", "author_hash"], kind="stable")
    return ordered.drop_duplicates(["text_hash", "author_hash"]).groupby("text_hash").head(count)


def _watch(limit: int):
    def update(key, frames, state) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(dict(zip(SEEN_COLUMNS, map(list, state.get if state.exists else ([], [], [])))))
        before = _alerted(held, limit)
        rows, texts = [held] if len(held) else [], []
        for frame in frames:
            rows.append(first_authors(frame[SEEN_COLUMNS], limit + 1))
            texts.append(frame[["text_hash", "original_text"]].drop_duplicates("text_hash"))
        held = first_authors(pd.concat(rows), limit + 1)
        state.update(tuple(held[c].tolist() for c in SEEN_COLUMNS))
        now = _alerted(held, limit)
        new = now[now != before.reindex(now.index)]
        if len(new):
            original = pd.concat(texts).drop_duplicates("text_hash").set_index("text_hash")["original_text"]
            yield pd.DataFrame({"text_hash": new.index, "original_text": original.loc[new.index].to_numpy(), "alerted_us": new.to_numpy("int64")})

    return update


def _alerted(held: pd.DataFrame, limit: int) -> pd.Series:
    """When each text with more than ``limit`` accounts exceeded the limit."""
    seen = held.groupby("text_hash")["seen"].agg(["size", "max"])
    return seen.loc[seen["size"] > limit, "max"]


def run_to_end(spark: SparkSession, source: str, sink: str, checkpoint: str, limit: int = LIMIT,
               files_per_trigger: int = 1000) -> DataFrame:
    """Process all posts available now, going on where the checkpoint ends, and return all alerts so far.

    ``(text_hash, original_text, alerted_at)``: one row per text posted by more than ``limit`` accounts.
    ``alerted_at`` is when the post of the account that exceeded the limit was collected.
    """
    ship_package(spark)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Fewer rows of a massively copied text reach the task that holds its state.
        for frame in frames:
            yield first_authors(frame, limit + 1)

    posts = read_files(spark, source, S.RAW_POSTS_SCHEMA, files_per_trigger).where(P.counts_as_author("author_hash"))
    sightings = posts.select(X.text_hash("original_text").alias("text_hash"), "original_text", "author_hash",
                             F.unix_micros("ingested_at").alias("seen")).where("text_hash <> ''")
    parts = sightings.mapInPandas(reduce, SIGHTING).withColumn("part", F.substring("text_hash", 1, 3))
    alerts = parts.groupBy("part").applyInPandasWithState(
        _watch(limit), ALERT, STATE, "append", GroupStateTimeout.NoTimeout)
    query = (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    written = spark.read.schema(ALERT).parquet(sink) if artifacts.exists(spark, sink) else spark.createDataFrame([], ALERT)
    return written.groupBy("text_hash").agg(
        F.first("original_text").alias("original_text"), F.timestamp_micros(F.min("alerted_us")).alias("alerted_at"))
