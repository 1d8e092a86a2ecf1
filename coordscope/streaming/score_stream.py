"""Scoring texts as they arrive, with Structured Streaming.

The stream reads the submission files, and every micro-batch goes through the same
``score_texts`` transformation as the batch job (stream-static broadcast joins with the copy
lookups, the forest walk in ``mapInPandas``). Scoring is stateless per text, so no watermark
is needed and late rows are scored like the others.

Texts delivered twice are dropped at the sink: a micro-batch keeps one row per ``text_id`` and
appends only ids the sink table does not hold yet. Together with the checkpoint this makes the
sink exactly-once across a stop and restart: a replayed micro-batch finds its ids already
written and appends nothing. The sink is partitioned by day received, and a batch reads only the
partitions of its own days, so the check costs the size of a batch's days, not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.operators import inference as INF
from coordscope.plans import scoring as SCR
from coordscope.plans import training as TR
from coordscope.sources import texts as TX
from coordscope.streaming.files import read_files

STREAM_COLUMNS = [
    "text_id", "received_at", "text", "organic_score", "verdict", "signals", "text_len", "kw_count",
    "kw_density", "cross_author_dup_count", "kw_fingerprint_shared", "is_duplicate",
]


# The sink is partitioned by the day a text was received.
SINK_PARTITION = "received_date"


def _batch_writer(spark: SparkSession, model: TR.ForestModel, dup: DataFrame, kw: DataFrame, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        texts = INF.texts_of(batch, keep=("received_at",)).withColumn(SINK_PARTITION, F.to_date("received_at"))
        # Copies of a text are equal rows, so they share received_at: only the sink partitions of
        # this batch's days can hold them, and only those are read (partition pruning).
        days = [r[0] for r in texts.select(SINK_PARTITION).distinct().collect()]
        if not days:
            return
        if artifacts.exists(spark, sink):
            seen = spark.read.parquet(sink).where(F.col(SINK_PARTITION).isin(days)).select("text_id")
            texts = texts.join(seen, "text_id", "left_anti")
        scored = SCR.score_texts(spark, texts, model, dup, kw, keep=("received_at", SINK_PARTITION))
        scored.select(*STREAM_COLUMNS, SINK_PARTITION).write.mode("append").partitionBy(SINK_PARTITION).parquet(sink)

    return write


def start(spark: SparkSession, source: str, model: TR.ForestModel, dup: DataFrame, kw: DataFrame,
          sink: str, checkpoint: str, files_per_trigger: int = 1000, available_now: bool = True):
    """Start the scoring stream from a folder (or file glob) of submission parquet files."""
    stream = read_files(spark, source, TX.INCOMING_SCHEMA, files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(spark, model, dup, kw, sink)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, source: str, model: TR.ForestModel, dup: DataFrame, kw: DataFrame,
               sink: str, checkpoint: str, files_per_trigger: int = 1000) -> DataFrame:
    """Process everything available now, then return the sink table."""
    query = start(spark, source, model, dup, kw, sink, checkpoint, files_per_trigger, True)
    query.awaitTermination()
    if not artifacts.exists(spark, sink):
        return spark.createDataFrame([], SCR_SCHEMA)
    return spark.read.parquet(sink).select(*STREAM_COLUMNS)


SCR_SCHEMA = (
    "text_id bigint, received_at timestamp, text string, organic_score double, verdict string, signals string, "
    "text_len bigint, kw_count bigint, kw_density double, cross_author_dup_count bigint, "
    "kw_fingerprint_shared bigint, is_duplicate int"
)
