"""Helpers shared by the corpus operators: tables, folders, folds and labelled samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.artifacts import is_small, settle
from coordscope.session import ship_package, table_path, work_dir

BATCH_ROWS = 2_000  # whole texts that a Python worker holds at once, at most
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers, and give them texts in batches of at most ``BATCH_ROWS``.

    A smaller number set for the session stays.
    """
    ship_package(spark)
    if not 0 < int(spark.conf.get(_BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared work folder that no other run uses."""
    return f"{work_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def reads_files(docs: DataFrame) -> bool:
    """Whether ``docs`` is a scan of Parquet files, at most with columns or rows left out, which gives the same rows every time."""
    plan = docs._jdf.queryExecution().analyzed()
    node = plan
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() == "LogicalRelation" and "parquet" in node.simpleString(1).lower() and plan.deterministic()


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a value of its own for each row, and the name of that column, which is longer than all others.

    Rows of Parquet files are told apart by file and place in the file. Other tables are written first.
    """
    row = "row".ljust(max(map(len, docs.columns)) + 1, "_")
    if reads_files(docs):
        return docs.withColumn(row, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))), row
    return settle(docs.withColumn(row, F.monotonically_increasing_id()), "documents"), row


def without(rows: DataFrame, gone: DataFrame, row: str) -> DataFrame:
    """``rows`` but for those named in ``gone``, with the column ``row`` taken off; a short list is sent to all tasks, so that no text is shuffled."""
    return rows.join(small_side(gone, "gone"), row, "left_anti").drop(row)


def small_side(df: DataFrame, name: str, limit_bytes: int = 16 << 20) -> DataFrame:
    """``df`` written once, and sent to all tasks when joined if its files are within the limit; larger tables are shuffled."""
    written = settle(df, name)
    return F.broadcast(written) if is_small(df.sparkSession, written, limit_bytes) else written


def fold_of(id_col: str, folds: int) -> Column:
    """Fold 0 .. folds-1 of a row: CRC-32 of its id as text, modulo ``folds``; null ids give null."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``per_class`` documents of each label value, as (id, text, label).

    Rows are chosen by a hash of their id, so the sample has the same size however large the
    tables are. Only the chosen ids are broadcast. Null labels and ids are left out, as are
    null texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.lit(None).cast("int").alias("label")).limit(0)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(v) for label, n in sizes.items() for v in (label, per_class / n)])
    chosen = known.where(draw < share[F.col("label")]).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    return texts.join(F.broadcast(chosen), "id")
