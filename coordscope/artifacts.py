"""Written tables: versioned, never overwritten, looked up by input.

A table such as the duplicate lookup is written once per input into a new version folder
``<base>/v=<time>-<id>``; readers take the newest complete version (one holding ``_SUCCESS``).
A rebuild writes a new version beside the old one, so a reader of the old version is never cut
off and nothing that another run made is deleted. Paths go through Hadoop's FileSystem API, so
the same code works for local folders, HDFS and object stores.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.session import work_dir

# Tables up to this many bytes on disk are broadcast to every task; larger ones are joined by
# shuffle, where adaptive execution can still split skewed keys.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a path."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def input_key(spark: SparkSession, *paths: str) -> str:
    """Short digest naming the input tables by the path, size and modification time of their files.

    The files of a folder are listed by Spark, without reading them; folders themselves have no
    reliable time on object stores.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs(spark, path)
        status = fs.getFileStatus(hpath)
        qualified = str(fs.makeQualified(hpath))
        if status.isDirectory():
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            state = tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
        else:
            state = (status.getLen(), status.getModificationTime())
        digest.update(f"{qualified}|{state}|".encode())
    return digest.hexdigest()[:16]


def artifact_base(spark: SparkSession, name: str, *inputs: str) -> str:
    """Base folder of a named table derived from the given input tables."""
    return f"{work_dir(spark).rstrip('/')}/{input_key(spark, *inputs)}/{name}"


def stream_base(spark: SparkSession, name: str, source: str) -> str:
    """Base folder of what a stream over ``source`` keeps.

    A folder goes by its path alone, so that the stream carries on when files are added. A single file can only be
    replaced, which starts a new stream.
    """
    if is_file(spark, source):
        return artifact_base(spark, name, source)
    fs, hpath = _fs(spark, source)
    return f"{work_dir(spark).rstrip('/')}/streams/{hashlib.sha1(str(fs.makeQualified(hpath)).encode()).hexdigest()[:16]}/{name}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest complete version below ``base``, or None."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    if not names:
        return None
    return f"{base.rstrip('/')}/{max(names)}"


def new_version(base: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{base.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, base: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version below ``base``; return the version path."""
    path = new_version(base)
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def write_csv(df: DataFrame, base: str) -> str:
    """Write ``df`` as CSV with a header; values come back unchanged, white space and line breaks included."""
    return write_table(df, base, fmt="csv", header="true", escape='"', quoteAll="true",
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs no upstream work, and row
    positions or partition numbers stored in the rows stay as they are.
    """
    spark = df.sparkSession
    path = write_table(df, f"{work_dir(spark).rstrip('/')}/steps/{name}")
    return spark.read.schema(df.schema).parquet(path)


def build_or_reuse(
    spark: SparkSession,
    base: str,
    build: Callable[[], DataFrame],
    rebuild: bool = False,
) -> DataFrame:
    """Read the newest written version of a table, building and writing it when missing.

    The returned DataFrame reads the written files, so its lineage starts at the table.
    """
    path = None if rebuild else latest_version(spark, base)
    if path is None:
        path = write_table(build(), base)
    return spark.read.parquet(path)


def is_small(spark: SparkSession, df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when the files ``df`` reads total at most ``limit_bytes`` (safe to broadcast).

    Only frames read straight from written tables have a known size; anything else is not small.
    """
    files = df.inputFiles()
    total = 0
    for file in files:
        total += size_bytes(spark, file)
        if total > limit_bytes:
            return False
    return bool(files)
