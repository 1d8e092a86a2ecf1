"""WARC archives of web pages: written as whole-file gzip streams, then made seekable.

``write_archives`` writes one record per page with Spark's text writer, whose gzip output is a single
stream per file; the two line breaks that end a WARC record serve as its line separator. Such a file can
only be read from its start. ``normalise`` inflates each stream once, from start to end, writes every record
again as a gzip member of its own, and puts an index of offsets beside the file. ``read_records``
follows that index.

Pages with equal payloads share one response record; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import new_folder, prepare_workers

END = "\r\n\r\n"
BATCH_BYTES, BATCH_ROWS = 16 << 20, 10_000  # payload bytes and records that a task returns at a time
CHUNK = 1 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, size long, record_id string, record_type string"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1, as WARC headers give it."""
    digits = F.upper(F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_of(record_id: str) -> Column:
    """Page id in a record id column; null for null and for records of pages without an id."""
    return F.substring_index(record_id, ":", -1).try_cast("long")


def _record(record_id: Column, url: Column, html: Column, keeper: Column, captured_at: str) -> Column:
    """Text of one WARC record without its closing line breaks; a revisit if ``keeper`` is filled."""
    target = F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7f]", "%20"), record_id)
    size = F.octet_length(html)
    revisit = keeper.isNotNull()
    http = F.concat(F.lit(HTTP_HEAD), size, F.lit(END))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <"), record_id, F.lit(f">\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(html), F.lit("\r\nX-Payload-Length: "), size,
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), keeper, F.lit(f">\r\nWARC-Profile: {SAME_PAYLOAD}")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.when(revisit, 0).otherwise(F.octet_length(http) + size), F.lit(END))
    return F.concat(head, F.when(revisit, "").otherwise(F.concat(http, html)))


def write_archives(pages: DataFrame, least_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 50_000) -> str:
    """Write (page_id, url, html) as gzip-compressed WARC files; return their folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest id is the
    response. Null html counts as empty, a null url is replaced by the record's id. Repeated rows each get a
    record. Pages without an id get a random UUID as record id; they are revisits of pages with an id only.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = digests.where(F.col("size") >= least_bytes)
    keepers = shared.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1 and keeper is not null")
    revisits = (shared.join(keepers, "digest").where("not page_id <=> keeper")
                .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "keeper").distinct())
    record_id = F.coalesce(F.concat(F.lit("urn:page:"), "page_id"), F.concat(F.lit("urn:uuid:"), F.expr("uuid()")))
    records = (pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
               .join(revisits, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left")
               .select(record_id.alias("record_id"), "url", "html", "keeper")
               .select(_record(F.col("record_id"), F.col("url"), F.col("html"), F.col("keeper"), captured_at)))
    folder = new_folder(pages.sparkSession, "warc")
    (records.write.option("compression", "gzip").option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(folder))
    return folder


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a plain path or a URI such as file:, hdfs: or s3:."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def inflated(source, size: int = CHUNK) -> Iterator[bytes]:
    """Content of a gzip file of one or more members, piece by piece."""
    stream = zlib.decompressobj(31)
    while data := source.read(size):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)


def split_head(record: bytes) -> tuple[dict[str, str], int]:
    """Header fields of a record and where its content begins."""
    end = record.index(b"\r\n\r\n")
    lines = record[:end].decode("utf-8", "replace").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}, end + 4


def records_in(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, closing line breaks included, of an inflated archive."""
    held = bytearray()
    need = None
    for piece in pieces:
        held += piece
        at = 0
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                fields, start = split_head(bytes(held[at:end + 4]))
                need = start + int(fields["content-length"]) + 4
            if len(held) - at < need:
                break
            yield bytes(held[at:at + need])
            at += need
            need = None
        del held[:at]
    if held:
        raise ValueError("the archive ends inside a record")


def _normalise_one(source: str, target: str) -> list[tuple]:
    """Rewrite one archive record by record; write and give its index."""
    store, path = open_store(source)
    out_store, out_path = open_store(target)
    rows, offset = [], 0
    with store.open_input_stream(path, compression=None) as stream, out_store.open_output_stream(out_path, compression=None) as out:
        for record in records_in(inflated(stream)):
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            data = member.compress(record) + member.flush()
            out.write(data)
            fields, _ = split_head(record)
            rows.append((target, offset, len(data), fields["warc-record-id"].strip("<>"), fields["warc-type"]))
            offset += len(data)
    with out_store.open_output_stream(out_path + ".idx", compression=None) as index:
        for _, at, size, record_id, kind in rows:
            index.write(f"{at} {size} {kind} {record_id}\n".encode())
    return rows


def _in_tasks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row and one task per file."""
    return spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "n int, path string").repartitionByRange(max(1, len(paths)), "n")


def archive_files(spark: SparkSession, folder: str) -> list[str]:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return sorted(r["path"] for r in files.collect())


def normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Give every record of the archives in ``folder`` its own gzip member, in new files.

    Returns the index (archive, offset, size, record_id, record_type), which is also written
    beside each archive as ``.idx``. A repeated task writes to a new file, and the index names only files of
    tasks that succeeded.
    """
    prepare_workers(spark)
    target = new_folder(spark, "warc-records")
    store, path = open_store(target)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                rows = _normalise_one(source, f"{target}/{uuid.uuid4().hex}.warc.gz")
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     names=["archive", "offset", "size", "record_id", "record_type"])

    return settle(_in_tasks(spark, archive_files(spark, folder)).mapInArrow(run, INDEX_SCHEMA), "warc-index")


def read_records(index: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """(record_id, record_type, target, payload, payload_bytes, payload_digest, refers_to) of every indexed record.

    Each record is read at its offset alone. A response's payload is checked against its digest;
    revisits have none and give the size and digest of the payload they refer to. A task holds payloads of about
    ``batch_bytes`` at a time, or one larger record.
    """
    prepare_workers(index.sparkSession)
    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]
    names = ["record_id", "record_type", "target", "payload", "payload_bytes", "payload_digest", "refers_to"]

    def read(rows: Iterator[dict]) -> Iterator[tuple]:
        name, source = None, None
        for row in rows:
            if row["archive"] != name:
                name = row["archive"]
                store, path = open_store(name)
                source = store.open_input_file(path)
            source.seek(row["offset"])
            record = zlib.decompress(source.read(row["size"]), 31)
            fields, start = split_head(record)
            digest, payload = fields["warc-payload-digest"].removeprefix("sha1:"), None
            if row["record_type"] == "response":
                payload = record[record.index(b"\r\n\r\n", start) + 4:-4]
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{row['record_id']} does not match its digest")
            size = int(fields["x-payload-length"]) if payload is None else len(payload)
            refers_to = fields.get("warc-refers-to")
            yield (row["record_id"], row["record_type"], fields["warc-target-uri"], payload, size, digest,
                   refers_to and refers_to.strip("<>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches_of(read(row for batch in batches for row in batch.to_pylist()), batch_bytes):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return index.mapInArrow(run, "record_id string, record_type string, target string, payload binary, payload_bytes long, "
                                 "payload_digest string, refers_to string")


def batches_of(records: Iterator[tuple], batch_bytes: int) -> Iterator[list[tuple]]:
    """Lists of records whose payloads, the fourth field, reach ``batch_bytes`` together; at most ``BATCH_ROWS`` records each."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[3] or b"")
        if size >= batch_bytes or len(held) >= BATCH_ROWS:
            yield held
            held, size = [], 0
    if held:
        yield held
