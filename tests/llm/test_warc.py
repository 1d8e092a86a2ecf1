from __future__ import annotations

import base64
import gzip
import hashlib
import io

from coordscope.llm import warc as W

HTML = [
    (1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://b.example/x y\r\nInjected: 1", "<p>same</p>"),
    (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (6, "u", "日本" * 50_000), (7, "u", "\n" * 10),
]


def test_round_trip_with_revisits(spark):
    pages = spark.createDataFrame([(*row, "x") for row in HTML], "page_id long, url string, html string, keeper string")
    folder = W.write_archives(pages)
    index = W.normalise(spark, folder)
    rows = {int(r["record_id"].split(":")[-1]): r for r in W.read_records(index).collect()}
    assert len(rows) == len(HTML)
    keeper = {1: 9, 2: 9, 3: 4}
    for page_id, _, html in HTML:
        data, row = (html or "").encode(), rows[page_id]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_bytes"] == len(data)
        if page_id in keeper:
            assert (row["record_type"], row["payload"], row["refers_to"]) == ("revisit", None, f"urn:page:{keeper[page_id]}")
        else:
            assert (row["record_type"], bytes(row["payload"]), row["refers_to"]) == ("response", data, None)
    # Each indexed member is a gzip file of its own, and the sidecar lists the same offsets.
    for row in index.collect():
        path = W.open_store(row["archive"])[1]
        with open(path, "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["size"])).startswith(b"WARC/1.1\r\n")
        with open(path + ".idx") as sidecar:
            assert f"{row['offset']} {row['size']} {row['record_type']} {row['record_id']}\n" in sidecar.readlines()


def test_pages_without_id_and_ids_with_two_payloads(spark):
    rows = [(5, "u", "shared"), (5, "u", "own"), (9, "u", "shared"), (None, "u", "shared"), (None, None, "alone"), (None, "u", "twin"), (None, "u", "twin")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = W.read_records(W.normalise(spark, W.write_archives(pages))).withColumn("page_id", W.page_of("record_id")).collect()
    got = sorted((r["page_id"] or 0, r["record_type"], bytes(r["payload"] or b"").decode(), r["refers_to"] or "") for r in records)
    assert got == [(0, "response", "alone", ""), (0, "response", "twin", ""), (0, "response", "twin", ""), (0, "revisit", "", "urn:page:9"),
                   (5, "response", "own", ""), (5, "revisit", "", "urn:page:9"), (9, "response", "shared", "")]
    unnamed = [r for r in records if r["page_id"] is None]
    assert len({r["record_id"] for r in unnamed}) == 4
    assert [r["target"] == r["record_id"] for r in unnamed if r["payload"] == b"alone"] == [True]


def test_small_payloads_are_not_shared(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcdef"), (4, "u", "abcdef")], "page_id long, url string, html string")
    kinds = {r["record_id"]: r["record_type"] for r in W.normalise(spark, W.write_archives(pages, least_bytes=5)).collect()}
    assert kinds == {"urn:page:1": "response", "urn:page:2": "response", "urn:page:3": "revisit", "urn:page:4": "response"}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert W.read_records(W.normalise(spark, W.write_archives(pages))).count() == 0


def test_several_members_and_small_reads():
    data = gzip.compress(b"A: 1\r\nContent-Length: 2\r\n\r\nxy\r\n\r\n") * 3
    records = list(W.records_in(W.inflated(io.BytesIO(data), 7)))
    assert len(records) == 3 and all(r.endswith(b"xy\r\n\r\n") for r in records)


def test_large_payloads_come_in_several_batches(spark):
    pages = spark.createDataFrame([(i, "u", f"{i}" * 900) for i in range(30)], "page_id long, url string, html string")
    index = W.normalise(spark, W.write_archives(pages))
    whole, split = (sorted(map(tuple, W.read_records(index, size).collect())) for size in (W.BATCH_BYTES, 2000))
    assert whole == split and len(whole) == 30
    sizes = [len(b) for b in W.batches_of(((0, 0, 0, p) for p in [b"x" * 1500, None, b"x" * 600, b"x" * 9000, b"x"]), 2000)]
    assert sizes == [3, 1, 1]
