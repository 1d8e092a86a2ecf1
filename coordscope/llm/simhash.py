"""Near-duplicate documents by SimHash fingerprints, matched with keys of the binary Golay code.

A fingerprint has 64 bits; a bit is set when more than half of the document's word shingles have
it set in their XXH64 hash. Documents link when their fingerprints differ in at most ``max_bits``
bits, and linked documents form components.

Finding the links. The 64 bits are cut into ``max_bits + 1`` blocks, so one block is free of errors
and serves as an exact part of a key. The other bits are cut into segments, of which one has at
most two errors. The first 23 bits of a segment are decoded with the perfect Golay code: the word
itself and its 23 neighbours at one bit lie near one to six codewords, and two words that differ in
at most two bits always share one of those codewords. Each fingerprint thus gets a few dozen keys,
and any two that link share a key.

Groups of copies. Only distinct fingerprints are compared, once per shared key. A large group of near
copies would still give very many pairs, so each bucket first links its members to one of them only,
and afterwards just those members are compared that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import numbered, prepare_workers, without
from coordscope.operators.components import components
from coordscope.operators.stats import shuffled, splittable

GOLAY_POLYNOMIAL = 0b110001110101  # generator of the (23, 12) code
HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once
KEYED_ROWS = 2_000  # fingerprints whose keys are held at once, about fifty of each


def fingerprint(text: str | None, words: int) -> int:
    """Unsigned 64-bit SimHash of the word shingles of ``text`` (A-Z lower-cased, split at ASCII white space)."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    spans = zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in spans), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


@lru_cache(maxsize=1)
def _nearest_error() -> np.ndarray:
    """For each of the 2048 remainders of the code, the pattern of up to three wrong bits it stands for."""
    single = 1 << np.arange(23)
    patterns = {0} | {int(a | b | c) for a in single for b in single for c in single}
    patterns = np.array(sorted(patterns), np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Numbers (0-4095) of the codewords nearest to each 23-bit word and its one-bit neighbours.

    One row per word and 24 columns, sorted; repeats are -1.
    """
    around = words[:, None] ^ np.concatenate(([0], 1 << np.arange(23)))
    codes = np.sort((around ^ _nearest_error()[_remainder(around)]) >> 11, axis=1)
    codes[:, 1:][codes[:, 1:] == codes[:, :-1]] = -1
    return codes


def fuzzy_keys(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs such that fingerprints within ``max_bits`` bits share at least one key."""
    bits = [np.asarray(b) for b in np.array_split(np.arange(64), max_bits + 1)]
    rows, keys = [], []
    value = prints.astype(np.uint64)

    def take(positions: np.ndarray) -> np.ndarray:
        out = np.zeros(len(value), np.int64)
        for p in positions:
            out = out << 1 | (value >> np.uint64(p) & np.uint64(1)).astype(np.int64)
        return out

    for b, block in enumerate(bits):
        exact = take(block)
        rest = np.setdiff1d(np.arange(64), block)
        for s, segment in enumerate(np.array_split(rest, max_bits // 3 + 1)):
            codes = codeword_keys(take(segment[:23]))
            row, column = np.nonzero(codes >= 0)
            rows.append(row)
            keys.append(((b * 64 + s) << len(bits[0]) | exact[row]) << 12 | codes[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(max_bits: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), KEYED_ROWS):
                part = batch.iloc[i:i + KEYED_ROWS]
                if len(part):
                    rows, keys = fuzzy_keys(part["print"].to_numpy(np.int64).view(np.uint64), max_bits)
                    yield part.iloc[rows].assign(key=keys)
    return run


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, print): the fingerprint of each document as a signed long."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("print"))


def _close(max_bits: int) -> Column:
    return F.bit_count(F.col("l.print").bitwiseXOR(F.col("r.print"))) <= max_bits


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(node, component) over distinct fingerprints (column ``print``) that link to another one."""
    def keyed(frame: DataFrame) -> DataFrame:
        return frame.mapInPandas(_keyed(max_bits), ", ".join(f"{n} {t}" for n, t in frame.dtypes) + ", key long")

    # Keys are many times larger than the fingerprints, so these are spread by their number.
    tasks = prints.count() // 25_000 + 1

    # First pass: each bucket's members against its smallest member.
    members = keyed(prints.repartition(tasks))
    hubs = members.groupBy("key").agg(F.min("print").alias("print"), F.count("*").alias("n")).where("n > 1")
    near_hub = (members.alias("l").join(shuffled(splittable(hubs)).alias("r"), "key").where(_close(max_bits))
                .select(F.col("l.print").alias("a"), F.col("r.print").alias("b")))
    first = components(near_hub)

    # Second pass: members of a bucket that are still apart. The component with most fingerprints
    # is the bucket's main one, and its members are never compared with each other.
    sizes = first.groupBy("component").agg(F.count("*").alias("size"))
    grouped = settle(
        prints.join(shuffled(first.join(shuffled(splittable(sizes)), "component").withColumnRenamed("node", "print")), "print", "left")
        .select("print", F.coalesce("component", "print").alias("group"), F.coalesce("size", F.lit(1)).alias("size")),
        "prints")
    members = keyed(grouped.repartition(tasks))
    mixed = (members.groupBy("key")
             .agg(F.max(F.struct("size", "group")).alias("main"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("key", F.col("main.group").alias("main")))
    apart = members.join(shuffled(splittable(mixed)), "key").select("key", "print", "group", "main")
    pairs = (apart.where("group <> main").alias("l").join(shuffled(apart).alias("r"), "key")
             .where(F.col("l.group") != F.col("r.group"))
             .where((F.col("r.group") == F.col("r.main")) | (F.col("l.print") < F.col("r.print")))
             .where(_close(max_bits))
             .select(F.col("l.group").alias("a"), F.col("r.group").alias("b")))
    merged = components(pairs)
    return (first.join(shuffled(merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))), "component", "left")
            .select("node", F.coalesce("merged", "component").alias("component"))
            .union(merged.join(shuffled(first.select("node")), "node", "left_anti")))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component): each document with the smallest id it is linked to.

    ``fingerprint`` is 16 lower-case hex digits. Texts without words, null included, have
    fingerprint zero and link like any other. Documents with the same fingerprint are one
    node, however many there are. Repeated rows and rows that share an id are kept; a null
    id takes part, and a component of null ids only has a null ``component``. Other columns are ignored.
    """
    documents = settle(fingerprints(docs, words, id_col, text_col), "fingerprints")
    prints = settle(documents.groupBy("print").agg(F.min("id").alias("first")), "prints")
    linked = linked_prints(prints.select("print"), max_bits).withColumnRenamed("node", "print")
    nodes = prints.join(shuffled(linked), "print", "left").withColumn("component", F.coalesce("component", "print"))
    lowest = nodes.groupBy("component").agg(F.min("first").alias("lowest"))
    named = nodes.join(shuffled(splittable(lowest)), "component").select("print", "lowest")
    return documents.join(shuffled(named), "print").select(
        "id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("lowest").alias("component"))


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, of which each component keeps one: that with the smallest id.

    Null ids come after all others. Each row is decided by itself, whatever other rows have its id.
    """
    rows, row = numbered(docs)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    found = near_duplicates(rows.select(key.alias("id"), F.col(text_col).alias("text")), words, max_bits, "id", "text")
    gone = found.where("id.row <> component.row").select(F.col("id.row").alias(row))
    return without(rows, gone, row)
