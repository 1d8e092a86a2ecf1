"""Passages that recur across documents: every later occurrence is cut out, the first document keeps its own.

A passage is a window of ``size`` consecutive words. Passages are confirmed and located by content, so that no task
sees more than a small part of the collection's passages and no document is compared with all others:

1. Of the short word groups inside each window the one with the smallest hash is the window's anchor. Equal
   windows have equal anchors, and neighbouring windows mostly share one. Only anchors that stand in two documents or more matter.
2. The stretches of text around these anchors are dealt out by anchor into shards of bounded size. In each shard the windows that
   stand in several documents are compiled into an Aho-Corasick automaton, through which all stretches of the shard stream. It
   reports every occurrence, word by word, with the first document that has it.
3. An anchor in very many documents would make its shard too large. Its windows are counted by an
   aggregation instead, which Spark begins before the shuffle, and joined back.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from coordscope.llm.common import prepare_workers, small_side
from coordscope.operators.stats import splittable

ANCHOR_WORDS = 5
PART_BYTES = 4 << 20
HASHED_WORDS = 1 << 18
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)  # what each byte counts in a word's hash
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SHARD_ROWS = 8_000  # stretches in a shard, on average
HOT_ROWS = 50_000  # an anchor with more occurrences gets no shard


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` from 1 on, modulo 2 to the 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def spread(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others, so that the smallest ones are a random choice."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


class Words:
    """The words of a column of texts, separated by ASCII white space: where they lie in its bytes, and where each text's words begin."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        edges = edges - edges[0]
        space = SPACES[self.data]
        opens, closes = np.ones(len(space) + 1, bool), np.ones(len(space) + 1, bool)
        opens[1:], closes[:-1] = space, space
        opens[edges] = closes[edges] = True  # texts follow on each other without a space
        self.begin, self.end = np.flatnonzero(opens[:-1] & ~space), np.flatnonzero(closes[1:] & ~space) + 1
        self.starts = np.searchsorted(self.begin, edges)

    def hashes(self) -> np.ndarray:
        """A hash of each word: a polynomial of its bytes, from sums over all bytes before its end and before its start."""
        found = [np.zeros(0, np.uint64)]
        for i in range(0, len(self.begin), HASHED_WORDS):
            begin, end = self.begin[i:i + HASHED_WORDS], self.end[i:i + HASHED_WORDS]
            first, n = begin[0], end[-1] - begin[0]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[self.data[first:first + n]] * powers(BASE, n))))
            found.append(spread((sums[end - first] - sums[begin - first]) * powers(pow(BASE, -1, 1 << 64), n)[begin - first]))
        return np.concatenate(found)

    def text(self, begin: int, end: int) -> bytes:
        """The words from ``begin`` up to ``end`` with what stands between them."""
        return self.data[self.begin[begin]:self.end[end - 1]].tobytes()


def group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive words, given the words' own hashes."""
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        found *= np.uint64(BASE)
        found += words[i:len(found) + i]
    return spread(found)


class Windows(Words):
    """The windows of a column of texts: anchor of each, and the text it stands in."""

    def __init__(self, texts: pa.Array, size: int):
        super().__init__(texts)
        self.hashed = self.hashes()
        short = min(ANCHOR_WORDS, size)
        self.groups = group_hashes(self.hashed, short)
        text = np.repeat(np.arange(len(texts)), np.diff(self.starts))[:max(0, len(self.hashed) - size + 1)]
        anchor, least = np.zeros(len(text), np.int64), self.groups[:len(text)].copy()
        for i in range(1, size - short + 1):
            group = self.groups[i:len(text) + i]
            anchor[group < least] = i
            np.minimum(least, group, out=least)
        self.begin_at = np.flatnonzero(np.arange(len(text)) + size <= self.starts[text + 1])  # windows that don't run into the next text
        self.anchor, self.text_at = (anchor + np.arange(len(text)))[self.begin_at], text[self.begin_at]


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of a few megabytes of text, at least a row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.unique(np.concatenate(([0], np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1, [len(sizes)])))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(begin, end - begin)


@F.pandas_udf(BinaryType())
def marked(spans: pd.Series) -> pd.Series:
    """A bit for each word, set inside the spans, which are given as begin times 2 to the 32 plus end."""
    def bits(spans: np.ndarray) -> bytes:
        begin, end = spans >> 32, spans & 0xFFFFFFFF
        edges = np.zeros(end.max() + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, end, -1)
        return np.packbits(np.cumsum(edges[:-1]) > 0).tobytes()

    return spans.map(lambda found: bits(found) if len(found) else b"")


def unmarked(bits: bytes) -> np.ndarray:
    """The words whose bits are set."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))


def span(begin: Column, end: Column) -> Column:
    return F.shiftleft(begin.cast("bigint"), 32) + end


def anchors_of(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            found = Windows(batch["text"], size)
            at, first = np.unique(found.anchor, return_index=True)
            text = found.text_at[first]
            yield pa.RecordBatch.from_arrays([pa.array(found.groups[at].view(np.int64)), batch["doc"].take(pa.array(text)),
                                              pa.array((at - found.starts[text]).astype(np.int32))], names=["anchor", "doc", "at"])
    return run


def stretches_of(size: int, whole: bool):
    """Text around the given anchors, as one row for each with all its windows if ``whole``, else a row with its hash for each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for received in batches for part in parts(received)):
            found = Windows(batch["text"], size)
            wanted = np.zeros(len(found.hashed) + 1, bool)
            for start, places in zip(found.starts, batch["places"].to_pylist()):
                wanted[start + unmarked(places)] = True
            chosen = np.flatnonzero(wanted[found.anchor])
            if whole:  # the windows of an anchor follow on each other
                new = np.diff(found.anchor[chosen], prepend=-1) != 0
                last = found.begin_at[chosen[np.append(np.flatnonzero(new)[1:] - 1, len(chosen) - 1)]] if len(chosen) else []
                chosen = chosen[new]
                text = pa.array([found.text(a, b + size) for a, b in zip(found.begin_at[chosen], last)], pa.binary())
                window = pa.nulls(len(chosen), pa.int64())
            else:
                text = pa.nulls(len(chosen), pa.binary())
                window = pa.array(group_hashes(found.hashed, size)[found.begin_at[chosen]].view(np.int64))
            doc = found.text_at[chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.groups[found.anchor[chosen]].view(np.int64)), window, batch["id"].take(pa.array(doc)), batch["doc"].take(pa.array(doc)),
                 pa.array((found.begin_at[chosen] - found.starts[doc]).astype(np.int32)), text],
                names=["anchor", "window", "id", "doc", "begin", "text"])
    return run


def locate(size: int):
    """Function from a shard of stretches to the spans (id, doc, begin, end) whose windows a document with a smaller id has too."""
    def run(shard: pa.Table) -> pa.Table:
        ranks = [(i is None, i) for i in shard["id"].to_pylist()]
        owners: dict[bytes, list[int]] = {}
        for row, text in enumerate(shard["text"].to_pylist()):
            owners.setdefault(text, []).append(row)
        codes: dict[bytes, str] = {}  # two characters for each word, the first and second of different kinds
        lowest: dict[str, tuple] = {}
        stretches, shared = [], set()
        for text, rows in owners.items():
            words = text.split()
            for word in words:
                if word not in codes:
                    codes[word] = chr(0x10000 + len(codes) // 256) + chr(len(codes) % 256)
            coded = "".join([codes[word] for word in words])
            stretches.append((coded, rows))
            least = min([ranks[row] for row in rows])
            repeated = any(ranks[row] != least for row in rows)
            for i in range(0, len(coded) - 2 * size + 1, 2):
                window = coded[i:i + 2 * size]
                known = lowest.setdefault(window, least)
                if repeated or known != least:
                    shared.add(window)
                    if least < known:
                        lowest[window] = least
        found, begins, ends = [], [], []
        if shared:
            passages = ahocorasick.Automaton()
            for window in shared:
                passages.add_word(window, lowest[window])
            passages.make_automaton()
            starts = shard["begin"].to_pylist()
            for coded, rows in stretches:
                hits = [((end + 1) // 2, first) for end, first in passages.iter(coded)]
                for row in rows:
                    last = -1
                    for end, first in hits:
                        if first < ranks[row]:
                            if end == last + 1:
                                ends[-1] = starts[row] + end
                            else:
                                found.append(row)
                                begins.append(starts[row] + end - size)
                                ends.append(starts[row] + end)
                            last = end
        spans = shard.select(["id", "doc"]).take(pa.array(found, pa.int64()))
        return spans.append_column("begin", pa.array(begins, pa.int32())).append_column("end", pa.array(ends, pa.int32()))
    return run


def _order(id_col: str) -> Column:
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))


def repeated_spans(rows: DataFrame, size: int, shard_rows: int = SHARD_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(id, doc, begin, end): words from ``begin`` up to ``end`` stand in windows that a document with a smaller id has too.

    ``rows`` has columns id, doc, text; ``doc`` is a hash of both others. Spans may overlap.
    """
    kind = dict(rows.dtypes)["id"]
    anchors = rows.select("doc", "text").mapInArrow(anchors_of(size), "anchor bigint, doc bigint, at int")
    recurring = (anchors.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most"), F.count("*").alias("n"))
                 .where("least <> most").select("anchor", (F.col("n") > hot_rows).alias("hot")))
    at = span(F.col("at"), F.col("at") + 1)
    found = anchors.join(splittable(recurring), "anchor").groupBy("doc").agg(
        F.collect_set(F.when(~F.col("hot"), at)).alias("places"), F.collect_set(F.when(F.col("hot"), at)).alias("hot"))
    places = small_side(found.select("doc", marked("places").alias("places"), marked("hot").alias("hot"),
                                     F.size("places").alias("n_places"), F.size("hot").alias("n_hot")), "places")
    columns = f"anchor bigint, window bigint, id {kind}, doc bigint, begin int, text binary"
    total = places.agg(F.sum("n_places"), F.sum("n_hot")).first()

    def around(column: str, whole: bool) -> DataFrame:
        chosen = places.select("doc", F.col(column).alias("places")).where(F.length("places") > 0)
        return rows.join(chosen, "doc").select("id", "doc", "text", "places").mapInArrow(stretches_of(size, whole), columns)

    shards = (total[0] or 0) // shard_rows + 1
    spans = (around("places", True).select(F.pmod("anchor", F.lit(shards)).alias("shard"), "id", "doc", "begin", "text")
             .groupBy("shard").applyInArrow(locate(size), f"id {kind}, doc bigint, begin int, end int"))
    if total[1]:
        hot = around("hot", False).select("anchor", "window", "id", "doc", "begin", _order("id").alias("rank"))
        first = hot.groupBy("anchor", "window").agg(F.min("rank").alias("first"))
        spans = spans.union(hot.join(splittable(first), ["anchor", "window"]).where("first < rank")
                            .select("id", "doc", "begin", F.col("begin") + size))
    return spans


def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, gone in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["gone"].to_pylist()):
            words = (text or b"").split()  # bytes are split at ASCII white space only
            counts.append(len(words))
            if gone:
                kept = np.ones(len(words), bool)
                kept[unmarked(gone)] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                         names=["id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text",
                           shard_rows: int = SHARD_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(id, n_words, n_removed, text), one row per row of ``docs``.

    ``text`` has the words left, joined by one space, after all words are removed that stand in ``size`` consecutive words which a
    document with a smaller id has as well. Null ids come after all others; rows with the same id take
    nothing from each other. Null and empty texts have no words. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"), F.col(text_col).alias("text"))
    spans = small_side(repeated_spans(rows, size, shard_rows, hot_rows).groupBy("id", "doc")
                       .agg(F.collect_set(span(F.col("begin"), F.col("end"))).alias("spans"))
                       .select("id", "doc", marked("spans").alias("gone")), "spans").alias("found")
    judged = rows.alias("own").join(spans, (F.col("own.doc") == F.col("found.doc")) & F.col("own.id").eqNullSafe(F.col("found.id")), "left")
    kind = dict(rows.dtypes)["id"]
    return judged.select("own.id", "own.text", "gone").mapInArrow(remaining, f"id {kind}, n_words bigint, n_removed bigint, text string")
