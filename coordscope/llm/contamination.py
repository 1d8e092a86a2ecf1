"""Training documents that contain passages of a benchmark, found with a positional inverted index.

``build_index`` turns the documents into postings: blocks of about ``BLOCK_WORDS`` words, each with its
sorted terms and, per term, the ascending positions at which it occurs. ``find_passages`` looks up every
window of consecutive benchmark words in every block. It starts from the window's rarest term there,
shifts its postings by the term's place in the window, and intersects them with the next
rarest, until only places remain where all words stand in order (phrase) or close to it (proximity).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordscope.artifacts import settle
from coordscope.llm.common import numbered, prepare_workers, without

BLOCK_WORDS = 1 << 20
ITEM_BYTES = 32 << 20  # benchmark text sent to the workers at a time
CANDIDATES = 1 << 21  # postings looked at in one step
# A-Z become a-z, other ASCII characters than letters and digits become spaces.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Numbering(dict):
    """Numbers terms in the order they are first seen."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


PASSAGES = pa.list_(pa.struct([("item", pa.string()), ("begin", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))


def build_index(docs: DataFrame, gap: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index rows, one per block of documents; write them to reuse the index.

    ``ids``, ``sizes`` and ``starts`` list the documents, their word counts and first positions. A
    document's words take consecutive positions, with ``gap`` unused ones after them, so no passage
    found runs from one document into the next. ``block`` numbers the rows. ``terms`` are joined by spaces, ``counts`` says how many postings
    each has, and ``positions`` holds all postings term by term. Every document has its entry,
    also with a null or empty text, a null id or an id that repeats.
    """
    prepare_workers(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, numbers, terms = [], [], [], Numbering()
        kind_of_id, name = None, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            lengths = np.array(sizes, np.int64)
            starts = np.concatenate(([0], np.cumsum(lengths + gap)[:-1]))
            term = np.concatenate(numbers)
            position = np.arange(len(term)) + np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
            order = np.argsort(term, kind="stable")
            return pa.RecordBatch.from_arrays([
                pa.array([name], pa.int64()), pa.array([ids], pa.list_(kind_of_id)), pa.array([sizes], pa.list_(pa.int64())),
                pa.array([starts], pa.list_(pa.int64())), pa.array([b" ".join(terms)], pa.binary()),
                pa.array([np.bincount(term, minlength=len(terms)).astype("<u4").tobytes()], pa.binary()),
                pa.array([position[order].astype("<u4").tobytes()], pa.binary()),
            ], names=["block", "ids", "sizes", "starts", "terms", "counts", "positions"])

        total = 0
        for batch in batches:
            kind_of_id = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                ids.append(doc)
                sizes.append(len(found))
                numbers.append(np.fromiter(map(terms.__getitem__, found), np.int32, len(found)))
                total += len(found)
                if total >= BLOCK_WORDS:
                    yield block()
                    ids, sizes, numbers, terms, total, name = [], [], [], Numbering(), 0, name + 1
        if ids:
            yield block()

    return docs.select(id_col, text_col).mapInArrow(
        index, f"block bigint, ids array<{kind}>, sizes array<bigint>, starts array<bigint>, terms binary, counts binary, positions binary")


@dataclass(frozen=True)
class Windows:
    """Windows of benchmark words: numbers of their terms (-1 past the end), item and length."""
    terms: list[bytes]
    words: np.ndarray
    item: np.ndarray
    length: np.ndarray
    names: list[str | None]


def windows_of(items: list[tuple[str | None, str | None]], size: int) -> Windows:
    """All windows of ``size`` consecutive words; a shorter item with words is one window."""
    terms, rows, owners = Numbering(), [], []
    for number, (_, text) in enumerate(items):
        found = [terms[w] for w in words_of(text)]
        for i in range(max(1, len(found) - size + 1) if found else 0):
            rows.append(found[i:i + size] + [-1] * (size - len(found[i:i + size])))
            owners.append(number)
    words = np.array(rows, np.int64).reshape(-1, size)
    return Windows(list(terms), words, np.array(owners, np.int64), (words >= 0).sum(axis=1), [name for name, _ in items])


def search_block(terms: bytes, counts: bytes, positions: bytes, windows: Windows, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, position, exact) for every place where a window occurs in one index block.

    With ``slop`` above 0 each word may stand up to that many places off from where the rarest one
    puts it; ``exact`` says whether all stand in their places.
    """
    place = {term: i for i, term in enumerate(terms.split(b" "))} if terms else {}
    count = np.frombuffer(counts, "<u4").astype(np.int64)
    first = np.concatenate(([0], np.cumsum(count)))
    position = np.frombuffer(positions, "<u4").astype(np.int64)
    posting = (np.repeat(np.arange(len(count)), count) << 40) + position
    local = np.append(np.array([place.get(t, -1) for t in windows.terms], np.int64), -1)[windows.words]
    inside = windows.words >= 0
    alive = np.flatnonzero(((local >= 0) | ~inside).all(axis=1))
    local, inside = local[alive], inside[alive]
    frequency = np.where(inside, count[local] if len(count) else 0, np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1, kind="stable")
    sizes = frequency[np.arange(len(alive)), order[:, 0]] if len(alive) else np.zeros(0, np.int64)
    found = []
    step = np.cumsum(sizes) // CANDIDATES
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(step)) + 1):
        if not len(part):
            continue
        n = sizes[part]
        row = np.repeat(part, n)
        rarest = local[part, order[part, 0]]
        start = position[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[rarest], n)] - order[row, 0]
        exact = np.ones(len(row), bool)
        for rank in range(1, local.shape[1]):
            column = order[row, rank]
            used = inside[row, column]
            key = (local[row, column] << 40) + start + column
            at = np.minimum(np.searchsorted(posting, key - slop), len(posting) - 1)
            near = ~used | ((posting[at] >= key - slop) & (posting[at] <= key + slop))
            if slop:
                same = np.minimum(np.searchsorted(posting, key), len(posting) - 1)
                exact &= ~used | (posting[same] == key)
            row, start, exact = row[near], start[near], exact[near]
        found.append((alive[row], start, exact))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def _passages(block: dict, windows: Windows, slop: int) -> list[list[dict]]:
    """For each document of a block its passages; windows of one item that follow on each other are joined."""
    sizes, starts = np.array(block["sizes"], np.int64), np.array(block["starts"], np.int64)
    window, start, exact = search_block(block["terms"], block["counts"], block["positions"], windows, slop)
    doc = np.searchsorted(starts - slop, start, side="right") - 1
    begin = start - starts[doc]
    end = np.minimum(begin + windows.length[window], sizes[doc])
    begin = np.maximum(begin, 0)
    item = windows.item[window]
    found: list[list[dict]] = [[] for _ in sizes]
    before = None
    for i in np.lexsort((begin, exact, item, doc)).tolist():
        owner = (doc[i], item[i], exact[i])
        if owner == before and begin[i] <= found[doc[i]][-1]["end"]:
            found[doc[i]][-1]["end"] = max(found[doc[i]][-1]["end"], int(end[i]))
        else:
            found[doc[i]].append({"item": windows.names[item[i]], "begin": int(begin[i]), "end": int(end[i]), "exact": bool(exact[i])})
        before = owner
    return found


def find_passages(index: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0,
                  item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, passages) for every indexed document.

    A passage (item, begin, end, exact) covers the document's words from ``begin`` up to ``end``, where windows
    of ``size`` words of that benchmark item occur. ``slop`` of 0 finds phrases only; above 0,
    up to the index's gap less ``size``, it also finds words close to their places, as passages that are not
    exact. The benchmark goes to the workers in parts of bounded size. Items without words are
    never found, and an item without an id is found under a null name.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = spark.sparkContext.broadcast(windows_of([tuple(r) for r in rows], size))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.schema.field("ids").type.value_type
                for block in batch.to_pylist():
                    n = len(block["ids"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block["block"]] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(block["ids"], ids),
                         pa.array(block["sizes"], pa.int64()), pa.array(_passages(block, windows.value, slop), PASSAGES)],
                        names=["block", "row", "id", "n_words", "passages"])

        return index.mapInArrow(run, f"block bigint, row bigint, id {kind}, n_words bigint, "
                                     "passages array<struct<item:string,begin:bigint,end:bigint,exact:boolean>>")

    found = search(0)
    for part in range(1, parts):
        found = found.union(search(part))
    if parts > 1:
        found = found.groupBy("block", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                                                  F.flatten(F.collect_list("passages")).alias("passages"))
    return found.select("id", "n_words", "passages")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, passages) of each document, repeated rows and null ids included.

    ``n_hit`` counts the words inside any passage, ``items`` lists the benchmark items found, sorted as strings.
    The index is written once to the shared work folder and searched from there.
    """
    index = settle(build_index(docs, size + slop + 1, id_col, text_col), "index")
    covered = F.flatten(F.transform("passages", lambda p: F.sequence(p["begin"], p["end"] - 1)))
    return find_passages(index, benchmark, size, slop).select(
        "id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("passages.item"))).alias("items"), "passages")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark passage, whatever other rows have their id."""
    rows, row = numbered(docs)
    hit = contamination(rows, benchmark, size, 0, row, text_col).where("n_hit > 0").select(F.col("id").alias(row))
    return without(rows, hit, row)
