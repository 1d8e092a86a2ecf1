"""Packing of tokenised documents into as few training sequences as possible.

Documents are cut into pieces of at most ``capacity`` tokens. How many pieces there are of each
length is all that planning needs, at most ``capacity`` numbers however large the corpus is:

1. Large lengths are sorted into groups of equal size, and each length is rounded up to its group's
   largest. That leaves few sizes.
2. Configurations, sets of sizes that fill a sequence, are chosen one after another: the largest size
   left, completed by the best-filling choice of others, repeated as often as the counts allow.
3. Actual lengths take the places of the rounded ones.
4. Small lengths go, longest first, to the sequence with the least room that still holds them.

The plan says for each length which of its pieces go to which sequences. Pieces are numbered within
their length by counting per written block, so assigning them moves only narrow rows.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coordscope.artifacts import settle
from coordscope.llm.common import prepare_workers
from coordscope.llm.token_counts import byte_symbols

REMEMBERED = 400_000
SEPARATOR = 0  # id that ends every document
# Western European letters, then ASCII marks other than ' and <, which can start or join a word.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids of words, and of whole texts, under a vocabulary that drops white space and case.

    No token reaches across white space, so each word between spaces is encoded when first met and
    remembered here, up to a fixed number of words. Plain words go straight to the library's merge
    model; anything else takes the library's whole path. Ids are little-endian 32-bit numbers.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        self.symbols = {byte: char for char, byte in byte_symbols().items()}
        self.runs: dict[str, bytes] = {"": b""}

    def _run(self, run: str) -> bytes:
        """Ids of one run of letters or of marks."""
        found = self.runs.get(run)
        if found is None:
            symbols = run if run.isascii() else run.encode().decode("latin-1").translate(self.symbols)
            ids = [token.id for token in self.model.tokenize(symbols)]
            found = self.runs[run] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) + len(self.runs) > REMEMBERED:
            self.clear()
            self.runs = {"": b""}
        if simple := SIMPLE.fullmatch(word):
            found = self._run(simple[1].lower()) + self._run(simple[2])
        else:
            ids = self.library.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids) of each document's tokens and its closing separator.

    ``ids`` holds little-endian unsigned 32-bit token ids. Only documents of more than ``capacity``
    ids are cut; their last piece may be shorter. Null texts count as empty and give one piece with
    the separator alone. Null ids and repeated rows are kept.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([SEPARATOR], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                rows, numbers, pieces = [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for number, at in enumerate(range(0, len(ids), width)):
                        rows.append(row)
                        numbers.append(number)
                        pieces.append(ids[at:at + width])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array([n * capacity for n in numbers], pa.int64()),
                     pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary")


@dataclass
class Sequences:
    """``count`` sequences that hold pieces of the same lengths, in this order."""
    count: int
    lengths: list[int]

    def split(self, count: int) -> Sequences:
        self.count -= count
        return Sequences(count, list(self.lengths))


def _groups(large: list[tuple[int, int]], groups: int) -> list[list[list[int]]]:
    """Cut (length, count) pairs, ascending, into groups of equal cardinality; lengths may be divided."""
    total = sum(n for _, n in large)
    size = -(-total // groups)
    found: list[list[list[int]]] = [[]]
    room = size
    for length, n in large:
        while n:
            take = min(n, room)
            found[-1].append([length, take])
            n -= take
            room -= take
            if not room:
                found.append([])
                room = size
    return [g for g in found if g]


def _configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """How many of each size fill one sequence best, the largest size left among them."""
    first = max(i for i, n in enumerate(left) if n)
    reached = {sizes[first]: {first: 1}}
    for i in range(first, -1, -1):
        if capacity in reached:
            break
        available = left[i] - (i == first)
        layer = dict(reached)
        for copies in range(1, min(available, capacity // sizes[i]) + 1):
            step = {}
            for total, used in layer.items():
                more = total + sizes[i]
                if more <= capacity and more not in reached:
                    step[more] = {**used, i: used.get(i, 0) + 1}
            if not step:
                break
            reached.update(step)
            layer = step
    return reached[max(reached)]


def plan_sequences(lengths: dict[int, int], capacity: int, groups: int = 400, small: int | None = None) -> list[Sequences]:
    """Sequences for ``lengths`` (length to number of pieces), by grouping, configurations and best fit."""
    small = small or capacity // 4
    planned = [Sequences(lengths[capacity], [capacity])] if lengths.get(capacity) else []
    grouped = _groups(sorted((x, n) for x, n in lengths.items() if small < x < capacity and n), groups)
    sizes = [g[-1][0] for g in grouped]
    left = [sum(n for _, n in g) for g in grouped]
    while any(left):
        chosen = _configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in chosen.items())
        slots = [i for i, n in sorted(chosen.items(), reverse=True) for _ in range(n)]
        for i, n in chosen.items():
            left[i] -= n * times
        taken = []  # actual lengths of each slot, longest first, as runs
        for i in slots:
            runs, need = [], times
            while need:
                length, n = grouped[i][-1]
                take = min(n, need)
                runs.append([length, take])
                need -= take
                grouped[i][-1][1] -= take
                if not grouped[i][-1][1]:
                    grouped[i].pop()
            taken.append(runs)
        while times:
            step = min(runs[0][1] for runs in taken)
            planned.append(Sequences(step, [runs[0][0] for runs in taken]))
            for runs in taken:
                runs[0][1] -= step
                if not runs[0][1]:
                    runs.pop(0)
            times -= step
    room: dict[int, list[Sequences]] = defaultdict(list)
    for s in planned:
        room[capacity - sum(s.lengths)].append(s)
    for length in sorted((x for x, n in lengths.items() if x <= small and n), reverse=True):
        n = lengths[length]
        while n:
            best = min((r for r, found in room.items() if r >= length and found), default=None)
            if best is None:
                each = capacity // length
                opened = Sequences(max(1, n // each), [length] * min(each, n))
                n -= opened.count * len(opened.lengths)
                planned.append(opened)
                room[capacity - length * len(opened.lengths)].append(opened)
                continue
            target = room[best].pop()
            if target.count > n:
                rest, target = target, target.split(n)
                room[best].append(rest)
                planned.append(target)
            target.lengths.append(length)
            n -= target.count
            room[best - length].append(target)
    return planned


def _places(planned: list[Sequences]) -> pd.DataFrame:
    """For runs of equal pieces (length, first number): first sequence and the place within it."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for s in planned:
        at = 0
        for length in s.lengths:
            rows.append((length, used[length], sequence, at))
            used[length] += s.count
            at += length
        sequence += s.count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    All other columns are carried along, so leave out those that are not needed. Within a
    sequence the pieces follow each other without gaps from offset 0. An empty table gives an
    empty result.
    """
    # Row ids, and with them the tasks' numbers, are fixed once the pieces are written.
    written = settle(pieces.withColumn("_row", F.monotonically_increasing_id()).withColumn("_block", F.spark_partition_id()), "pieces")
    blocks = written.groupBy("length", "_block").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(lengths, capacity))
    keys = (places["length"].to_numpy(np.int64) << 44) + places["first"].to_numpy(np.int64)
    plan = pieces.sparkSession.sparkContext.broadcast(
        (keys, *(places[c].to_numpy(np.int64) for c in ("first", "sequence", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = plan.value
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy(np.int64) - first[at], "offset": offset[at]})

    before = blocks.select("length", "_block", (F.sum("n").over(Window.partitionBy("length").orderBy("_block")) - F.col("n"))
                           .alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    return (written.withColumn("_number", number).join(before, ["length", "_block"])
            .withColumn("_place", place("length", F.col("_before") + F.col("_number")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
