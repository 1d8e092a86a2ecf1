"""Token counts of documents under a byte-level BPE vocabulary, without producing token ids.

A text is cut into the vocabulary's pre-tokens; each one starts as its bytes, and the adjacent pair
with the lowest merge rank is joined until no known pair is left. Symbols sit in a linked list and
candidate pairs in a heap, so a very long run takes n log n steps. The count of a pre-token is its
bytes minus its merges. Counts of words seen before are kept by each worker up to a fixed number.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coordscope.llm.common import prepare_workers

# The split pattern of byte-level BPE vocabularies of this family.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r" \s|\s ")
REMEMBERED = 1 << 20


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte: itself if printable, else one from U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter(dict):
    """Counts tokens of whole texts as the given ``tokenizers`` JSON file defines them.

    As a dict it remembers the counts of words that follow a single space.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        level = spec["pre_tokenizer"] or {}
        if level.get("type") != "ByteLevel" or level.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without normalizer and prefix space is needed")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        number = {char: byte for char, byte in byte_symbols().items()}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            joined = number.setdefault(left + right, len(number))
            self.merges[number[left], number[right]] = (rank, joined)
        self.words: dict[str, int] = {}

    def merged(self, data: bytes) -> int:
        """Symbols left of one pre-token after all merges."""
        symbols, merges = list(data), self.merges
        size = left = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*found, i, symbols[i], symbols[i + 1]) for i in range(size - 1)
                if (found := merges.get((symbols[i], symbols[i + 1])))]
        heapify(heap)
        while heap:
            _, joined, i, a, b = heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= size or symbols[j] != b:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            left -= 1
            if k < size:
                before[k] = i
                if found := merges.get((joined, symbols[k])):
                    heappush(heap, (*found, i, joined, symbols[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbols[h], joined))):
                heappush(heap, (*found, h, symbols[h], joined))
        return left

    def _plain(self, text: str) -> int:
        total, words = 0, self.words
        for word in PRETOKEN.findall(text):
            count = words.get(word)
            if count is None:
                count = self.merged(word.encode("utf-8", "replace"))
                if len(word) <= 64:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    words[word] = count
            total += count
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return len(parts) - 1 + sum(map(self._plain, parts))
        if SPACE_RUN.search(text):
            return self._plain(text)
        # Single spaces only: a pre-token never reaches across one, so words can be counted apart.
        first, *rest = text.split(" ")
        return self._plain(first) + sum(map(self.__getitem__, rest))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self._plain(" " + word)
        return count


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of each document, over whole texts.

    Null texts count as empty: no bytes and no tokens. Special strings inside a text are one token
    each, as the vocabulary's own library reads them. Repeated rows and null ids are kept; other columns
    are ignored. The vocabulary file is read by the calling process and sent to the workers.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter(definition.value).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
