from __future__ import annotations

import bisect
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coordscope.llm import packing as P

ODD = [
    None, "", " \t\n", "it's we'll 'TIS 's 's're", "İstanbul ΑΣ ﬁ x² Ⅷ 12ab", "<|endoftext|>a <|startoftext|>", "日本語 テキスト　한국어",
    "a\u0085b\x1cc  d\n\n e", "🙂🙃 1234!? ñ̃ é", "THIS!! that*** (so) a|b", "ab" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_pieces_hold_the_library_ids(spark, vocabulary, prose):
    library = Tokenizer.from_file(vocabulary)
    texts = [*ODD, *(prose(i, n) for i, n in enumerate((5, 40, 300, 1500)))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = sorted(P.token_pieces(docs, vocabulary, capacity=256).collect(), key=lambda r: (r["id"], r["piece"]))
    for i, text in enumerate(texts):
        own = [r for r in rows if r["id"] == i]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0], text
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["start"] for r in own] == [256 * r["piece"] for r in own]
        assert all(r["length"] == 256 for r in own[:-1])


def check_places(rows, capacity):
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def best_fit_decreasing(lengths, capacity):
    room = []
    for n in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, n)
        left = room.pop(at) - n if at < len(room) else capacity - n
        bisect.insort(room, left)
    return len(room)


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(4)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 2048), 2048, 700, 1400]) for _ in range(6000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "offset_id long, length long, `odd name` string").repartition(7)
    rows = P.pack(pieces).collect()
    assert sorted((r["offset_id"], r["length"]) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 2048) <= 1.01 * best_fit_decreasing(lengths, 2048)
    assert P.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [{2048: 3}, {1: 5000}, {1025: 10}, {1024: 7}, {600: 1, 1500: 1}, {100: 1, 2000: 3, 48: 3}, {512: 9, 513: 9}])
def test_plan_places_every_length(lengths):
    planned = P.plan_sequences(dict(lengths), 2048)
    placed = {}
    for s in planned:
        assert s.count > 0 and sum(s.lengths) <= 2048
        for n in s.lengths:
            placed[n] = placed.get(n, 0) + s.count
    assert placed == lengths
