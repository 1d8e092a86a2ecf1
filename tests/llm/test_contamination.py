from __future__ import annotations

import re

from coordscope.llm import contamination as C


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(doc, items, size):
    words, hit, found = plain_words(doc), set(), set()
    for item, text in items:
        own = plain_words(text)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_phrases_equal_brute_force(spark, prose, monkeypatch):
    items = [("10", prose(1, 30)), ("9", prose(2, 12)), ("b", "Lone"), ("a", "three WORDS here"), ("e", ""), ("n", None), ("z", "é-É 12"),
             ("9", prose(2, 12)), ("r", "ba ba ba ba ba ba ba ba ba ba ba ba")]
    texts = [None, "", "!?", "lone", "a lone three words here", prose(1, 30), "x " + prose(1, 30).upper() + " y", prose(2, 11), prose(2, 12) * 3,
             "three words", "here three", "three words here " * 50, "É é 12 é É 12", "ba " * 40, *(prose(i, 200) for i in range(5, 12))]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, passages string").coalesce(2)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {i: plain_hits(t, items, 10) for i, t in enumerate(texts)}
    for limit in (C.ITEM_BYTES, 100):  # the benchmark at once, and in parts
        monkeypatch.setattr(C, "ITEM_BYTES", limit)
        got = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in C.contamination(docs, benchmark).collect()}
        assert got == expected
    clean = {r["doc_id"] for r in C.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, found in expected.items() if not found[1]}
    assert C.contamination(docs.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in C.contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_proximity_allows_words_off_their_places(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two extra three four five"), (3, "five one four two three"),
                                  (4, "one a b c two three four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "one two three four five")], "item_id int, text string")
    index = C.build_index(docs, gap=12)
    found = {r["id"]: [p["exact"] for p in r["passages"]] for r in C.find_passages(index, benchmark, size=5, slop=1).collect()}
    assert found[1] == [True] and found[2] == [False] and found[3] == [] and found[4] == []
