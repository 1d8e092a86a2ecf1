from __future__ import annotations

import hashlib

from coordscope.llm import exact_dedup as E
from coordscope.llm import line_templates as L


def test_exact_copies_with_and_without_frequent_texts(spark):
    texts = ["hot"] * 400 + [f"t{i % 90}" for i in range(300)] + [None, "", "Hot", "hot "]
    docs = spark.createDataFrame([(i * 7 % 1009, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    groups = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    expected = sorted((d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids)
    for tracked in (16, 4096):
        assert sorted(map(tuple, E.exact_copies(docs, tracked=tracked).collect())) == expected
    assert sorted(r["doc_id"] for r in E.drop_exact_copies(docs).collect()) == sorted(max(ids) for ids in groups.values())
    assert E.exact_copies(docs.limit(0)).count() == 0


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = E.exact_copies(docs).collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in rows) == [(0, 2), (0, 2), (1, 3), (1, 3), (1, 3)]
    assert sum(r["kept"] for r in rows) == 2


def test_templates_with_fields_go_and_prose_stays(spark, prose):
    shared = prose(77, 70).replace("\n", " ")
    rows = []
    for i in range(30):
        own = prose(i, 60)
        rows.append((i, f"{own}\nCopyright {1990 + i} by the {own.split()[0]} group of friends, all rights reserved\n\n{shared}\n  end {i}", None))
    rows += [(100, None, None), (101, "", None), (102, prose(200, 5000), None), (102, prose(200, 5000), None), (None, "only here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = {}
    for r in L.drop_recurring_lines(docs).collect():
        got.setdefault(r["id"], []).append((r["text"], r["n_lines"], r["n_dropped"]))
    assert sum(map(len, got.values())) == len(rows)
    for i, text, _ in rows[:30]:
        lines = text.split("\n")
        kept = lines if i == 0 else [x for x in lines if x != shared and not x.startswith("Copyright")]
        assert got[i] == [("\n".join(kept), len(lines), len(lines) - len(kept))]
    assert got[100] == [(None, 0, 0)] and got[101] == [("", 1, 0)] and got[None] == [("only here", 1, 0)]
    assert got[102] == [(prose(200, 5000), prose(200, 5000).count("\n") + 1, 0)] * 2
    assert L.drop_recurring_lines(docs.limit(0)).count() == 0


def test_passages_shared_by_few_documents_go_and_short_lines_stay(spark, prose):
    pair, trio, named, led = (prose(seed, 70).replace("\n", " ") for seed in (301, 302, 303, 305))
    short = "see the notes below for more"
    rows = [(i, f"{prose(400 + i, 40)}\n{short}\n{passage}")
            for i, passage in enumerate([pair, pair, trio, trio, trio, f"{named} Ann {named}", f"{named} Bob {named}",
                                        f"Ann {led}", f"Bob {led}"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["text"] for r in L.drop_recurring_lines(docs).collect()}
    assert got == {i: text.rpartition("\n")[0] if i in (1, 3, 4, 6, 8) else text for i, text in rows}


def test_fourth_word_may_vary(spark):
    names = ["Ann", "Bob", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal", "Ida", "Jo", "Kim", "Lou"]
    docs = spark.createDataFrame([(i, f"Posted by user {name} in the open forum of the town") for i, name in enumerate(names)], "doc_id long, text string")
    assert [r["id"] for r in L.drop_recurring_lines(docs).collect() if not r["n_dropped"]] == [0]
