"""Statistical keyword scores against a plain-Python computation of the same statistics."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from coordscope.functions.text import WS_CHARS
from coordscope.operators import keywords as KW

# Made-up texts, with odd ones: null, empty, punctuation only, acronyms, curly quotes, repeats.
TEXTS = [
    (1, "Breaking NEWS. The vote was RIGGED! Share this now, share it everywhere. The vote matters."),
    (2, None),
    (3, ""),
    (4, "...!!! ???"),
    (5, "Hello world"),
    (6, "Wait... what?! The “Quoted” Words and the words again.\tNew\nline Words here."),
    (7, "Alpha beta gamma alpha BETA gamma. Gamma delta alpha; beta? ALPHA!"),
]

EDGE = set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’")
WS_SPLIT = "[" + re.escape(WS_CHARS) + "]+"


def _strip(word: str) -> str:
    i, j = 0, len(word)
    while i < j and word[i] in EDGE:
        i += 1
    while j > i and word[j - 1] in EDGE:
        j -= 1
    return word[i:j]


def brute_force(text: str | None, k: int = 20) -> list[tuple[str, float]]:
    occ = []  # (sentence, position, raw, term, left, right)
    for s_idx, sentence in enumerate(re.split(r"[.!?]+", text or "")):
        words = [(pos, _strip(w)) for pos, w in enumerate(re.split(WS_SPLIT, sentence))]
        words = [(pos, w) for pos, w in words if w]
        for i, (pos, raw) in enumerate(words):
            left = words[i - 1][1].lower() if i > 0 else None
            right = words[i + 1][1].lower() if i + 1 < len(words) else None
            upper = i > 0 and raw[0].isupper()
            acronym = len(raw) > 1 and raw == raw.upper() and any(c.isupper() for c in raw)
            occ.append((s_idx, raw.lower(), left, right, upper, acronym))
    if not occ:
        return []
    sentences = len({o[0] for o in occ})
    stats = {}
    for s_idx, term, left, right, upper, acronym in occ:
        st = stats.setdefault(term, {"sents": [], "left": [], "right": [], "up": 0, "ac": 0})
        st["sents"].append(s_idx)
        st["up"] += upper
        st["ac"] += acronym
        if left is not None:
            st["left"].append(left)
        if right is not None:
            st["right"].append(right)
    tfs = np.array([len(st["sents"]) for st in stats.values()], dtype=float)
    mean_tf, std_tf, max_tf = tfs.mean(), tfs.std(), tfs.max()
    scored = []
    for term, st in stats.items():
        if len(term) < 3:
            continue
        tf = len(st["sents"])
        dl = len(set(st["left"])) / len(st["left"]) if st["left"] else 0.0
        dr = len(set(st["right"])) / len(st["right"]) if st["right"] else 0.0
        casing = max(st["up"], st["ac"]) / (1.0 + math.log(tf))
        position = math.log(math.log(3.0 + float(np.percentile(st["sents"], 50))))
        frequency = tf / (mean_tf + std_tf)
        relatedness = 1.0 + (dl + dr) * tf / max_tf
        spread = len(set(st["sents"])) / sentences
        scored.append((term, relatedness * position / (casing + frequency / relatedness + spread / relatedness)))
    return sorted(scored, key=lambda x: (x[1], x[0]))[:k]


def test_keyword_scores_match_brute_force(spark):
    df = spark.createDataFrame(TEXTS, "text_id bigint, text string")
    got = {}
    for r in KW.keyword_scores(df).collect():
        got.setdefault(r["text_id"], []).append((r["rank"], r["keyword"], r["score"]))
    for text_id, text in TEXTS:
        want = brute_force(text)
        have = sorted(got.get(text_id, []))
        assert [w for _, w, _ in have] == [t for t, _ in want], text_id
        assert [rank for rank, _, _ in have] == list(range(1, len(want) + 1))
        for (_, _, s), (_, ws) in zip(have, want):
            assert math.isclose(s, ws, rel_tol=1e-9), (text_id, s, ws)


def test_no_two_keywords_are_nearly_the_same(spark):
    rng = random.Random(4)
    stems = ["internationalisation", "misunderstandings", "electromagnetic", "river", "rivers", "stone"]
    texts = []
    for i in range(60):
        words = [list(rng.choice(stems)) for _ in range(rng.randrange(1, 120))]
        for word in words:
            for _ in range(rng.randrange(3)):
                word[rng.randrange(len(word))] = rng.choice("abc")
        texts.append((i, " ".join("".join(w) + rng.choice(["", "", "."]) for w in words)))
    df = spark.createDataFrame([*texts, (900, None), (901, "")], "text_id long, text string")
    scores = {}
    for r in KW.scored_terms(df).collect():
        scores.setdefault(r["text_id"], []).append((r["score"], r["term"]))

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected, merged = {}, 0
    for text, terms in scores.items():
        kept = []
        for score, term in sorted(terms):
            if len(kept) < 20 and all(10 * edits(term, other) >= max(len(term), len(other)) for _, other in kept):
                kept.append((score, term))
        merged += [t for _, t in kept] != [t for _, t in sorted(terms)[:20]]
        expected.update({(text, i + 1): (term, score) for i, (score, term) in enumerate(kept)})
    assert {(r["text_id"], r["rank"]): (r["keyword"], r["score"]) for r in KW.distinct_keywords(df).collect()} == expected
    assert merged
