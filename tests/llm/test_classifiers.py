from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from coordscope.llm import language, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark, prose):
    """Invented texts: bad ones shout or repeat themselves, toxic ones hold an insult."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text, bad, toxic = prose(i, rng.randint(15, 200)), i % 3 == 0, i % 4 == 0
        if toxic:
            words = text.split(" ")
            words.insert(rng.randrange(len(words)), rng.choice(["wretchling", "dunderhead"]))
            text = " ".join(words)
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 2 else (text.split(" ")[0] + " ") * 80
        rows.append((i, text, int(not bad), int(toxic and not bad), "x"))
    rows += [(1000, None, 1, 0, None), (1001, "", None, None, None), (None, "a b", 0, 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, score string")


def shares(docs, score, label, cut):
    held = docs.where("doc_id % 5 = 0 and doc_id < 600").select(label, score.alias("s")).collect()
    return sum((r["s"] >= cut) == bool(r[label]) for r in held) / len(held)


def odd_texts(spark):
    return spark.createDataFrame([(None,), ("",), (" ",), ("\x00",), ("é" * 300_000,), ("1 2 3",)], "text string")


def test_quality_on_held_out_texts(spark, labelled):
    model = quality.fit_quality(labelled.select("doc_id", "text"), labelled.where("doc_id % 5 <> 0"))
    assert shares(labelled, quality.quality_score(model, F.col("text")), "quality", 0.7) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_texts(spark).select(quality.quality_score(model, F.col("text"))).collect())
    kept = quality.keep_good(labelled, model)
    assert kept.columns == labelled.columns and 300 < kept.count() < 420
    with pytest.raises(ValueError):
        quality.fit_quality(labelled, labelled.limit(0))


def test_toxicity_on_held_out_texts(spark, labelled):
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id % 5 <> 0"))
    assert shares(labelled, toxicity.toxicity_score(model, F.col("text")), "toxic", 0.5) > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_texts(spark).select(toxicity.toxicity_score(model, F.col("text"))).collect())
    with pytest.raises(ValueError):
        toxicity.fit_toxicity(labelled, labelled.where("toxic = 0"))


def test_language_on_held_out_texts(spark):
    words = {"aa": ["kala", "vesi", "talo", "joki", "metsä"], "bb": ["stream", "forth", "which", "through", "night"], "cc": ["вода", "река", "лес", "дом"]}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(rng.randint(5, 60))), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "kala", None), (902, "123", "bb")], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 4 <> 0"))
    found = docs.select("doc_id", "lang", language.language_of(model, F.col("text")).alias("f")).where("doc_id < 900 and doc_id % 4 = 0").collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in found)
    odd = odd_texts(spark).select("text", language.language_of(model, F.col("text")).alias("f")).collect()
    assert [r["f"]["lang"] for r in odd if not r["text"] or not any(c.isalpha() for c in r["text"])] == ["und"] * 5
    strange = spark.createDataFrame([("ξψω ζζζ θθθ",)], "text string").select(language.language_of(model, F.col("text")).alias("f")).first()["f"]
    assert not strange["accepted"]
    with pytest.raises(ValueError):
        language.fit_languages(docs.limit(0))
