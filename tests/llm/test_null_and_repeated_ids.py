"""Each row is dropped or kept for its own text, also when its id is null or another row has it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coordscope.llm import contamination, exact_dedup, simhash
from coordscope.llm.common import reads_files


def kept(frame):
    return sorted((r["doc_id"] or 0, r["text"]) for r in frame.collect())


@pytest.mark.parametrize("stored", [False, True])
def test_rows_are_decided_one_by_one(spark, prose, tmp_path, stored):
    a, b, c, d = (prose(seed, 80) for seed in (501, 502, 503, 504))
    docs = spark.createDataFrame([(1, a), (None, a), (None, b), (2, a), (2, c), (3, d), (3, d)], "doc_id long, text string")
    if stored:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs")).where("text is not null")
    assert reads_files(docs) == stored and not reads_files(docs.join(docs.select("doc_id"), "doc_id")) and not reads_files(docs.where(F.rand() < 2))
    assert kept(exact_dedup.drop_exact_copies(docs)) == sorted([(2, a), (2, c), (0, b), (3, d)])
    assert kept(simhash.drop_near_duplicates(docs)) == sorted([(1, a), (2, c), (0, b), (3, d)])
    benchmark = spark.createDataFrame([("x", a)], "item_id string, text string")
    assert kept(contamination.drop_contaminated(docs, benchmark)) == sorted([(2, c), (0, b), (3, d), (3, d)])
