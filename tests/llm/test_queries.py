"""Every query of the corpus operators on a small table with odd rows, and on empty tables."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from coordscope.llm import language
from coordscope.llm import queries as Q

NAMES = [name for name, f in inspect.getmembers(Q, inspect.isfunction) if f.__module__ == Q.__name__]
TABLES = ["documents", "labels", "benchmark", "pages"]


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_one_row_for_each_row_and_none_for_empty_tables(spark, data_dir, empty, name):
    folder = os.path.join(data_dir, "odd")
    table = "pages" if name == "archived_pages" else "documents"
    rows = getattr(Q, name)(spark, folder)
    if name == "packed_sequences":
        rows = rows.where("piece = 0")
    assert rows.count() == spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
    assert getattr(Q, name)(spark, empty).dtypes == rows.dtypes
    assert getattr(Q, name)(spark, empty).collect() == []


def test_numbers_and_marks_are_no_letters():
    assert not language.has_letter("² ½ ① Ⅷ 12 _ !") and language.has_letter("12 é") and language.has_letter("語")


def test_without_any_known_language_all_texts_are_undetermined(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).limit(40)
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["lang_pred"] for r in Q.document_language(spark, str(tmp_path)).collect()} == {"und"}
