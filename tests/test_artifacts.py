from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coordscope import artifacts
from coordscope.plans import jobs


def test_written_table_is_reused_until_a_rebuild(spark, tmp_path):
    base, built = str(tmp_path / "numbers"), []

    def build():
        built.append(True)
        return spark.range(len(built))

    assert artifacts.build_or_reuse(spark, base, build).count() == 1
    assert artifacts.build_or_reuse(spark, base, build).count() == 1
    assert artifacts.build_or_reuse(spark, base, build, rebuild=True).count() == 2
    assert artifacts.build_or_reuse(spark, base, build).count() == 2


@pytest.mark.parametrize("folder", [True, False])
def test_input_key_follows_the_files(spark, tmp_path, folder):
    path = tmp_path / "table.parquet"
    file = path / "day=1" / "part.parquet" if folder else path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(b"one")
    before = artifacts.input_key(spark, str(path))
    assert artifacts.input_key(spark, str(path)) == before
    file.write_bytes(b"two")
    stat = file.stat()
    os.utime(file, (stat.st_atime, stat.st_mtime + 60))  # same size, later time
    assert artifacts.input_key(spark, str(path)) != before


def test_small_tables_are_told_by_their_files(spark, tmp_path):
    spark.range(1000).repartition(4).write.parquet(str(tmp_path / "t"))
    written = spark.read.parquet(str(tmp_path / "t"))
    total = artifacts.size_bytes(spark, str(tmp_path / "t"))
    assert artifacts.is_small(spark, written, total) and not artifacts.is_small(spark, written, total // 2)
    assert not artifacts.is_small(spark, spark.range(3))


@pytest.mark.parametrize("job", [jobs.text_hash, jobs.post_text_len, jobs.parse_timestamp, jobs.domain_parse])
def test_column_jobs_read_the_written_posts_without_a_shuffle(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_stream_scores_a_replaced_file_again(spark, data_dir, tmp_path):
    for name in ("posts", "incoming_texts"):
        shutil.copyfile(Path(data_dir) / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    first = {r[0] for r in jobs.score_stream(spark, str(tmp_path)).select("text_id").collect()}
    moved = spark.read.parquet(str(tmp_path / "incoming_texts.parquet")).withColumn("text_id", F.col("text_id") - 1)
    moved.coalesce(1).write.parquet(str(tmp_path / "new"))
    shutil.copyfile(next((tmp_path / "new").glob("part-*")), tmp_path / "incoming_texts.parquet")
    second = {r[0] for r in jobs.score_stream(spark, str(tmp_path)).select("text_id").collect()}
    assert first and second == {i - 1 for i in first}
