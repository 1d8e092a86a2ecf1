from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from coordscope.sources import posts as S


def test_only_repeated_posts_are_aggregated(spark, tmp_path):
    # Posts 0-9 are there three times, all others once; the texts are made up for the test.
    ids = spark.range(100).union(spark.range(10)).union(spark.range(10))
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.RAW_POSTS_SCHEMA.fields if f.name not in ("post_id", "original_text", "date", "ingested_at")]
    ids.select(F.col("id").alias("post_id"), F.concat(F.lit("text "), "id").alias("original_text"), F.lit("no date").alias("date"),
               F.lit("2026-03-01").cast("timestamp").alias("ingested_at"), *columns).write.parquet(str(tmp_path / "posts"))
    stored, metrics = S.read_posts(spark, str(tmp_path / "posts")), Observation()

    once = S.distinct_posts(stored, metrics, whole_bytes=0)

    assert sorted((r["post_id"], r["original_text"]) for r in once.collect()) == [(i, f"text {i}") for i in range(100)]
    assert metrics.get == {"stored_rows": 120, "bad_dates": 120}
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.index("Aggregate") < plan.index("LeftSemi")
