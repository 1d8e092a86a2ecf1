from __future__ import annotations

import os
import shutil

import pytest

from coordscope.plans import jobs, scoring
from coordscope.sources import texts as TX


def test_csv_upload_is_scored_once_a_model_exists(spark, data_dir, tmp_path):
    shutil.copy(os.path.join(data_dir, "sf0.001", "posts.parquet"), tmp_path / "posts.parquet")
    csv = tmp_path / "upload.csv"
    # Invented rows: a quoted line break, doubled quotes, and an empty text.
    csv.write_text('nr,metin\n1,"first line\nsecond ""line"""\n2,plain words here\n3,\n', encoding="utf-8")
    with pytest.raises(FileNotFoundError):
        scoring.score_csv(spark, str(tmp_path), str(csv))
    jobs.inference_model(spark, str(tmp_path))
    rows = scoring.score_csv(spark, str(tmp_path), str(csv)).orderBy("text_id").collect()
    assert [r["text"] for r in rows] == ['first line\nsecond "line"', "plain words here", ""]
    assert all(0 <= r["organic_score"] <= 1 and r["verdict"] for r in rows)


def test_text_column_is_found_by_name_then_by_type(spark):
    assert TX.detect_text_column(spark.createDataFrame([("a", "b")], "content string, text string")) == "text"
    assert TX.detect_text_column(spark.createDataFrame([(1, "b")], "nr int, remark string")) == "remark"
    with pytest.raises(ValueError):
        TX.detect_text_column(spark.createDataFrame([(1,)], "nr int"))


def test_missing_lookups_count_as_zero_with_a_warning(spark, caplog):
    dup, kw = scoring.lookups_or_empty(spark, None, None)
    assert dup.count() == kw.count() == 0 and len(caplog.records) == 2
