"""Column expressions on hand-made edge rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from coordscope.functions import posts as P
from coordscope.functions import text as X


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_text_hash_blank_and_case(spark):
    values = [None, "", "   ", "\t\n", " ", "\u3000 ", "a", "a ", "A", "😀"]
    got = _one(spark, X.text_hash("v"), values)
    assert got[:6] == [""] * 6
    assert got[6] == hashlib.md5(b"a").hexdigest()
    assert got[7] == hashlib.md5(b"a ").hexdigest()
    assert got[8] == hashlib.md5(b"A").hexdigest()
    assert got[9] == hashlib.md5("😀".encode()).hexdigest()


def test_text_len_counts_code_points(spark):
    assert _one(spark, X.text_len("v"), [None, "", "abc", "😀", "🇹🇷", "é"]) == [0, 0, 3, 1, 2, 1]


def test_kw_count(spark):
    values = [None, "", ",", "a,,b", " a, a ,b", "a, b, c,", " , \t,x"]
    assert _one(spark, X.kw_count("v"), values) == [0, 0, 0, 2, 3, 3, 1]


def test_kw_fingerprint_order_and_space_free(spark):
    a, b, c = _one(spark, X.kw_fingerprint("v"), ["b,a,c", " c , a,b ", "A,b,c"])
    assert a == b
    assert a != c
    assert a == hashlib.md5(b"a,b,c").hexdigest()


def test_kw_fingerprint_keeps_duplicates_and_first_eight(spark):
    nine = ",".join(["k9", "k1", "k2", "k3", "k4", "k5", "k6", "k7", "k8"])
    got = _one(spark, X.kw_fingerprint("v"), [nine, "x,x,y", "", ",,"])
    assert got[0] == hashlib.md5(",".join(f"k{i}" for i in range(1, 9)).encode()).hexdigest()
    assert got[1] == hashlib.md5(b"x,x,y").hexdigest()
    assert got[2:] == ["", ""]


def test_keyword_set_untrimmed(spark):
    got = _one(spark, X.keyword_set("v"), ["a, a,a", None, ""])
    assert sorted(got[0]) == [" a", "a"]
    assert got[1] is None and got[2] is None


def test_extract_keywords(spark):
    text = 'Hello, hello world!! "quoted" the the ...... Hello, abcd'
    got = _one(spark, X.extract_keywords("v"), [text, None, "   "])
    assert got[0] == ["Hello", "hello", "world", "quoted", "", "abcd"]
    assert got[1] == [] and got[2] == []


def test_extract_keywords_keeps_twenty(spark):
    text = " ".join(f"word{i:02d}" for i in range(30))
    assert len(_one(spark, X.extract_keywords("v"), [text])[0]) == 20


def test_sentiment_extreme_in_float(spark):
    df = spark.createDataFrame([(0.8,), (-0.8,), (0.80001,), (1.0,), (None,)], "s float")
    got = [r[0] for r in df.select(P.sentiment_extreme("s")).collect()]
    assert got == [0, 0, 1, 1, 0]


def test_parse_timestamp(spark):
    values = ["2026-03-05 10:00:00+02:00", "2026-03-05T10:00:00.123456Z", "2026-03-05T10:00:00-05:00",
              "2026-03-05 10:00:00", "yesterday", "", "2026-02-30 10:00:00", "03/05/2026 14:22",
              "2026-03-05", None]
    got = _one(spark, P.parse_timestamp("v"), values)
    assert got[0] == dt.datetime(2026, 3, 5, 8, 0)
    assert got[1] == dt.datetime(2026, 3, 5, 10, 0, 0, 123456)
    assert got[2] == dt.datetime(2026, 3, 5, 15, 0)
    assert got[3] == dt.datetime(2026, 3, 5, 10, 0)
    assert got[4:] == [None] * 6


def test_domain(spark):
    values = ["https://www.chirp.example/a/b", "http://x.example", "www.y.example/p?q=1", "z.example",
              "HTTPS://WWW.Q.EXAMPLE/a", "", None, "https://wwwx.example/"]
    got = _one(spark, P.domain("v"), values)
    assert got == ["chirp.example", "x.example", "y.example", "z.example", "HTTPS:", "", None, "wwwx.example"]


def test_has_author(spark):
    values = [None, "", P.SHA1_OF_EMPTY, "abc", P.SHA1_OF_EMPTY.upper()]
    assert _one(spark, P.has_author("v"), values) == [0, 0, 0, 1, 1]


def test_pairwise_mean_jaccard(spark):
    df = spark.createDataFrame([([["a", "b"], ["b", "c"], ["a", "b"]],), ([["a"]],), ([],)], "s array<array<string>>")
    got = [r[0] for r in df.select(X.pairwise_mean_jaccard("s")).collect()]
    assert abs(got[0] - (1 / 3 + 1.0 + 1 / 3) / 3) < 1e-12
    assert got[1] == 0.0 and got[2] == 0.0


def test_pairwise_mean_jaccard_of_many_sets(spark):
    sets = [[f"k{(i * j) % 11}" for j in range(1, 1 + i % 4)] for i in range(1, 12)]
    sets = [sorted(set(s)) for s in sets]
    sets = [s for s in sets if s]
    pairs = [(set(a), set(b)) for i, a in enumerate(sets) for b in sets[i + 1:]]
    got = spark.createDataFrame([(sets,)], "s array<array<string>>").select(X.pairwise_mean_jaccard("s")).first()[0]
    assert abs(got - sum(len(a & b) / len(a | b) for a, b in pairs) / len(pairs)) < 1e-12


def test_pairwise_mean_jaccard_builds_no_unions(spark, capsys):
    spark.createDataFrame([], "s array<array<string>>").select(X.pairwise_mean_jaccard("s")).explain(extended=True)
    plan = capsys.readouterr().out
    assert "array_intersect" in plan and "array_union" not in plan


def test_strip_ws_unicode(spark):
    assert _one(spark, X.strip_ws("v"), ["\u3000 a b\t\n", " x "]) == ["a b", "x"]


def test_is_blank_not_fooled_by_zero_width(spark):
    assert _one(spark, X.is_blank("v"), ["\u200b", "   "]) == [False, True]


def test_lit_float_comparison_is_float(spark):
    df = spark.createDataFrame([(0.8,)], "s float")
    assert df.select((F.col("s") > F.lit(0.8)).alias("x")).first()[0] is True
    assert df.select(P.sentiment_extreme("s")).first()[0] == 0


def test_scan_posts_reads_only_its_columns(spark, data_dir):
    from coordscope.plans import jobs

    df = jobs.scan_posts(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):]
    assert "original_text" in read_schema and "url" not in read_schema and "main_emotion" not in read_schema
    assert df.schema["sentiment"].dataType.simpleString() == "float"


def test_hash_sample_size_and_split_independence(spark):
    from coordscope.operators import profiling as PR

    n, frac = 20000, 0.1
    df = spark.range(n).withColumnRenamed("id", "post_id")
    kept = PR.hash_sample(df, frac, 42)
    assert abs(kept.count() - n * frac) <= 4 * (n * frac * (1 - frac)) ** 0.5 + 1
    again = PR.hash_sample(df.repartition(7), frac, 42)
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in again.collect())
    other = {r[0] for r in PR.hash_sample(df, frac, 7).collect()}
    assert other != {r[0] for r in kept.collect()}


def test_jobs_set_utc_session_time(spark, data_dir):
    from coordscope.plans.tables import PostTables

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        PostTables(spark, os.path.join(data_dir, "sf0.001"))
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
