from __future__ import annotations

import os

from tokenizers import Tokenizer

from coordscope.llm import token_counts as T

ODD = [
    None, "", " ", "  ", "a  b", "a \nb", "a\n b", "end ", "end\n ", "tab\t x", "it's we'll 'tis", "x" * 5000, "ab" * 3000,
    "!?" * 2000, "Ünï çödé ñandú", "日本語 テキスト 한국어", "é ​ x", "🙂🙃 12345 6789", "<|endoftext|>",
    "a<|endoftext|> b <|endoftext|>\n ", "\x1c\x1d a\x85b", "line\r\nline\r\n\r\nline",
]


def test_counts_equal_the_vocabulary_library(spark, tokenizer_dir, prose):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, *(prose(i, 300) for i in range(20))]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r["id"]: r for r in T.token_counts(docs, path).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i]["n_tokens"] == expected, text
        assert got[i]["n_bytes"] == len((text or "").encode())
        assert got[i]["over_limit"] == (expected > 1024)
    assert T.token_counts(docs.limit(0), path).count() == 0


def test_limit_is_a_parameter(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one"), (None, "one two three four")], "doc_id long, text string")
    rows = T.token_counts(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), limit=3).collect()
    assert sorted((r["n_tokens"], r["over_limit"]) for r in rows) == [(1, False), (3, False), (4, True)]
