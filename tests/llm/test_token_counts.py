"""Token counts against the tokenizer itself, and what the cache saves."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from rillet.llm.token_counts import _load, count_tokens

ROWS = [(1, "Hello  world\n"), (2, "Hello  world\n"), (3, None), (4, ""), (5, "a <|endoftext|> b"), (None, "né ümlaut 漢字"), (7, "ab " * 400_000), (7, "x")]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        t or "" for _, t in ROWS
    ] + [" " * 5000, "\n\t \n  x", "it's they'LL", "x" * 20_000, "\x00\x07\u00a0\u00ad", "١٢٣ ½ 🙂🏽", " <|endoftext|><|endoftext|> ", "a\u3000\u2003b  "]
    direct = Tokenizer.from_file(path)
    direct.no_truncation()
    assert _load(path)(texts) == [len(x.ids) for x in direct.encode_batch(texts, add_special_tokens=False)]


def test_counts_and_cache(spark, tokenizer, scratch):
    direct = Tokenizer.from_file(tokenizer)
    expected = sorted(((i, len((t or "").encode()), len(direct.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS), key=str)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "0 as digest", "1 as n_tokens")
    cache = f"{scratch}/cache"
    for _ in range(2):
        assert sorted((tuple(r) for r in count_tokens(docs, tokenizer, cache).collect()), key=str) == expected
        assert spark.read.parquet(cache).count() == 6  # one row for each different text, also after the second run


def test_empty_table(spark, tokenizer, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, tokenizer, f"{scratch}/cache").count() == 0
