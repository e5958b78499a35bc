"""Token counts with a digest cache.

The cache holds a count for each digest of a text under each digest of a tokenizer
file. A run joins the digests of its texts to the cache, encodes one copy of each
missing text and appends the new counts, so a text is encoded once per tokenizer.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm.text_blocks import BLOCK_BYTES
from rillet.sources.shared_tables import SharedTables
from rillet.sources.sinks import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
#: Documents with more tokens do not fit the context window.
TOKEN_LIMIT = 1024


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer file, which names its version."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


#: How GPT-2's byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(path: str):
    """A tiktoken encoding that equals a plain byte-level BPE file, else None.

    tiktoken counts the same tokens several times as fast as tokenizers. It merges by
    token id, so ids must follow the order of the merges.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    added = {x["content"]: x["id"] for x in spec["added_tokens"]}
    simple = not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in spec["added_tokens"])
    if not (plain and simple and spec.get("normalizer") is None and cut.get("type") == "ByteLevel" and not cut["add_prefix_space"] and cut.get("use_regex", True)):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Printable bytes stand for themselves in the file, the others for characters from 256 on.
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def _load(path: str):
    """A function from texts to their token counts, as the library gives them that the file is for."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    if encoding := _byte_ranks(path):
        return lambda texts: [len(encoding.encode(text, allowed_special="all")) for text in texts]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_loaded = lru_cache(1)(_load)


def _counts(texts: pa.Array, path: str) -> pa.Array:
    """Token counts of texts without nulls, encoded some at a time."""
    counts, first = [], 0
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(texts), pa.int64())).to_pylist()
    while first < len(texts):
        last, size = first + 1, ends[first]
        while last < len(texts) and ends[last] - size < BLOCK_BYTES:
            last += 1
        counts += _loaded(path)(texts[first:last].to_pylist())
        first = last
    return pa.array(counts, pa.int64())


def _encoder(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("digest"), _counts(batch.column("text"), path)], ["digest", "n_tokens"])

    return encode


def token_count(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of each text, without a cache; null counts as empty."""

    def count(column: pa.Array) -> pa.Array:
        return _counts(pc.fill_null(column, ""), tokenizer)

    return F.arrow_udf(count, "long")(text)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text.

    ``tokenizer`` is a file for the tokenizers library (.json) or for sentencepiece
    (.model) that all executors can open; ``cache`` is the folder of the stored counts,
    made at the first run. Counts leave out begin, end and added special tokens. Texts
    are compared byte for byte, as tokenizers tell apart all that differs; null counts
    as empty. Other columns are ignored, repeated rows are kept. Two runs that append
    the same text leave two equal rows, of which later runs read one.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    tables = SharedTables(spark, "token-counts")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = tables.write(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    def stored() -> DataFrame:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return kept.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row names the copy to encode; joining on its id too keeps many copies of a text out of one task.
    misses = digests.groupBy("digest").agg(F.min(F.coalesce(F.col("doc_id"), F.lit(-1))).alias("copy"))
    if path_exists(spark, cache):
        misses = misses.join(stored(), "digest", "left_anti")
    chosen = [F.coalesce(texts["doc_id"], F.lit(-1)) == misses["copy"], texts["digest"] == misses["digest"]]
    fresh = texts.join(misses.hint("shuffle_hash"), chosen, "left_semi").select("digest", "text")
    counted = fresh.mapInArrow(_encoder(tokenizer), "digest binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    counts = tables.write(stored(), "counts")
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE token counts of ``documents``, with a cache that starts empty."""
    cache = SharedTables(spark, "token-cache").path("cache")
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
