"""The corpus pipeline: what each stage removes, changes and keeps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Made-up texts, labels and credentials.
QUESTION = "Which of the seven grey herons that wade through the quiet pond has lost its left shoe today"
PLAIN = [" ".join(f"word{(i * 37 + j * j) % 997}" for j in range(60)) for i in range(60)]


@pytest.fixture
def tables(spark, scratch):
    texts = [(i, t) for i, t in enumerate(PLAIN)] + [(100 + i, f"{t} idiot {t[::-1]}") for i, t in enumerate(PLAIN[:30])]
    texts += [(200, PLAIN[0] + " more"), (201, f"{PLAIN[1][::-1]} {QUESTION}"), (202, f"{PLAIN[2][::-1]} token=abcdefgh12"), (203, None), (204, ""), (3, PLAIN[3]), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.length("text").cast("long"), "kept": F.lit("clash")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = []
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.schema.simpleString() == docs.schema.simpleString()
        seen.append({r.doc_id: r for r in left.collect()})
        docs = left
    clean = {*range(60), 203, 204, None}
    assert {*seen[0]} == clean | {200, 201, 202}
    assert {*seen[1]} == clean | {201, 202}
    assert {*seen[2]} == clean | {202} == {*seen[3]}
    assert seen[3][202].text.endswith(" [secret]") and seen[3][202].n_chars == len(seen[3][202].text)
    assert docs.where("doc_id = 3").count() == 1 and docs.where("doc_id is null").count() == 2


def test_run_and_empty_input(spark, tables, scratch):
    assert pipeline.run(spark, tables).count() == 60 + 5
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(os.path.join(scratch, "none", f"{name}.parquet"))
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
