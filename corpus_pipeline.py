"""Prepares raw documents for training a language model.

Toxic documents go, one document of each group of near duplicates stays, documents
that hold benchmark questions go, secrets are blanked out, and the rest is packed into
batches. Each stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import leaked_items, text_digest
from rillet.llm.near_duplicates import near_duplicates
from rillet.llm.packing import pack, token_length
from rillet.llm.secrets import redacted
from rillet.llm.toxicity import THRESHOLD, held_out, toxicity_score, train
from rillet.operators.broadcast import broadcast_if_small
from rillet.sources.shared_tables import SharedTables


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under the threshold; null and empty texts are clean."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity_score("text", train(docs, labels)) < THRESHOLD)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least doc_id.

    Of rows that repeat a doc_id and text one stays. Rows without a doc_id all stay.
    """
    groups = SharedTables(spark, "near-duplicate-groups").write(near_duplicates(docs).where("doc_id is not null").select("doc_id", "kept"), "groups")
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = groups.where("not kept").select("doc_id").unionByName(repeated)
    return docs.join(others, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaked, _ = broadcast_if_small(leaked_items(docs, benchmark).select("digest").distinct())
    return docs.join(leaked, text_digest(docs["text"]) == leaked["digest"], "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark and ``n_chars`` brought up to date."""
    blanked = docs.withColumn("text", redacted("text"))
    return blanked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The bucket, batch and place of every document."""
    return pack(docs, token_length("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    tables = SharedTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
