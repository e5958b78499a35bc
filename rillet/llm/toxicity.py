"""Toxicity scores by FTRL-proximal logistic regression.

Features are hashed word n-grams and skip-grams, and the first letters of each word,
which stand for it where its ending is rare. Every coordinate has a learning rate of
its own, and the L1 penalty leaves a few thousand weights. They are broadcast, and each
text is scored where it lies; the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text_blocks import FOLDED_TERMS, LETTERS, ngrams, runs, stretch_hash, text_blocks, within
from rillet.sources.shared_tables import SharedTables

HASH_BITS = 20
#: Word offsets of bigrams and of skip-grams over one and two words.
GRAMS = ((0, 1), (0, 2), (0, 3))
STEM_BYTES = (4, 5, 6)
#: Labelled documents that the model learns from, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3


@dataclass
class Weights:
    """The non-zero weights by sorted feature number."""

    bias: float
    features: np.ndarray
    values: np.ndarray


def block_features(data, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each distinct feature of each text in a block.

    With ``keep``, one flag for each feature number, only features that have it set.
    """
    starts, ends = runs(LETTERS[data.data], data.offsets)
    offsets = np.searchsorted(starts, data.offsets)
    text = np.repeat(np.arange(len(data)), np.diff(offsets))
    sums = data.running_hash(FOLDED_TERMS)
    words = stretch_hash(sums, starts, ends)
    found = []

    def add(texts, hashes):
        features = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        if keep is not None:
            hit = keep[features]
            texts, features = texts[hit], features[hit]
        found.append((texts << HASH_BITS) | features)

    add(text, words)
    for length in STEM_BYTES:
        long = ends - starts > length
        add(text[long], stretch_hash(sums, starts[long], starts[long] + length))
    for gaps in GRAMS:
        _, inside = within(offsets, gaps[-1] + 1)
        add(text[: len(inside)][inside], ngrams(words, gaps)[inside])
    both = np.unique(np.concatenate(found))
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FtrlProximal:
    """Logistic regression over binary features, one document at a time.

    ``rate`` and ``smoothing`` set each coordinate's learning rate; ``prior`` is the log-odds without evidence.
    """

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 4.0, l2: float = 0.1, prior: float = -3.0):
        self.rate, self.smoothing, self.l1, self.l2, self.prior = rate, smoothing, l1, l2, prior
        self.z, self.n = np.zeros((1 << HASH_BITS) + 1), np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: float) -> None:
        at = np.append(features, 1 << HASH_BITS)
        w = self.weights(at)
        slope = _sigmoid(self.prior + w.sum()) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + slope * slope

    def result(self) -> Weights:
        w = self.weights(slice(None))
        features = np.flatnonzero(w[:-1])
        return Weights(self.prior + w[-1], features, w[features])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in text_blocks(batch.column("text")):
            text, features = block_features(block)
            rows += [x.astype(np.int32).tobytes() for x in np.split(features, np.searchsorted(text, np.arange(1, len(block))))]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), pa.array(rows, pa.binary())], ["place", "label", "features"])


def _fit(passes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = FtrlProximal()
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.iloc[first : first + 2000]
                rows = [(np.frombuffer(x, np.int32), y) for x, y in zip(part["features"], part["label"])]
                for _ in range(passes):
                    for features, label in rows:
                        model.learn(features, label)
        w = model.result()
        yield pd.DataFrame({"feature": np.append(w.features, -1), "weight": np.append(w.values, w.bias)})

    return fit


def train(documents: DataFrame, labels: DataFrame, passes: int = 3, most: int = TRAINING_DOCUMENTS) -> Weights:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the texts of ``documents``.

    Takes ``most`` labelled documents at most, those with the least hashes of their
    ids. Features are computed where the texts lie; one task then learns from them in
    the order of the hashes. A document labelled twice counts as toxic if any label
    says so. Rows without an id or a label are left out. Without labels every text
    later gets the prior probability of 5 %.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
        .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(most)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("place", "label", "text")
    tables = SharedTables(documents.sparkSession, "toxicity")
    rows = tables.write(texts.mapInArrow(_training_rows, "place long, label double, features binary"), "features")
    learnt = rows.repartition(1).sortWithinPartitions("place").mapInPandas(_fit(passes), "feature long, weight double").collect()
    tables.drop("features")
    found = {r.feature: r.weight for r in learnt}
    bias = found.pop(-1, FtrlProximal().prior)
    features = np.array(sorted(found), np.int64)
    return Weights(bias, features, np.array([found[f] for f in features.tolist()]))


def toxicity_score(text: Column | str, weights: Weights) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without features."""

    def score(column: pa.Array) -> pa.Array:
        table = np.zeros(1 << HASH_BITS)
        table[weights.features] = weights.values
        keep = table != 0
        margins = [np.zeros(0)]
        for block in text_blocks(column):
            texts, features = block_features(block, keep)
            margins.append(np.bincount(texts, table[features], len(block)))
        return pa.array(_sigmoid(weights.bias + np.concatenate(margins)), pa.float64())

    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: every fourth id by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``, learnt from the ``labels`` that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    weights = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), toxicity_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
