"""Toxicity: accuracy on texts that training did not see, and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np

from pyspark.sql import functions as F

from rillet.llm.toxicity import THRESHOLD, FtrlProximal, toxicity_score, train


def _rows(n, seed):
    """Made-up texts; a third hold a few insults."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"word{rng.randrange(400)}" for _ in range(rng.randrange(20, 90))]
        toxic = i % 3 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Idiot", "moron!", "scum"]))
        yield seed * 100_000 + i, " ".join(words), int(toxic)


def test_unseen_texts(spark):
    seen = spark.createDataFrame(list(_rows(600, 1)), "doc_id long, text string, toxic int")
    fresh = spark.createDataFrame(list(_rows(300, 2)), "doc_id long, text string, toxic int")
    weights = train(seen, seen.select("doc_id", "toxic"))
    assert len(weights.features) < 2000
    right = fresh.where((toxicity_score("text", weights) >= THRESHOLD) == (F.col("toxic") == 1)).count()
    assert right >= 294


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "a b"), (4, "x" * 3_000_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (2, 0), (2, 0)], "doc_id long, toxic int")
    scores = [r[0] for r in docs.select(toxicity_score("text", train(docs, labels))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]


def test_without_labels_texts_are_clean(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    weights = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity_score("text", weights)).first()[0] < THRESHOLD


def test_learner_equals_single_coordinates():
    """The update rule written out for one coordinate at a time, on made-up rows."""
    rng, model = random.Random(4), FtrlProximal(l1=0.5)
    bias, z, n = 1 << 20, {}, {}

    def weight(i):
        if abs(z.get(i, 0.0)) <= model.l1:
            return 0.0
        return (math.copysign(model.l1, z[i]) - z[i]) / ((model.smoothing + math.sqrt(n[i])) / model.rate + model.l2)

    for _ in range(300):
        features = rng.sample(range(12), 4)
        label = float(2 in features or (3 in features and rng.random() < 0.5))
        model.learn(np.array(features), label)
        before = {i: weight(i) for i in [*features, bias]}
        slope = 1 / (1 + math.exp(-model.prior - sum(before.values()))) - label
        for i, w in before.items():
            step = (math.sqrt(n.get(i, 0.0) + slope**2) - math.sqrt(n.get(i, 0.0))) / model.rate
            z[i], n[i] = z.get(i, 0.0) + slope - step * w, n.get(i, 0.0) + slope**2
    learnt = model.result()
    expected = {i: weight(i) for i in range(12) if weight(i)}
    assert 0 < len(expected) and learnt.features.tolist() == sorted(expected)
    assert np.allclose(learnt.values, [expected[i] for i in sorted(expected)]) and math.isclose(learnt.bias, model.prior + weight(bias))
