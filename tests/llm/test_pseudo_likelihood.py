"""Pseudo-likelihood: texts of the corpus against the same words shuffled, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from rillet.llm.pseudo_likelihood import ALPHABET, CLASSES, OUTSIDE, Vocabulary, WindowNetwork, _letter_logs, learn_vocabulary, log_likelihood, train_network
from rillet.llm.text_blocks import text_blocks


def _text(rng):
    """Made-up sentences in which each word follows from the last."""
    words = [rng.randrange(200)]
    for _ in range(80):
        words.append((words[-1] * 7 + rng.randrange(3)) % 200)
    return [f"w{x}" for x in words]


def test_order_matters_on_unseen_texts(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(_text(rng))) for i in range(3000)], "doc_id long, text string")
    vocabulary = learn_vocabulary(docs)
    network = train_network(docs, vocabulary)
    pairs = []
    for _ in range(100):
        words = _text(rng)
        pairs.append((" ".join(words), " ".join(rng.sample(words, len(words)))))
    fresh = spark.createDataFrame(pairs, "text string, shuffled string")
    got = fresh.select(*[log_likelihood(c, vocabulary, network).log_likelihood.alias(c) for c in fresh.columns]).collect()
    assert sum(r.text > r.shuffled for r in got) >= 95


def test_probabilities_add_up_to_one():
    vocabulary = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
    line, places, _ = vocabulary.read(next(text_blocks(pa.array(["a b c"]))))
    assert line.tolist() == [OUTSIDE] * 2 + [0] * 3 + [OUTSIDE] * 2
    total = 0.0
    for word in range(CLASSES**2):
        line[places[1]] = word
        total += np.exp(WindowNetwork().log_probabilities(line, places[1:2])[0])
    assert abs(total - 1) < 1e-3


def test_infrequent_words_beat_junk(spark):
    """Made-up words that are each too rare for a number of their own, against the same letters shuffled."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4))

    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(20))) for i in range(2000)], "doc_id long, text string")
    vocabulary = learn_vocabulary(docs)
    network = train_network(docs, vocabulary)
    texts = [[word() for _ in range(20)] for _ in range(50)]
    rows = [(" ".join(t), " ".join("".join(rng.sample(w, len(w))) for w in t)) for t in texts]
    got = spark.createDataFrame(rows, "text string, junk string").select(*[log_likelihood(c, vocabulary, network).log_likelihood.alias(c) for c in ("text", "junk")]).collect()
    assert all(r.text > r.junk + 20 for r in got)


def test_spellings_add_up_to_one():
    """The letters that can stand before two others share one."""
    triples = np.zeros(ALPHABET**3)
    triples[[5, 70_000, 900_000]] = 3, 8, 1
    total = np.exp(Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1, letter_logs=_letter_logs(triples)).letter_logs.reshape(ALPHABET, -1)).sum(axis=0)
    assert np.allclose(total, 1, atol=1e-4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "..."), (None, "a"), (3, "b " * 500_000)], "doc_id long, text string").selectExpr("*", "1 as n", "2 as word")
    vocabulary = learn_vocabulary(docs)
    score = log_likelihood("text", vocabulary, train_network(docs, vocabulary))
    assert [r[0].n_words for r in docs.select(score).collect()] == [0, 0, 0, 1, 500_000]
    empty = docs.limit(0)
    vocabulary = learn_vocabulary(empty)
    assert docs.select(log_likelihood("text", vocabulary, train_network(empty, vocabulary))).count() == 5
