"""Masked pseudo-likelihood of documents.

A small network predicts each word from the words on both sides of it. The sum of the
log-probabilities scores a text: fluent text of the corpus scores high for its length,
shuffled words and junk score low.

The most frequent words have a number each. Any other word is predicted by its ending,
which has a number too, and then spelled from there to its first letter by how often
letters stand before others in such words. So each word has a probability of its own.

The vocabulary comes from the counts of all words. Every partition trains a copy of the
network on its texts, and the copies are averaged by the words that they have seen, in
groups of bounded size, so each document of the corpus shapes the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text_blocks import FOLDED_TERMS, LETTERS, Block, runs, stretch_hash, text_blocks, word_hashes
from rillet.sources.shared_tables import SharedTables

#: A word is predicted in two steps: one of CLASSES classes, then one of as many words in it.
CLASSES = 64
VOCABULARY = CLASSES * CLASSES
#: Words that are neither frequent nor have a frequent ending, and the places before and after a text.
RARE, OUTSIDE = 0, 1
#: Endings (last two bytes) of other words that have a number; the rest of the vocabulary is whole words.
ENDINGS = 510
SIDES = (-2, -1, 1, 2)
HIDDEN = 16
STEP_WORDS = 4096
RATE = 0.1
#: The copies of the network that one task averages.
FAN_IN = 64
#: Shares of the corpus, in hundredths, that each round of training ends at.
ROUNDS = (12, 100)


#: Bytes of words as letters from 1, A-Z read as a-z; 0 is the edge of a word.
_FOLDED = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)])
_LETTER = np.where(LETTERS, np.searchsorted(np.unique(_FOLDED[LETTERS]), _FOLDED) + 1, 0)
ALPHABET = int(_LETTER.max()) + 1
#: How many sightings the plain frequency of a letter weighs against those before two given letters.
SMOOTHING = 5.0


def _letter_triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter and the front edge of the words ``starts:ends`` with the two letters behind it, and where words begin.

    A word of n letters has n + 1 triples, its front edge first, and one more that belongs to no word.
    """
    lengths = ends - starts
    begins = np.concatenate([[0], np.cumsum(lengths + 2)])
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    line = np.zeros(begins[-1] + 2, np.int64)
    line[inside + np.repeat(begins[:-1] + 1, lengths)] = _LETTER[data[inside + np.repeat(starts, lengths)]]
    return (line[:-2] * ALPHABET + line[1:-1]) * ALPHABET + line[2:], begins


def _letter_logs(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of a letter before two others, from the counts of all triples."""
    counts = counts.reshape(ALPHABET, -1)
    plain = counts.sum(axis=1, keepdims=True) + 1
    return np.log((counts + SMOOTHING * plain / plain.sum()) / (counts.sum(axis=0) + SMOOTHING)).astype(np.float32).ravel()


@dataclass
class Vocabulary:
    """Sorted hashes of the frequent words and their numbers from ``first_word``; numbers of endings, and how words are spelled."""

    hashes: np.ndarray
    numbers: np.ndarray
    first_word: int
    endings: np.ndarray = field(default_factory=lambda: np.full(ALPHABET**2, RARE))
    letter_logs: np.ndarray = field(default_factory=lambda: _letter_logs(np.zeros(ALPHABET**3)))

    def read(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of a block's words with places outside around each text, where its words stand, and their texts."""
        starts, ends = runs(LETTERS[block.data], block.offsets)
        words, offsets = stretch_hash(block.running_hash(FOLDED_TERMS), starts, ends), np.searchsorted(starts, block.offsets)
        before_last = np.where(ends - starts > 1, _LETTER[block.data[ends - 2]], 0) if len(words) else words
        numbers = self.endings[before_last * ALPHABET + _LETTER[block.data[ends - 1]]] if len(words) else np.zeros(0, np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
            numbers = np.where(self.hashes[at] == words, self.numbers[at], numbers)
        margin = max(SIDES)
        text = np.repeat(np.arange(len(block)), np.diff(offsets))
        places = np.arange(len(words)) + margin * (1 + text)
        line = np.full(len(words) + margin * (len(block) + 1), OUTSIDE)
        line[places] = numbers
        return line, places, text

    def spelling(self, block: Block, numbers: np.ndarray) -> np.ndarray:
        """Log-probability of each word given its number: 0 for frequent words, else that of the letters before the ending."""
        logs = np.zeros(len(numbers))
        other = np.flatnonzero(numbers < self.first_word)
        starts, ends = (x[other] for x in runs(LETTERS[block.data], block.offsets))
        triples, begins = _letter_triples(block.data, starts, ends)
        sums = np.concatenate([[0], np.cumsum(self.letter_logs[triples], dtype=np.float64)])
        logs[other] = sums[begins[:-1] + ends - starts + np.where(numbers[other] == RARE, 1, -1)] - sums[begins[:-1]]
        return logs


def _start() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(11)
    shapes = {"context": (len(SIDES) * VOCABULARY, HIDDEN), "shift": (1, HIDDEN), "to_class": (HIDDEN, CLASSES), "class": (1, CLASSES), "to_word": (HIDDEN, CLASSES), "word": (CLASSES, CLASSES)}
    return {k: rng.normal(0, 0.1, s).astype(np.float32) if k in ("context", "to_class", "to_word") else np.zeros(s, np.float32) for k, s in shapes.items()}


def _exponentials(x: np.ndarray) -> np.ndarray:
    """Replace each row by its exponentials, all scaled alike where they are large; returns their sums."""
    if np.abs(x).max(initial=0) > 40:
        x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    return x @ np.ones((x.shape[1], 1), x.dtype)


@dataclass
class WindowNetwork:
    """Predicts a word from ``SIDES``; trained with a learning rate for each parameter."""

    parts: dict[str, np.ndarray] = field(default_factory=_start)
    squares: dict[str, np.ndarray] | None = None

    def _forward(self, line: np.ndarray, places: np.ndarray):
        rows = [line[places + side] + i * VOCABULARY for i, side in enumerate(SIDES)]
        p = self.parts
        hidden = np.tanh(sum((p["context"][r] for r in rows), p["shift"]))
        group, word = np.divmod(line[places], CLASSES)
        classes, words = hidden @ p["to_class"], hidden @ p["to_word"]
        classes += p["class"]
        words += p["word"][group]
        return rows, hidden, group, word, classes, words

    def log_probabilities(self, line: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability given its neighbours."""
        out = [np.zeros(0)]
        for first in range(0, len(places), STEP_WORDS):
            *_, group, word, classes, words = self._forward(line, places[first : first + STEP_WORDS])
            every = np.arange(len(group))
            sums = _exponentials(classes) * _exponentials(words)
            out.append(np.log(np.maximum(classes[every, group] * words[every, word] / sums[:, 0], 1e-30)))
        return np.concatenate(out)

    def _move(self, name: str, slope: np.ndarray, rows=slice(None)) -> None:
        squares = self.squares[name][rows] + slope * slope
        self.squares[name][rows] = squares
        self.parts[name][rows] -= RATE * slope / np.sqrt(squares)

    def _move_rows(self, name: str, rows: np.ndarray, slopes: np.ndarray) -> None:
        # Numbers of two bytes are sorted by radix.
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        self._move(name, np.add.reduceat(slopes[order], starts), rows[starts])

    def learn(self, line: np.ndarray, places: np.ndarray) -> None:
        if self.squares is None:
            self.squares = {k: np.full(v.shape, 1e-2, np.float32) for k, v in self.parts.items()}
        for first in range(0, len(places), STEP_WORDS):
            rows, hidden, group, word, classes, words = self._forward(line, places[first : first + STEP_WORDS])
            every = np.arange(len(group))
            for shares in (classes, words):
                shares /= _exponentials(shares)
            classes[every, group] -= 1
            words[every, word] -= 1
            back = (classes @ self.parts["to_class"].T + words @ self.parts["to_word"].T) * (1 - hidden * hidden)
            self._move("to_class", hidden.T @ classes)
            self._move("to_word", hidden.T @ words)
            ones = np.ones((1, len(group)), np.float32)
            self._move("class", ones @ classes)
            self._move("shift", ones @ back)
            members = np.zeros((CLASSES, len(group)), np.float32)
            members[group, every] = 1
            self._move("word", members @ words)
            for r in rows:
                self._move_rows("context", r, back)

    def packed(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.parts.values()])

    @classmethod
    def unpacked(cls, values: np.ndarray) -> WindowNetwork:
        parts, at = {}, 0
        for name, like in _start().items():
            parts[name] = values[at : at + like.size].reshape(like.shape).astype(np.float32)
            at += like.size
        return cls(parts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            starts, ends = runs(LETTERS[block.data], block.offsets)
            _, first, counts = np.unique(stretch_hash(block.running_hash(FOLDED_TERMS), starts, ends), return_index=True, return_counts=True)
            data = block.data.tobytes().lower()
            words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("word")):
            triples, begins = _letter_triples(block.data, block.offsets[:-1], block.offsets[1:])
            weights = np.repeat(batch.column("n").to_numpy()[block.first : block.first + len(block)], np.diff(begins))
            weights[begins[1:] - 1] = 0
            found, which = np.unique(triples[: len(weights)], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(which, weights, len(found)).astype(np.int64))], ["letters", "n"])


def learn_vocabulary(documents: DataFrame) -> Vocabulary:
    """The most frequent words of all texts, and the endings and letters of all others."""
    tables = SharedTables(documents.sparkSession, "vocabulary")
    counts = tables.write(documents.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    first_word = 2 + ENDINGS
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - first_word).collect()
    others = counts.where((F.col("n") < top[-1].n) | (F.col("n") == top[-1].n) & (F.col("word") > F.lit(bytes(top[-1].word)))) if top else counts
    letters = others.mapInArrow(_count_letters, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    tables.drop("counts")
    triples = np.zeros(ALPHABET**3)
    triples[letters["letters"].to_numpy()] = letters["n"].to_numpy()
    last_two = triples.reshape(-1, ALPHABET)[:, 0] * (np.arange(ALPHABET**2) % ALPHABET > 0)
    common = np.argsort(-last_two, kind="stable")[:ENDINGS]
    common = common[last_two[common] > 0]
    endings = np.full(ALPHABET**2, RARE)
    endings[common] = np.arange(len(common)) + 2
    hashes = np.concatenate([np.zeros(0, np.uint64), *(word_hashes(b, LETTERS)[0] for b in text_blocks(pa.array([bytes(r.word) for r in top], pa.binary())))])
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order + first_word, first_word, endings, _letter_logs(triples))


def _trained(vocabulary: Vocabulary, start: np.ndarray):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork.unpacked(start), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                line, places, _ = vocabulary.read(block)
                network.learn(line, places)
                seen += len(places)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([network.packed().tobytes()], pa.binary())], ["seen", "network"])

    return train


def _averaged(copies: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1)
    for seen, network in zip(copies["seen"], copies["network"]):
        total = total + seen * np.frombuffer(network, np.float32).astype(np.float64)
    seen = int(copies["seen"].sum())
    return pd.DataFrame({"seen": [seen], "network": [(total / seen).astype(np.float32).tobytes()]})


def train_network(documents: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """Train on every text once, in rounds that each start from the average of the last."""
    tables = SharedTables(documents.sparkSession, "window-network")
    values, begin = WindowNetwork().packed(), 0
    place = F.pmod(F.xxhash64("text"), F.lit(100))
    for end in ROUNDS:
        part = documents.where((place >= begin) & (place < end)).select("text")
        copies = tables.write(part.mapInArrow(_trained(vocabulary, values), "seen long, network binary"), f"copies-{end}")
        while (n := copies.count()) > 1:
            group = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(-(-n // FAN_IN)))
            copies = tables.write(copies.groupBy(group.alias("part")).applyInPandas(_averaged, "seen long, network binary"), f"averages-{end}")
        values = next((np.frombuffer(r.network, np.float32) for r in copies.collect()), values)
        begin = end
    return WindowNetwork.unpacked(values)


def log_likelihood(text: Column | str, vocabulary: Vocabulary, network: WindowNetwork) -> Column:
    """``n_words`` and ``log_likelihood`` of a text; a text without words, or null, has 0 for both."""

    def score(column: pa.Array) -> pa.Array:
        counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for block in text_blocks(column):
            line, places, text = vocabulary.read(block)
            logs = network.log_probabilities(line, places) + vocabulary.spelling(block, line[places])
            counts.append(np.bincount(text, minlength=len(block)))
            sums.append(np.bincount(text, logs, len(block)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(sums), pa.float64())], ["n_words", "log_likelihood"])

    return F.arrow_udf(score, "n_words long, log_likelihood double")(text)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents`` by a network trained on them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    vocabulary = learn_vocabulary(documents)
    network = train_network(documents, vocabulary)
    scored = documents.select("doc_id", log_likelihood("text", vocabulary, network).alias("score")).select("doc_id", "score.*")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
