"""Removal of long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus does not fit a task, so texts are first cut where their
content says so. Of the short grams in each ``LENGTH``-byte string the one with the least
hash is its anchor; equal strings have equal anchors, and neighbouring strings mostly
share theirs. The strings of one anchor make up a piece of text of a few hundred bytes.

* Pieces that occur more than once are repeats as they are.
* Different pieces around an equal anchor may still share a string. They meet in blocks.
  Each block gets an enhanced suffix array, and a scan with a stack over the common
  prefixes of neighbours walks its interval tree. An interval whose suffixes are preceded
  by different bytes is a maximal repeat, and its suffixes are all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text_blocks import Block, stretch_hash, text_blocks
from rillet.sources.shared_tables import SharedTables

LENGTH = 200
GRAM = 48
#: Pieces in one suffix array, about, and those of one anchor that are cut up further.
BLOCK_PIECES, CROWD = 2000, 4000
#: String starts in each part of a piece from a crowded anchor.
PART = 20

_RUNS = "doc_id long, text_key long, gram long, piece long, start long, places int, lead int"
_PIECES = "key long, doc_id long, text_key long, start long, places int, known boolean, content binary"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(block: Block) -> list[np.ndarray]:
    """Text, gram, piece, start, places and lead of each run of string starts that share an anchor."""
    n = len(block.data)
    if n < LENGTH:
        return [np.zeros(0, np.int64)] * 6
    sums = block.running_hash()
    at = np.arange(n - GRAM + 1)
    grams = stretch_hash(sums, at, at + GRAM)
    place = np.uint64(0xFFFFFFFF)
    anchors = (sliding_least((grams & ~place) | at.astype(np.uint64), LENGTH - GRAM + 1) & place).astype(np.int64)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[: len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= block.offsets[text + 1])
    if not len(starts):
        return [np.zeros(0, np.int64)] * 6
    new = np.concatenate([[True], (np.diff(anchors[starts]) != 0) | (np.diff(starts) != 1)])
    first = starts[new]
    places = np.diff(np.append(np.flatnonzero(new), len(starts)))
    anchor = anchors[first]
    piece = stretch_hash(sums, first, first + places - 1 + LENGTH)
    return [text[first], grams[anchor].view(np.int64), piece.view(np.int64), first - block.offsets[text[first]], places, anchor - first]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            text, *columns = anchored_runs(block)
            rows = pa.array(text + block.first)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), *(pa.array(c).cast(k) for c, k in zip(columns, kinds))],
                ["doc_id", "text_key", "gram", "piece", "start", "places", "lead"],
            )


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the asked pieces out of their texts; those of crowded anchors in parts with keys of their own."""
    for batch in batches:
        rows = []
        for doc_id, text_key, text, asked in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["asked"]):
            text = text.encode()
            for x in asked:
                start, places, lead = x["start"], x["places"], x["lead"]
                if not x["crowded"]:
                    rows.append((x["gram"], doc_id, text_key, start, places, x["known"], text[start : start + places - 1 + LENGTH]))
                    continue
                at = 0
                while at < places:
                    # Strings with the same distances to the anchor share all bytes between the last start and the first end.
                    part = (lead - at) // PART
                    end = min(places, lead - part * PART + 1)
                    common = text[start + lead - part * PART : start + lead - part * PART - PART + 1 + LENGTH]
                    key = int.from_bytes(hashlib.blake2b(common + part.to_bytes(4, "big", signed=True), digest_size=8).digest(), "big", signed=True)
                    rows.append((key, doc_id, text_key, start + at, end - at, x["known"], text[start + at : start + end - 1 + LENGTH]))
                    at = end
        yield pd.DataFrame(rows, columns=["key", "doc_id", "text_key", "start", "places", "known", "content"]).astype({"doc_id": "Int64"})


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in the order of their first 512 symbols, and common prefixes of neighbours up to that.

    Ranks of prefixes are doubled in length; equal ranks at each length also give the
    common prefixes, longest step first.
    """
    ranks = [np.unique(data, return_inverse=True)[1].astype(np.int32)]
    n, size = len(data), 1
    while size < 512:
        after = np.zeros(n, np.int64)
        after[: n - size] = ranks[-1][size:] + 1
        pair = (ranks[-1].astype(np.int64) << 32) | after
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty(n, np.int32)
        rank[order] = new
        ranks.append(rank)
        size *= 2
    common = np.zeros(n, np.int64)
    left, right = order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common[1:], right + common[1:]
        inside = (a < n) & (b < n)
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        common[1:] += same << level
    return order, common


def maximal_repeats(data: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences of each maximal repeat of at least ``least`` symbols.

    Longer ones come before those that they contain. A repeat is maximal if its
    occurrences differ both in the symbol after them and in the one before.
    """
    order, common = suffix_array(data)
    before = np.where(order > 0, data[order - 1], -1)
    changes = np.concatenate([[0], np.cumsum(np.diff(before) != 0)])
    joined = np.flatnonzero(common >= least)
    ends = np.append(np.flatnonzero(np.diff(joined) != 1), len(joined) - 1) if len(joined) else joined
    first = 0
    for end in ends:
        stack: list[tuple[int, int]] = []
        low, high = joined[first], joined[end]
        for i, prefix in enumerate([*common[low : high + 1].tolist(), 0], int(low)):
            start = i - 1
            while stack and stack[-1][0] > prefix:
                length, start = stack.pop()
                if changes[i - 1] != changes[start]:
                    yield length, order[start:i]
            if prefix and (not stack or stack[-1][0] < prefix):
                stack.append((prefix, start))
        first = end + 1


def _shared_strings(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    """Stretches of a block's pieces that also occur in another piece of it."""
    sizes = pieces["content"].map(len).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
    # A symbol of its own ends each piece, so no repeat crosses an end.
    data = np.empty(offsets[-1], np.int64)
    inside = np.ones(len(data), bool)
    inside[offsets[1:] - 1] = False
    data[inside] = np.frombuffer(b"".join(pieces["content"]), np.uint8)
    data[~inside] = 256 + np.arange(len(pieces))
    edges = np.zeros(len(data) + 1, np.int64)
    for length, places in maximal_repeats(data, LENGTH):
        np.add.at(edges, places, 1)
        np.add.at(edges, places + length, -1)
    covered = np.cumsum(edges[:-1]) > 0
    starts = np.flatnonzero(covered & ~np.concatenate([[False], covered[:-1]]))
    ends = np.flatnonzero(covered & ~np.concatenate([covered[1:], [False]])) + 1
    piece = np.searchsorted(offsets, starts, side="right") - 1
    shift = pieces["start"].to_numpy()[piece] - offsets[piece]
    return pd.DataFrame({"doc_id": pieces["doc_id"].astype("Int64").to_numpy()[piece], "text_key": pieces["text_key"].to_numpy()[piece], "start": starts + shift, "end": ends + shift}).astype({"doc_id": "Int64"})


def repeated_stretches(documents: DataFrame, tables: SharedTables) -> DataFrame:
    """``doc_id, text_key, start, end`` of bytes covered by strings that occur elsewhere too; stretches may overlap."""
    texts = documents.select("doc_id", "text_key", "text").where(F.octet_length("text") >= LENGTH)
    runs = tables.write(texts.mapInArrow(_runs, _RUNS), "runs")
    repeated = tables.write(runs.groupBy("gram").count().where("count > 1").select("gram"), "grams")
    shared = tables.write(runs.join(repeated, "gram"), "shared-grams")
    tables.drop("runs")
    pieces = shared.groupBy("gram", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "places", "lead")).alias("one"))
    pieces = tables.write(pieces, "pieces")
    whole = shared.join(pieces.where("copies > 1").select("gram", "piece"), ["gram", "piece"])
    whole = whole.select("doc_id", "text_key", "start", (F.col("start") + F.col("places") - 1 + LENGTH).alias("end"))

    mixed = tables.write(pieces.groupBy("gram").agg(F.count("*").alias("pieces"), F.min("copies").alias("fewest")).where("pieces > 1 and fewest = 1"), "mixed-grams")
    asked = pieces.join(mixed, "gram").select("one.*", "gram", (F.col("copies") > 1).alias("known"), (F.col("pieces") > CROWD).alias("crowded"))
    by_text = asked.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("gram", "start", "places", "lead", "known", "crowded")).alias("asked"))
    same_text = texts["doc_id"].eqNullSafe(by_text["doc_id"]) & (texts["text_key"] == by_text["text_key"])
    contents = texts.join(by_text.hint("shuffle_hash"), same_text).select(texts["doc_id"], texts["text_key"], "text", "asked")
    contents = tables.write(contents.mapInPandas(_contents, _PIECES).dropDuplicates(["key", "doc_id", "text_key", "start"]), "contents")
    blocks = max(1, -(-contents.count() // BLOCK_PIECES))
    partly = contents.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).applyInPandas(_shared_strings, "doc_id long, text_key long, start long, end long")
    return whole.unionByName(partly)


def _cut(text: pa.Array, stretches: pa.Array) -> pa.Array:
    """What is left of each text without its stretches, with the number of bytes and of stretches removed."""
    rows = []
    for x, cuts in zip(text, stretches):
        data, kept, at, removed, spans, last = (x.as_py() or "").encode(), [], 0, 0, 0, -1
        for cut in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
            start, end = max(cut[0], at), cut[1]
            if end > start:
                kept.append(data[at:start])
                spans += start != last
                removed += end - start
                at = last = end
        rows.append({"kept": b"".join([*kept, data[at:]]), "n_removed": removed, "n_spans": spans})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Texts without the bytes of any ``LENGTH``-byte string that starts more than once in the corpus.

    Reads ``doc_id`` and ``text``; strings are judged on the input and do not cross texts.
    Null counts as empty, repeated rows as further copies. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept``; ``kept`` holds bytes, as a cut can split a character.
    """
    tables = SharedTables(documents.sparkSession, "repeated-passages")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    stretches = repeated_stretches(texts, tables).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    stretches = tables.write(stretches, "stretches")
    same = texts["doc_id"].eqNullSafe(stretches["doc_id"]) & (texts["text_key"] == stretches["text_key"])
    cut = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")("text", "stretches")
    joined = texts.join(stretches.hint("shuffle_hash"), same, "left").select(texts["doc_id"], "text", "stretches")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut.alias("cut")).select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each of the ``documents``, and a digest of what is left."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
