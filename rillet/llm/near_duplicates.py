"""Near-duplicate documents by one-permutation MinHash.

1. Each text's set of word shingles is hashed once. The hash range is cut into
   bins; each bin keeps its least hash, and an empty bin takes over the value of
   the bin that a universal hash sequence names first among the filled ones
   (optimal densification), the same way for every text.
2. Texts with the same set form a class; only one document of each goes on.
3. Bands of bins give bucket keys. In each bucket all documents are tied to the
   least one: a star, not all pairs. Ties are confirmed on the full sets.
4. Where a bucket still spans several components, two of its other members may be
   similar although neither is to the hub. Such members meet in blocks of bounded
   size. A pair is compared only in the first bucket that it shares, and only while
   its components are apart, so a block gives fewer links than it has members.
5. Confirmed links and classes give components, named by their least doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.text_blocks import mix, ngrams, text_blocks, within, word_hashes
from rillet.operators.components import connected_components
from rillet.sources.shared_tables import SharedTables

SHINGLE_WORDS = 5
#: Links need at least this share, in hundredths, of the shingles of either text in common.
SIMILARITY = 75
BINS, BAND_BINS = 128, 4
#: Members of a bucket whose signatures meet in one task.
CHUNK = 1024
#: Bins that pairs of step 4 must share, in hundredths: four standard errors under SIMILARITY.
LIKELY = 60


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a shorter text is one shingle, one without words none."""
    for block in text_blocks(column):
        hashes, offsets = word_hashes(block)
        shingles = ngrams(hashes, tuple(range(words)))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start >= words:
                yield np.unique(shingles[start : end - words + 1])
            else:
                yield ngrams(hashes[start:end], tuple(range(end - start))) if end > start else hashes[:0]


def _probe_order() -> np.ndarray:
    """For each bin, the bins to take a value from, in order of preference."""
    tries = np.arange(BINS * 4 * BINS, dtype=np.uint64).reshape(BINS, -1)
    return (mix(tries + np.uint64(0x51ED270B)) % np.uint64(BINS)).astype(np.int64)


_PROBES = _probe_order()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of each bin; empty bins borrow from filled ones."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    filled = first < np.searchsorted(bins, np.arange(BINS), side="right")
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        good = filled[_PROBES[empty]]
        found = good.any(axis=1)
        source = np.where(found, _PROBES[empty, good.argmax(axis=1)], np.flatnonzero(filled)[0])
        values[empty] = values[source]
    return values


def band_keys(bins: np.ndarray) -> np.ndarray:
    """A bucket key for each band of a signature."""
    groups = bins.reshape(-1, BAND_BINS)
    keys = ngrams(groups.T.ravel(), tuple(range(0, groups.size, len(groups))))
    return mix(keys + np.arange(len(groups), dtype=np.uint64)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text -> set size, 128-bit name of the set, band keys."""
    for batch in batches:
        sizes, names, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            names.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes() if len(shingles) else None)
            bands.append(band_keys(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_name", "bands"],
        )


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two shingle sets have enough in common to link their texts."""
    small, large = sorted((len(x), len(y)))
    if not small or 100 * small < SIMILARITY * large:
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= SIMILARITY * (small + large - common)


def _similar_texts(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similar(x, y) for x, y in zip(shingle_sets(a), shingle_sets(b))], pa.bool_())


def _packed_sets(text: pa.Array) -> pa.Array:
    return pa.array([shingles.tobytes() for shingles in shingle_sets(text)], pa.binary())


def _links_in_block(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
    """Links that join components among the members of one or two chunks of a bucket."""
    bucket, row, column = key
    members = members.sort_values("doc_id")
    ids, parts, chunks = (members[c].to_numpy().copy() for c in ("doc_id", "component", "chunk"))
    sets = [np.frombuffer(x, np.uint64) for x in members["shingles"]]
    bins = np.array([signature(x) for x in sets])
    keys = np.array([band_keys(x) for x in bins])
    band = int(np.argmax(keys[0] == bucket))
    found = []
    for i in range(len(ids) - 1):
        apart = (parts[i + 1 :] != parts[i]) & ((row == column) | (chunks[i + 1 :] != chunks[i]))
        rest = i + 1 + np.flatnonzero(apart)
        rest = rest[~(keys[rest, :band] == keys[i, :band]).any(axis=1)]
        shared = (bins[rest] == bins[i]).sum(axis=1)
        for j in rest[np.argsort(-shared, kind="stable")][: int((100 * shared >= LIKELY * BINS).sum())]:
            if parts[i] != parts[j] and similar(sets[i], sets[j]):
                found.append((ids[i], ids[j]))
                parts[parts == parts[j]] = parts[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar on their full shingle sets."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").where(F.arrow_udf(_similar_texts, "boolean")("text_a", "text_b")).select("a", "b")


def _with_component(nodes: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """``nodes`` with the component of their column ``node``; a node without links is its own."""
    found = components.select(F.col("node").alias(node), "component")
    return nodes.join(found, node, "left").withColumn("component", F.coalesce("component", node))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each document with the size of its shingle set and its group of near duplicates.

    Reads ``doc_id`` and ``text`` and ignores other columns. Words end at white
    space and A-Z count as a-z. A text without words, or null, has an empty set and
    is linked with nothing. Rows that repeat a doc_id are kept, as one document if
    their texts are equal. Rows without a doc_id get sizes only: ``component_id`` and
    ``kept`` are null. Returns ``doc_id, n_shingles, component_id, kept``.
    """
    tables = SharedTables(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = tables.write(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, set_name binary, bands array<long>"), "sketches"
    )
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = tables.write(known.groupBy("set_name").agg(F.min("doc_id").alias("class_id")), "classes")
    heads = known.join(classes, [known.set_name == classes.set_name, known.doc_id == classes.class_id], "left_semi")

    banded = heads.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = banded.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"), F.count("*").alias("members"))
    hubs = tables.write(hubs.where("hub < last"), "hubs")
    members = tables.write(banded.join(hubs, "bucket"), "members")
    stars = members.where("doc_id > hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    involved = stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    candidates = tables.write(texts.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")
    links = tables.write(_confirmed(stars, candidates), "star-links")
    components = connected_components(links, tables)

    placed = _with_component(members.where("members > 2 and doc_id > hub"), components, "doc_id")
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rest")).where("low < high")
    open_buckets = tables.write(open_buckets.select("bucket", F.ceil(F.col("rest") / CHUNK).cast("int").alias("chunks")), "open-buckets")
    waiting = tables.write(placed.select("bucket", "doc_id", "component").join(open_buckets, "bucket"), "waiting")
    sets = candidates.join(waiting.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.arrow_udf(_packed_sets, "binary")("text").alias("shingles"))
    blocks = (
        waiting.join(tables.write(sets, "sets"), "doc_id")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .groupBy("bucket", F.least("chunk", "other").alias("row"), F.greatest("chunk", "other").alias("column"))
    )
    more = tables.write(blocks.applyInPandas(_links_in_block, "a long, b long"), "other-links")

    same_class = known.join(classes, "set_name").where("doc_id > class_id").select("class_id", "doc_id")
    components = connected_components(components.toDF("a", "b").unionByName(more).unionByName(same_class.toDF("a", "b")), tables)
    out = _with_component(sketches.select("doc_id", "n_shingles"), components, "doc_id")
    return out.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
