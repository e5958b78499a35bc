"""Nearest neighbours by inner product through multi-index hashing.

Vectors get one more component that makes them equally long, so the largest inner
product is the smallest angle. A rotation learnt on a sample turns them into binary
codes that keep angles. Codes are cut into substrings, each with an index of its own:
codes within a Hamming radius must agree with the query up to a fraction of that radius
in at least one substring, so looking up all near values of each substring finds every
one of them. The vectors found are ranked by their exact products.

Data and queries meet in blocks of bounded size, each a task with its own indexes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
CODE_BITS, SUBSTRING_BITS = 64, 8
#: Vectors that the rotation and the radius are learnt from, at most.
SAMPLE = 5000
#: Share of the sample's true neighbours that the radius must cover.
COVERED = 0.97
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


@dataclass
class Codes:
    """What turns vectors into binary codes, and the Hamming radius to search."""

    longest: float
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One row of bytes for each vector."""
        return np.packbits(self.lengthened(vectors, query) @ self.rotation > 0, axis=1)

    def lengthened(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        squares = (vectors**2).sum(axis=1)
        extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - squares, 0))
        full = np.column_stack([vectors, extra])
        return full / np.linalg.norm(full, axis=1, keepdims=True)


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, longest: float, total: int, rounds: int = 30) -> Codes:
    """Rotate the main directions of ``sample`` so that their signs lose little, and measure the radius."""
    codes = Codes(longest, np.zeros((sample.shape[1] + 1, CODE_BITS)), 0)
    full = codes.lengthened(sample, False)
    directions = np.linalg.svd(full, full_matrices=False)[2][:CODE_BITS].T
    main = np.zeros((len(directions), CODE_BITS))
    main[:, : directions.shape[1]] = directions
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(CODE_BITS, CODE_BITS)))[0]
    for _ in range(rounds):
        projected = full @ main
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    codes.rotation = main @ turn
    near = min(len(sample) - 1, max(2, round(NEIGHBOURS * len(sample) / max(total, 1))))
    bits, found = codes.of(sample), []
    for i, code in enumerate(codes.of(sample[:500], query=True)):
        products = sample @ sample[i]
        products[i] = -np.inf
        found += distances(bits[np.argsort(-products)[:near]], code).tolist()
    codes.radius = int(np.quantile(found, COVERED)) if found else CODE_BITS
    return codes


class MultiIndex:
    """Binary codes with an index for each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = np.arange((1 << SUBSTRING_BITS) + 1)
        self.orders = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], values) for c, o in zip(codes.T, self.orders)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes within ``radius`` of ``code``."""
        near = np.flatnonzero(np.bitwise_count(np.arange(1 << SUBSTRING_BITS, dtype=np.uint8)) <= radius // len(code)).astype(np.uint8)
        hit = np.zeros(len(self.codes), bool)
        for value, order, starts in zip(code, self.orders, self.starts):
            probes = (near ^ value).astype(np.int64)
            first, sizes = starts[probes], starts[probes + 1] - starts[probes]
            ends = np.cumsum(sizes)
            hit[order[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)]] = True
        found = np.flatnonzero(hit)
        return found[distances(self.codes[found], code) <= radius]


def _search(codes: Codes):
    def search(key: tuple, data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        """The best of one block of vectors for one block of queries."""
        out = []
        if len(data) and len(queries):
            ids, vectors = data["vec_id"].to_numpy(), np.stack(data["vector"].to_numpy())
            index = MultiIndex(codes.of(vectors))
            asked = np.stack(queries["vector"].to_numpy())
            for query, vector, code in zip(queries["vec_id"].to_numpy(), asked, codes.of(asked, query=True)):
                radius = codes.radius
                found = index.within(code, radius)
                while len(found) <= NEIGHBOURS and radius < CODE_BITS:
                    radius = min(CODE_BITS, radius + len(code))
                    found = index.within(code, radius)
                found = found[ids[found] != query]
                scores = vectors[found] @ vector
                best = np.lexsort((ids[found], -scores))[:NEIGHBOURS]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A query is
    not its own neighbour. Vectors that are null, zero or hold a null or non-finite
    component, that have no id, or whose number of components differs from most of the
    sample's, take no part; a repeated vec_id counts once. Ties go to the smaller vec_id.
    Returns ``query_id, rank, vec_id, score``, empty where there is nothing to search.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return df.where(fine & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("vector"))

    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["vector"]
    result = "query_id long, vec_id long, score double"
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample.map(len).mode()[0])
    vectors, queries = (df.where(F.size("vector") == size) for df in (vectors, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, total = vectors.agg(F.sqrt(F.max(square)), F.count("*")).first()
    codes = learn_codes(np.stack(sample[sample.map(len) == size].to_numpy()), longest, total)

    blocks, turns = -(-total // BLOCK_VECTORS), max(1, -(-queries.count() // BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.dropDuplicates(["vec_id"]).withColumn("block", deal(blocks)).withColumn("turn", every(turns))
    asked = queries.dropDuplicates(["vec_id"]).withColumn("turn", deal(turns)).withColumn("block", every(blocks))
    found = data.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInPandas(_search(codes), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of ``embeddings`` among all the others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
