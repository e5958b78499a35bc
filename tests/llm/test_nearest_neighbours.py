"""Nearest neighbours: recall against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np

from rillet.llm.nearest_neighbours import MultiIndex, distances, nearest_neighbours


def test_the_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (3000, 8), dtype=np.uint8)
    index = MultiIndex(codes)
    for radius in (0, 7, 20, 26, 64):
        assert np.array_equal(index.within(codes[5], radius), np.flatnonzero(distances(codes, codes[5]) <= radius))


def test_recall(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(20_000, 24)) * rng.uniform(0.5, 2, (20_000, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(df, df.where("vec_id < 100")).collect()
    assert len(rows) == 2000
    hits = 0
    for q in range(100):
        products = data @ data[q]
        products[q] = -np.inf
        got = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert all(abs(products[v] - s) < 1e-9 for _, v, s in got)
        hits += len({v for _, v, _ in got} & set(np.argsort(-products)[:20].tolist()))
    assert hits >= 0.9 * 2000


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 2.0]), (8, [-1.0, 0.0]), (9, [float("inf"), 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as rank", "2 as block")
    got = [tuple(r) for r in nearest_neighbours(df, df.where("vec_id in (0, 3, 4)")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
