"""Packing: the best bounds against all choices, and batches that are full and within budget."""

from __future__ import annotations

import itertools
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from rillet.llm.packing import best_bounds, length_cell, pack, token_length
from pyspark.sql import functions as F


def _padded(cells, bounds):
    return sum(n * min(b for b in bounds if b >= length) for length, n in cells)


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=8), st.integers(1, 5))
def test_bounds_are_the_best(histogram, buckets):
    cells = sorted(histogram.items())
    lengths = [c[0] for c in cells]
    least = min(_padded(cells, [*some, lengths[-1]]) for k in range(min(buckets, len(cells))) for some in itertools.combinations(lengths[:-1], k))
    bounds = best_bounds(cells, buckets)
    assert len(bounds) <= buckets and _padded(cells, bounds) == least


def test_batches(spark):
    rows = [(i, "w " * (i * i % 300)) for i in range(3000)] + [(5, None), (5, None), (None, "a"), (9999, "w " * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as bucket", "1 as cell", "2 as part")
    got = pack(df, token_length("text"), 4, 1000).collect()
    assert len(got) == len(rows)
    batches = defaultdict(list)
    for r in got:
        assert r.n_tokens <= r.padded_tokens
        batches[r.bucket, r.batch].append(r)
    for (bucket, batch), members in batches.items():
        room = max(1, 1000 // members[0].padded_tokens)
        assert sorted(r.place for r in members) == list(range(len(members)))
        assert len(members) == room or batch == max(b for k, b in batches if k == bucket)


def test_cells_are_close_and_few(spark):
    df = spark.range(1, 200_000).select("id", length_cell(F.col("id")).alias("cell"))
    assert df.where("cell < id or cell > id * 1.001 or (id <= 4096 and cell != id)").count() == 0
    assert df.select("cell").distinct().count() < 4096 * 5


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), token_length("text")).count() == 0


def test_texts_without_spaces_have_their_true_length(spark):
    df = spark.createDataFrame([(1, "0123456789" * 500), (2, "the end"), (3, None)], "doc_id long, text string")
    lengths = {r.doc_id: r.n_tokens for r in pack(df, token_length("text")).collect()}
    assert lengths[1] > 1000 and lengths[2] == 3 and lengths[3] == 1
