"""Removal of repeated strings against a dictionary of all strings. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rillet.llm import repeated_passages as R


def _expected(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p : p + R.LENGTH] for _, d in data for p in range(len(d) - R.LENGTH + 1))
    out = []
    for i, d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - R.LENGTH + 1):
            if seen[d[p : p + R.LENGTH]] > 1:
                gone[p : p + R.LENGTH] = b"\1" * R.LENGTH
        out.append((i, len(d), sum(gone), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)), bytes(x for x, g in zip(d, gone) if not g)))
    return sorted(out, key=str)


def _rows(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    rows = []
    for i in range(150):
        parts = [text(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            s = rng.choice(shared)
            a = rng.randrange(len(s))
            parts += [s[a:] if rng.random() < 0.3 else s, text(rng.randrange(60))]
        rows.append((i, "".join(parts)))
    return rows + [(200, "ab" * 400), (201, None), (202, ""), (3, rows[3][1]), (3, rows[3][1]), (None, rows[4][1]), (None, "é" * 101), (204, "x" * 199)]


@pytest.mark.parametrize("crowd", [4000, 3])
def test_against_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(R, "CROWD", crowd)
    rows = _rows(crowd)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as gram", "2 as text_key")
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.without_repeats(df).collect()), key=str)
    assert got == _expected(rows)


def test_maximal_repeats():
    data = np.frombuffer(b"xabcyabcz-abc-bc", np.uint8).astype(np.int64)
    found = {(length, tuple(sorted(places.tolist()))) for length, places in R.maximal_repeats(data, 2)}
    assert found == {(3, (1, 5, 10)), (2, (2, 6, 11, 14))}


def test_empty_table(spark):
    assert R.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
