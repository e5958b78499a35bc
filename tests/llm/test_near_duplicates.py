"""Near duplicates against a brute-force comparison of all pairs of word sets."""

from __future__ import annotations

import random
import re

from rillet.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_families_of_edited_copies(spark):
    rng = random.Random(5)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((30, 80, 200)))]
        rows += [_edited(rng, base, rng.randrange(1 + len(base) // 25)) for _ in range(25)]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _expected(rows)


def test_odd_rows(spark):
    rows = [(1, "A b\tc d e"), (2, "a B c\nd e"), (3, None), (4, ""), (5, " \n "), (6, "a b"), (7, "A b"), (8, "b a"), (9, "é É"), (10, "é é"), (11, "x " * 50_000)]
    df = spark.createDataFrame([(i, t, "z", 0) for i, t in rows], "doc_id long, text string, bucket string, component int")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(df).collect()}
    assert got == _expected(rows)
    assert got[3] == (0, 3, True)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted(near_duplicates(df).collect(), key=str)
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [(1, 1, 1, True), (1, 1, 1, True), (None, 1, None, None), (2, 1, 1, False)]))
    assert near_duplicates(df.limit(0)).count() == 0
