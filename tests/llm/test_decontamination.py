"""Leaked questions: verbatim, with other values, only alike in form, and odd rows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from rillet.llm.decontamination import leaked_documents, leaked_items, text_digest

QUESTION = "A train leaves the station at 9 and travels 120 km towards the town where Alice waits. After 120 km it stops for 15 minutes before Alice boards. How far is it?"
OTHER_VALUES = QUESTION.replace("120", "85.5").replace("Alice", "Bob").replace("km", "miles").replace("15", "20")
MIXED_VALUES = QUESTION.replace("120 km towards", "85 km towards").replace("9", "15").replace("Alice boards", "Carol boards")


def leaks(spark, texts, benchmark):
    """What each text holds, as item ids and whether values changed."""
    df = spark.createDataFrame(list(enumerate(texts)), "n long, text string").withColumns({c: F.lit("x") for c in ("item_id", "digest", "hash")})
    found = df.select("n", text_digest("text").alias("digest")).join(leaked_items(df, benchmark), "digest").collect()
    return [sorted((r.item_id, r.changed) for r in found if r.n == n) for n in range(len(texts))]


FILLER = "Nothing in this text has to do with any question that was ever asked. " * 20


def test_questions_in_texts(spark):
    benchmark = spark.createDataFrame([(7, QUESTION), (8, "Name the colour of a clear sky"), (9, None), (None, QUESTION), (10, ""), (10, "7 8 9 10")], "item_id long, text string")
    texts = {
        "verbatim": FILLER + QUESTION + FILLER,
        "other values": FILLER + OTHER_VALUES,
        "mixed values": FILLER + MIXED_VALUES,
        "one mention edited": FILLER + QUESTION.replace("Alice boards", "Carol boards"),
        "same new value": FILLER + QUESTION.replace("at 9", "at 4").replace("15", "4").replace("120", "4"),
        "short": "He said: name the colour of a clear sky, please",
        "clean": FILLER,
        "numbers": "7 8 9 10 11 12 13 14 15 16",
        "long": FILLER * 1500,
        "empty": "",
        "null": None,
    }
    got = dict(zip(texts, leaks(spark, texts.values(), benchmark)))
    assert got == {"verbatim": [(7, False)], "other values": [(7, True)], "mixed values": [(7, True)], "one mention edited": [(7, False)], "same new value": [(7, True)], "short": [(8, False)], **{k: [] for k in ("clean", "numbers", "long", "empty", "null")}}


def test_arithmetic_counts_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "What is 12 * 7 + 45 - 3?")], "item_id long, text string")
    texts = [FILLER + "What is 12 * 7 + 45 - 3? " + FILLER, FILLER + "What is 12 * 8 + 45 - 3? " + FILLER, "12 7 45 3"]
    assert leaks(spark, texts, benchmark) == [[(1, False)], [], []]


def test_part_of_a_long_passage(spark):
    words = ["".join(chr(97 + int(d)) for d in str(i * 7919 + 10_000)) for i in range(600)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [FILLER + " ".join(words[200:350]), FILLER + " ".join(words[200:230])]
    assert leaks(spark, texts, benchmark) == [[(1, False)], []]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert leaks(spark, [FILLER], benchmark.limit(0)) == [[]]
    assert leaked_items(benchmark.limit(0), benchmark).count() == 0


def test_shared_instructions_are_no_leak(spark):
    def words(i, n):
        return " ".join("".join(chr(97 + int(d)) for d in str((i * 40 + k) * 7919 + 10_000)) for k in range(n))

    instructions, long_ones = ("Read the " + words(9_000 + n, n) + " and then answer in one word." for n in (12, 39))
    items = [(i, f"{long_ones if i % 2 else instructions} {words(i, 12)}") for i in range(200)] + [(500, words(500, 20)), (501, words(500, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [FILLER + instructions + FILLER, long_ones + " " + long_ones, FILLER + items[7][1] + FILLER, items[8][1], words(500, 20)]
    assert [[i for i, _ in found] for found in leaks(spark, texts, benchmark)] == [[], [], [7], [8], [500, 501]]


def test_documents_with_leaks(spark, scratch):
    """Repeated rows, ids and items each keep their own row; documents without an id too."""
    rows = [(1, FILLER), (2, QUESTION), (2, QUESTION), (2, OTHER_VALUES), (None, QUESTION), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = leaked_documents(spark, scratch)
    assert found.columns == ["doc_id", "item_id", "share", "changed"]
    assert sorted(map(str, map(tuple, found.collect()))) == ["(2, 7, 1.0, False)", "(2, 7, 1.0, False)", "(2, 7, 1.0, True)", "(None, 7, 1.0, False)"]
    assert [f.dataType.simpleString() for f in found.schema] == ["bigint", "bigint", "double", "boolean"]


def plain_template(text):
    """Words of a text of plain words, numbers and capitalised names, with placeholders; it has no units or sentence ends."""
    words = text.split()
    return [("<number>" if w.isdigit() else "<name>" if i and w[0].isupper() else w.lower(), w.lower()) for i, w in enumerate(words)]


def plain_windows(template):
    size = min(8, len(template))
    for i in range(len(template) - size + 1):
        window = template[i : i + size]
        exact = sum(not t.startswith("<") for t, _ in window) < min(size, 4)
        if size >= (5 if exact else 4):
            yield i, exact, (exact, *(v if exact else t for t, v in window))


def plain_leaks(text, items):
    """The items in ``text``, found by comparing every window of every item with every place of the text."""
    words = plain_template(text)
    listed = {i: list(plain_windows(plain_template(t))) for i, t in items.items()}
    sharing = Counter(w for ws in listed.values() for w in {w for *_, w in ws})
    leaks = []
    for item, windows in listed.items():
        own, covered = plain_template(items[item]), set()
        for shift in range(-len(own), len(words)):
            aligned = []
            for place, exact, window in windows:
                there = words[place + shift : place + shift + len(window) - 1] if place + shift >= 0 else []
                if tuple(v if exact else t for t, v in there) == window[1:]:
                    aligned.append((place, len(window) - 1))
            pairs = {p: (own[p][1], words[p + shift][1]) for place, size in aligned for p in range(place, place + size) if own[p][0].startswith("<")}
            votes = Counter(pairs.values())
            became = {a: b for a, b in sorted(votes, key=lambda x: (x[0] == x[1], votes[x]))}
            covered |= {place for place, size in aligned if all(became[pairs[p][0]] == pairs[p][1] for p in range(place, place + size) if p in pairs)}
        kinds = [windows, [w for w in windows if not w[1]]]
        shares = [sum(1 / sharing[w] for p, _, w in kind if p in covered) / sum(1 / sharing[w] for *_, w in kind) for kind in kinds if kind]
        if shares and max(shares) >= 0.3:
            leaks.append((item, round(max(shares), 9)))
    return sorted(leaks)


def test_equals_comparing_every_window(spark):
    """Made-up items that share openings and are cut, joined and given other values in the texts."""
    rng = random.Random(3)
    words = ["red", "green", "blue", "stone", "river", "cloud", "bread", "lamp", "walks", "sings"]
    some = lambda n: [rng.choice(words) if rng.random() < 0.75 else rng.choice(["Ann", "Bo", "3", "14", "15"]) for _ in range(n)]
    openings = [some(10) for _ in range(3)]
    items = {i: " ".join(rng.choice(openings)[: rng.choice([0, 6, 10])] + some(rng.randint(3, 14))) for i in range(60)}
    texts = []
    for _ in range(80):
        parts = [items[rng.randrange(60)].split() for _ in range(3)]
        parts = [p[rng.randint(0, 6) : len(p) - rng.randint(0, 4)] for p in parts]
        texts.append(" ".join(w if rng.random() < 0.9 or not (w.isdigit() or w[0].isupper()) else "Cy" if w[0].isupper() else "77" for p in parts for w in [*p, *some(2)]))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", text_digest("text").alias("digest")).join(leaked_items(df, benchmark), "digest").collect()
    expected = {t: plain_leaks(t, items) for t in texts}
    assert sum(map(len, expected.values())) > 100
    assert {t: sorted((r.item_id, round(r.share, 9)) for r in found if r.text == t) for t in texts} == expected
