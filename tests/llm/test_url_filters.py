"""URL verdicts: rules, the character model against a plain version, and odd rows. All URLs are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillet.llm import url_filters as U
from rillet.sources.shared_tables import SharedTables

CASES = [
    ("http://WWW.Example.NET/en/1?q", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1#x", "example.net", "/EN/1", "net/", "block"),
    ("x://myexample.com/de/", "myexample.com", "/de/", None, None),
    ("x://a.example.com/de/?fr/", "a.example.com", "/de/", "example.com/de/", "block"),
    ("http://a.org?/fr/", "a.org", "", None, None),
    ("http://net", "net", "", None, None),
    ("a://b://org/fr/", "b:", "//org/fr/", None, None),
    ("org/fr/", "", "", None, None),
    ("http://\nÉ.org/fr/é\n#", "\nÉ.org", "/fr/é\n", "org/fr/", "allow"),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_hosts_paths_and_rules(spark):
    rows = [(i, url, "x", "y") for i, (url, *_) in enumerate(CASES)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, url string, host string, gram string")
    got = [tuple(r) for r in U.url_verdicts(pages, SharedTables(spark, "url-test")).orderBy("page_id").collect()]
    assert len(got) == len(rows) + 1 and got[0] == got[1]
    for row, (_, *expected) in zip(got[1:], CASES):
        assert list(row[1:4]) == expected[:3] and row[4] == (expected[3] or row[4]) and row[4] in ("allow", "block")


@pytest.mark.parametrize("urls", [[], [(1, "http://a.com/x"), (2, None)]])
def test_all_are_allowed_without_both_kinds_of_examples(spark, urls):
    pages = spark.createDataFrame(urls, "page_id long, url string")
    got = U.url_verdicts(pages, SharedTables(spark, "url-test")).collect()
    assert [r.verdict for r in got] == ["allow"] * len(urls)


def _log_likelihood(url: str, examples: list[str]) -> float:
    """Witten-Bell smoothed Markov model, written out."""
    following = defaultdict(Counter)
    for text in examples:
        text = f"\x02{text}\x03"
        for i in range(1, len(text)):
            for n in range(min(i, U.CONTEXT) + 1):
                following[text[i - n : i]][text[i]] += 1
    total, text = 0.0, f"\x02{url}\x03"
    for i in range(1, len(text)):
        p = U.UNSEEN
        for n in range(min(i, U.CONTEXT) + 1):
            seen = following.get(text[i - n : i])
            if seen:
                p = (seen[text[i]] + len(seen) * p) / (seen.total() + len(seen))
        total += math.log(p)
    return total


def test_scores_equal_two_markov_models(spark):
    good, bad = ["http://a.com/news/1", "http://b.com/news/23", "http://a.com/"], ["http://win.com/win", "http://b.org/winwin?é"]
    labelled = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "url string, accepted boolean")
    weights = U.train(labelled, SharedTables(spark, "url-test"))
    urls = ["http://c.com/news/99", "http://win.org/", "", "zzz", "é" * 50]
    scores = U.scores(spark.createDataFrame(list(enumerate(urls)), "url_id long, url string"), weights).collect()
    got = {urls[r.url_id]: r.score * (len(urls[r.url_id]) + 1) for r in scores}
    # The difference of the empty context's back-off weights is the same for every character.
    kinds = [(len(c), c.total()) for c in (Counter("".join(f"{u}\x03" for u in x)) for x in (good, bad))]
    constant = math.log(kinds[0][0] / sum(kinds[0])) - math.log(kinds[1][0] / sum(kinds[1]))
    for url in urls:
        assert got[url] + constant * (len(url) + 1) == pytest.approx(_log_likelihood(url, good) - _log_likelihood(url, bad), abs=1e-9)


def test_model_continues_the_rules(spark):
    """Sites without a rule follow those that they resemble."""
    words = ["rain", "wind", "snow", "sun", "fog", "hail"]
    urls = [f"http://{a}-{b}.example.net/en/{a}" for a in words for b in words] + [f"http://bet-{a}-{b}.net/win/{a}" for a in words for b in words]
    new = ["http://snowfall.com/en/fog", "http://bet-win.com/win/bet", "http://bet-" + "win" * 30_000]
    pages = spark.createDataFrame(list(enumerate(new + urls)), "page_id long, url string")
    got = U.url_verdicts(pages, SharedTables(spark, "url-test")).where(F.col("page_id") < 3).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["allow", "block", "block"]
