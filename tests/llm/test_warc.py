"""Archives: exact round trips, revisits, segments and damaged records."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from rillet.llm import warc


def test_framing_round_trip():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n", os.urandom(50_000)):
        assert warc.dechunked(warc.chunked(payload)) == payload
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_pages_round_trip(spark, scratch):
    long = "é WARC/1.1\r\n\r\n" * 20_000
    rows = [(3, "http://a\r\nX: y", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "u", "z" * 200), (7, "u", "w" * 100), (9, "u", "w" * 100), (7, "u", "w" * 100)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    warc.archive_pages(df, f"{scratch}/a")
    read = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(read) == len(rows)
    firsts = {long: 1, "w" * 100: 7}
    for r in read:
        page = r.record_id.split(":")[2]
        html = next(h or "" for i, _, h in rows if str(i or "") == page)
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        revisit = html in firsts and int(page) > firsts[html]
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (f"urn:page:{firsts[html]}" if revisit else None)
        assert bytes(r.payload) == (b"" if revisit else html.encode())


def test_a_missing_segment_is_noticed(spark, scratch):
    df = spark.createDataFrame([(1, "u", "ab" * 40_000)], "page_id long, url string, html string")
    warc.archive_pages(df, f"{scratch}/a")
    name = max((n for n in os.listdir(f"{scratch}/a") if n.endswith(".gz")), key=lambda n: os.path.getsize(f"{scratch}/a/{n}"))
    with gzip.open(f"{scratch}/a/{name}") as file:
        records = file.read().split(b"WARC/1.1\r\n")[1:]
    os.mkdir(f"{scratch}/b")
    with gzip.open(f"{scratch}/b/x.gz", "wb") as file:  # segments in another order, one of them lost
        file.write(b"".join(b"WARC/1.1\r\n" + r for r in records[:0:-1][1:] + records[:1]))
    assert [(r.record_type, r.payload, r.payload_bytes) for r in warc.read_archives(spark, f"{scratch}/b").collect()] == [("response", None, None)]


def test_no_pages(spark, scratch):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert warc.read_archives(spark, f"{scratch}/a").count() == 0
