"""Secret scans on hand-written rows. All credentials here are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from rillet.llm.secrets import redacted, secret_spans, secrets


@pytest.mark.parametrize(
    "text, expected",
    [
        (None, []),
        ("", []),
        ("Password = 'abcdefgh'", ["assign", "Password = 'abcdefgh"]),
        ("token: short token: longenough", ["assign", "token: longenough"]),
        ("xAKIAABCDEFGHIJKL1x AKIASHORT", ["access", "AKIAABCDEFGHIJKL1"]),
        ("é " + "0f" * 20 + "g", ["hex", "0f" * 20]),
        ("Kelvin toKen=abcdefgh12", []),
        ("a = 1; total: 42 items, ratio=0.5", []),
    ],
)
def test_single_spans(text, expected):
    found = [x for a, b, k in secret_spans(text) if k != "literal" for x in (k, text[a:b])]
    assert found == expected


def test_constants_reach_sensitive_names():
    text = 'k = "Zx81mQpL07vTr"\nother = "Zx81mQpL07vTs"\nstep = k\nclient.auth_pwd = step\n'
    assert [text[a:b] for a, b, _ in secret_spans(text)] == ["Zx81mQpL07vTr"]
    numbered = 'db1 = "Zx81mQpL07vTr"\npassword = db1\n'
    assert [numbered[a:b] for a, b, _ in secret_spans(numbered)] == ["Zx81mQpL07vTr"]
    loop = 'a = b\nb = a\na = "Zx81mQpL07vTr"'
    assert secret_spans(loop) == []


@pytest.mark.parametrize(
    "declaration",
    [
        'api_key: str = "Zx81mQpL07vTr"',
        'api_key: Optional[str] = "Zx81mQpL07vTr"',
        'api_key: str | None="Zx81mQpL07vTr"',
        'const apiKey: string = "Zx81mQpL07vTr";',
        'var apiKey string = "Zx81mQpL07vTr"',
        'let api_key: &str = "Zx81mQpL07vTr";',
        "const API_KEY: &'static str = \"Zx81mQpL07vTr\";",
        'const String apiKey = "Zx81mQpL07vTr";',
        "secret_salt: Zx81mQpL07vTr= next",
    ],
)
def test_declarations_with_a_type(declaration):
    assert [declaration[a:b].rstrip("=") for a, b, k in secret_spans(declaration) if k == "literal"] == ["Zx81mQpL07vTr"]


@pytest.mark.parametrize("part", ["ab:cd:", "a: b | c", "a: b | c | ", "a : ", "a::b", "x: a[", "key=", "a" * 50 + ": "])
def test_long_rows_of_names_take_linear_time(part):
    start = time.process_time()
    secret_spans(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10


def test_long_fingerprint():
    random.seed(3)
    text = ":".join(random.choices([f"{i:02x}" for i in range(256)], k=330_000))
    start = time.process_time()
    secret_spans(text)
    assert time.process_time() - start < 10


def test_configuration_syntax():
    text = '{"dbPassphrase": "tR4-nn81!x"}\nexport AUTH_KEY=$HOME_KEY1\nwelcome: "password"\n'
    assert [text[a:b] for a, b, _ in secret_spans(text)] == ["tR4-nn81!x"]


def test_columns(spark):
    rows = [(1, "x token=abcdefgh1 y"), (2, None), (2, None), (3, "plain " * 200_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'z' as spans")
    got = df.select("doc_id", redacted("text").alias("r"), secrets("text").alias("s")).collect()
    assert [r.r for r in got] == ["x [secret] y", None, None, rows[3][1]]
    assert [len(r.s) for r in got] == [2, 0, 0, 0]
    assert df.limit(0).select(secrets("text")).count() == 0
