"""Secrets in source code, configuration and prose.

Fixed patterns find credentials by their form. A lexer then reads assignments in
source and configuration syntax as names and literals, follows constants from name to
name, and scores each literal by the names it ends up in and by how random it looks.
So ``k = "9f…"`` counts where a later line says ``api_key = k``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with one start.
ASSIGN, ACCESS, HEX, LITERAL = "assign", "access", "hex", "literal"
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: How much the parts of a name say that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "private": 0.6, "auth": 0.5, "access": 0.4, "key": 0.5, "api": 0.4, "salt": 0.6, "signature": 0.5,
}
#: Least sum of name weight and randomness (0 to 1) for a literal to count as secret.
SCORE_LIMIT = 1.1
SHORTEST_LITERAL = 8

#: A declared type up to its ``=``: after a colon, or as in Go after a space. It is bounded, so that rows of colons take linear time. A lone ``=`` at the end of a value is padding.
_TYPE = (
    r"""(?::[ \t]*[&*]?(?:'\w+[ \t]+)?[A-Za-z_](?:\w|\.|::){0,80}(?:[\[<][^=\n"]{0,80}[\]>])?\??(?:[ \t]{0,8}\|[ \t]{0,8}[A-Za-z_][\w.]{0,80}){0,20}"""
    r"""|(?<=[ \t])(?:\*?string|\[\](?:byte|rune|string)))(?:[ \t]+=(?![=>])|=(?=[ \t]*["']))"""
)
_BINDING = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*)["']?[ \t]*(?:""" + _TYPE + r"""|:=|=>|=(?!=)|:(?![:/]))[ \t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<reference>\$\{?)?(?P<bare>[A-Za-z0-9_+/.=-]+))"""
)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), HEX) for m in _HEX.finditer(text)]
    return found


def name_weight(name: str) -> float:
    """How sensitive a name is, from its parts in snake, kebab, dotted or camel case."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return min(1.0, sum(NAME_WEIGHTS.get(p, 0) for p in {*parts, "".join(parts)}))


def randomness(literal: str) -> float:
    """0 for one repeated character, near 1 for random letters and digits."""
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / math.log2(max(n, 2)) * (0.4 + 0.2 * kinds)) if n > 1 else 0.0


def literal_spans(text: str) -> list[tuple[int, int, str]]:
    """Literals that reach a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    literals: list[tuple[int, int, str, str]] = []
    reached: dict[str, set[str]] = {}
    bindings = list(_BINDING.finditer(text))
    bound = {m["name"] for m in bindings}
    for m in bindings:
        kind = m.lastgroup
        value = m[kind]
        named = re.fullmatch(r"[A-Za-z_][\w.]*", value) and (m["reference"] or value in bound or not re.search("[0-9]", value))
        if kind == "bare" and named:
            reached.setdefault(value, set()).add(m["name"])
        elif len(value) >= SHORTEST_LITERAL and " " not in value:
            literals.append((*m.span(kind), m["name"], value))
    found = []
    for start, end, name, value in literals:
        names, new = {name}, [name]
        while new:
            new = [x for n in new for x in reached.get(n, ()) if x not in names and not names.add(x)]
        weight = max(map(name_weight, names))
        if weight and weight + randomness(value) >= SCORE_LIMIT:
            found.append((start, end, LITERAL))
    return found


_ORDER = {ASSIGN: 0, ACCESS: 1, HEX: 2, LITERAL: 3}


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All spans by start, then kind; ends are exclusive, positions count code points."""
    text = text or ""
    return sorted(base_spans(text) + literal_spans(text), key=lambda s: (s[0], _ORDER[s[2]], s[1]))


_SPANS = "array<struct<start:long,end:long,kind:string>>"


def secrets(text: Column | str) -> Column:
    """The secrets of a text as an array of spans; null and empty texts have none."""

    def scan(column: pa.Array) -> pa.Array:
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(x.as_py())] for x in column]
        return pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))

    return F.arrow_udf(scan, _SPANS)(text)


def redacted(text: Column | str, mark: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping spans become one. Null stays null."""

    def redact(column: pa.Array) -> pa.Array:
        out = []
        for x in column:
            x, parts, at = x.as_py(), [], 0
            for start, end, _ in secret_spans(x):
                if start >= at:
                    parts += [x[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, x[at:]]) if parts else x)
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string")(text)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _report(column: pa.Array) -> pa.Array:
    names, rows = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"], []
    for x in column:
        spans = secret_spans(x.as_py())
        base = [s for s in spans if s[2] != LITERAL]
        counts = Counter(s[2] for s in base)
        rows.append(dict(zip(names, (counts[ASSIGN], counts[ACCESS], counts[HEX], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))))
    return pa.array(rows, pa.struct(list(zip(names, [pa.int64()] * 3 + [pa.string()] * 2))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in each text of ``documents``."""
    report = F.arrow_udf(_report, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select("doc_id", report("text").alias("found")).select("doc_id", "found.*")
