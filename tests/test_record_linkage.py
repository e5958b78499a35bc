"""Record linkage on customers with planted typing errors. The errors are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from rillet.plans.record_linkage import linked_customers, match_probabilities
from rillet.sources.shared_tables import SharedTables
from rillet.sources.tables import SCHEMAS, read_table


def _mistyped(text: str, rng: random.Random) -> str:
    i, new = rng.randrange(len(text) - 1), rng.choice("abcdefghijklmnopqrstuvwxyz")
    return rng.choice([text[:i] + new + text[i:], text[:i] + text[i + 1 :], text[:i] + new + text[i + 1 :], text[:i] + text[i + 1] + text[i] + text[i + 2 :]])


def _agreements(a, b) -> int:
    return sum((a[c] or "").strip().lower() == (b[c] or "").strip().lower() != "" for c in ("first_name", "last_name", "email"))


def test_planted_errors(spark, sf001):
    rng, customers = random.Random(1), read_table(spark, sf001, "shop_customers")
    rows = customers.collect()
    whole = [r for r in rows if r.email and r.last_name and len(r.last_name) > 2]
    top, planted = max(r.customer_id for r in rows), {}
    for i, r in enumerate(rng.sample(whole, len(rows) // 50)):
        copy = r.asDict() | {"customer_id": top + 1 + i, "phone": None, "last_name": _mistyped(r.last_name, rng), "email": _mistyped(r.email, rng)}
        planted[copy["customer_id"]] = (r.customer_id, copy)
    more = spark.createDataFrame([tuple(c[n] for n in SCHEMAS["shop_customers"].names) for _, c in planted.values()], SCHEMAS["shop_customers"])
    found = linked_customers(customers.unionByName(more), SharedTables(spark, "linkage-test")).collect()
    person = {r.customer_id: r.person_id for r in found}
    assert all(0.5 <= r.probability <= 1 and r.person_id < r.customer_id for r in found) and not set(person) & set(person.values())

    of = lambda i: person.get(i, i)
    hits = sum(of(i) == of(original) for i, (original, _) in planted.items())
    members, everyone = {}, {r.customer_id: r.asDict() for r in rows} | {i: c for i, (_, c) in planted.items()}
    for i in everyone:
        members.setdefault(of(i), []).append(i)
    together = [(copy, everyone[j], j == original) for i, (original, copy) in planted.items() for j in members[of(i)] if j != i]
    right = sum(own or _agreements(copy, other) >= 2 for copy, other, own in together)
    assert hits >= 0.9 * len(planted) and right >= 0.9 * len(together), (hits, len(planted), right, len(together))


def test_weights_are_learnt_from_patterns():
    """Agreement that is common between strangers says little, rare agreement much."""
    strangers = np.array([[0.5, 0.1, 0.4]] + [[0.98, 0.01, 0.01]] * 5)
    patterns = np.array([[2, 2, 2, 2, 2, 2], [2, 0, 0, 0, 0, 0], [0, 2, 2, 2, 2, 2], [2, 2, 3, 3, 3, 3], [0, 0, 0, 0, 0, 0], [3] * 6])
    found = match_probabilities(patterns, np.array([50.0, 40, 5, 1, 100, 1]), strangers, 100)
    assert found[[0, 2]].min() > 0.9 and found[[1, 4, 5]].max() < 0.1 < found[3]


def test_odd_customers(spark):
    schema = SCHEMAS["shop_customers"]
    same = ("Ann", "Lee", "ann.lee77@post.test", "555 0101", "1 Mill Rd", "Ton", "AB", "12345", None)
    rows = [(1, *[None] * 9), (2, *[None] * 9), (3, *same), (4, " ANN\n", *same[1:]), (5, *same)]
    got = {r.customer_id: r.person_id for r in linked_customers(spark.createDataFrame(rows, schema), SharedTables(spark, "linkage-test")).collect()}
    assert got == {4: 3, 5: 3}
    assert linked_customers(spark.createDataFrame([], schema), SharedTables(spark, "linkage-test")).count() == 0
