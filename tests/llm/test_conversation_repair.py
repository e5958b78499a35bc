"""Repair of conversations against an exhaustive search, and odd rows. All turns are made up."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from rillet.llm.conversation_repair import cheapest_edits, conversation_digests, repair, repair_rules
from rillet.sources.shared_tables import SharedTables


def searched_edits(sequence: str) -> tuple[int, str]:
    """The cheapest edits whose roles fit the grammar, trying all in order of cost and letters."""
    todo, seen = [(0, "", 0, "")], set()
    while todo:
        cost, letters, at, roles = heapq.heappop(todo)
        if at == len(sequence) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        # Roles matter for what follows by their last one alone.
        if (at, roles[-1:]) in seen or not re.match("s?(ua)*u?$", roles):
            continue
        seen.add((at, roles[-1:]))
        for role in "ua":
            heapq.heappush(todo, (cost + 3, letters + "I", at, roles + role))
        if at < len(sequence):
            symbol, more = sequence[at].lower(), 3 * sequence[at].isupper()
            heapq.heappush(todo, (cost + 4, letters + "D", at + 1, roles))
            if symbol != "x":
                for role in "ua":
                    heapq.heappush(todo, (cost + 3 + more, letters + "R", at + 1, roles + role))
                if symbol != "o":
                    heapq.heappush(todo, (cost + more, letters + "K", at + 1, roles + symbol))
    raise AssertionError("some edits always fit")


def test_cheapest_edits_equal_a_search():
    random.seed(5)
    sequences = ["", "x", "s", "ua", "sua", "uu", "aa", "UA", "o"] + ["".join(random.choices("suaSUAxo", [1, 5, 5, 1, 1, 1, 2, 1], k=random.randrange(14))) for _ in range(300)]
    assert cheapest_edits(sequences) == [searched_edits(s) for s in sequences]


def test_rules_restore_the_sequences():
    sequences = ["suauaua", "uauaua", "", "uauauaua", "xx"]
    short, rules = repair_rules(sequences)
    assert rules and sum(map(len, short)) < sum(map(len, sequences)) / 2
    for symbol, pair in reversed(rules.items()):
        short = [s.replace(symbol, pair) for s in short]
    assert short == sequences


def test_a_very_long_conversation():
    (cost, audit), = cheapest_edits(["su" + "auxuaA" * 20_000 + "a"])
    assert len(audit) >= 120_000 and cost > 0


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And then"),
        (2, None, "system", "Be kind. \n"), (2, 3, "tool", "Four!"), (2, 4, None, " \t"), (2, 5, "assistant", None),
        (3, 7, "", ""), (None, 1, "user", "Hm."), (None, 2, "assistant", "é!"),
    ]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    return repair(turns, SharedTables(spark, "repair-test"))


def test_report(repaired):
    got = {r[0]: tuple(r)[1:] for r in repaired[0].select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert got == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 2, 0, 0, 3, 14, "KIRDD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}


def test_repaired_turns(repaired):
    got = [tuple(r) for r in repaired[1].where("conv_id = 2").orderBy("place").collect()]
    assert got == [(2, 0, "K", None, "system", "Be kind. \n"), (2, 1, "I", None, "user", ""), (2, 2, "R", 3, "assistant", "Four!")]
    assert {r.conv_id for r in conversation_digests(repaired[1]).collect()} == {1, 2, None}


def test_no_conversations(spark):
    report, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), SharedTables(spark, "repair-test"))
    assert report.count() == turns.count() == 0
