"""Repair of conversations whose turns are missing, broken or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant
turn. The cheapest edits that lead there are found by dynamic programming over each
conversation's sequence of roles and faults. Many conversations share these sequences or
parts of them, so sequences are compressed by Re-Pair: a frequent pair of neighbours becomes
a rule. Each rule gets one matrix with the cheapest edits from each state of the grammar of
roles to each other, built from those of its two parts and used wherever the rule occurs.

Every conversation passes through its task as a sorted stream, turn by turn, so one that
holds a large share of all turns does not have to fit into memory; only its sequence does,
with a letter for each turn.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.broadcast import broadcast_if_small
from rillet.sources.shared_tables import SharedTables

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays although its text breaks off.
TRUNCATED_COST = 3
SPACES = " \t\n\x0b\x0c\r"

#: States of the grammar of roles: nothing yet, then after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Which state a turn of each role leads to.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)

#: A turn in a sequence: its role's initial, in upper case if truncated, ``o`` for other roles, ``x`` if it has to go.
UNUSABLE, OTHER = "x", "o"
#: A pair of neighbours becomes a rule from so many occurrences on.
LEAST_USES = 4


@dataclass(frozen=True)
class Rope:
    """Edits as a tree of shared parts, spelled out only where they are compared or returned."""

    parts: tuple

    def letters(self) -> Iterator[str]:
        rest = [self]
        while rest:
            part = rest.pop()
            if isinstance(part, str):
                yield from part
            else:
                rest.extend(reversed(part.parts))

    def __lt__(self, other: Rope) -> bool:
        return next((a < b for a, b in zip(self.letters(), other.letters()) if a != b), False)


#: The cheapest way from one state to another: its cost and edits. Absent where there is none.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _cheapest(ways: Iterator[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    """The cheapest way for each pair of states; of equally cheap ones that whose letters come first.

    Equally cheap edits of the same turns never begin with one another, so the choice
    between two parts holds whatever follows them.
    """
    best: Matrix = {}
    for states, cost, edits in ways:
        known = best.get(states)
        if known is None or cost < known[0] or (cost == known[0] and edits is not known[1] and edits < known[1]):
            best[states] = (cost, edits)
    return best


def joined(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two stretches of turns in a row."""
    return _cheapest(((i, k), x + y, Rope((p, q))) for (i, j), (x, p) in a.items() for (m, k), (y, q) in b.items() if j == m)


def _insertions() -> Matrix:
    """Any number of new turns; more than two never pay, as they lead back to a state already reached."""
    none = {(i, i): (0, Rope(("",))) for i in range(4)}
    one = {(i, j): (COSTS[INSERT], Rope((INSERT,))) for role in "ua" for i, j in NEXT[role].items()}
    return _cheapest((k, *v) for m in (none, one, joined(one, one)) for k, v in m.items())


INSERTIONS = _insertions()


def turn_matrix(symbol: str) -> Matrix:
    """New turns before a turn, and what becomes of the turn itself."""
    edits = [((i, i), COSTS[DELETE], Rope((DELETE,))) for i in range(4)]
    if symbol != UNUSABLE:
        extra = TRUNCATED_COST * symbol.isupper()
        edits += [(way, COSTS[KEEP] + extra, Rope((KEEP,))) for way in NEXT.get(symbol.lower(), {}).items()]
        edits += [(way, COSTS[REROLE] + extra, Rope((REROLE,))) for role in "ua" for way in NEXT[role].items()]
    return joined(INSERTIONS, _cheapest(iter(edits)))


def repair_rules(sequences: list[str]) -> tuple[list[str], dict[str, str]]:
    """The sequences with frequent pairs replaced by new symbols, and the pair behind each of those in order.

    Each round replaces the most frequent pair and others of at least half its count that
    share no symbol with those before.
    """
    text, rules = "\n".join(sequences), {}
    while len(text) > 1:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inside = (codes[:-1] != 10) & (codes[1:] != 10)
        pairs, counts = np.unique((codes[:-1] << np.uint64(32) | codes[1:])[inside], return_counts=True)
        used: set[str] = set()
        for at in np.lexsort((pairs, -counts)):
            pair = chr(int(pairs[at]) >> 32) + chr(int(pairs[at]) & 0xFFFFFFFF)
            if counts[at] < max(LEAST_USES, counts.max() / 2):
                break
            if used.isdisjoint(pair):
                used.update(pair)
                # Private characters, which no sequence holds.
                symbol = chr(0xF0000 + len(rules))
                rules[symbol] = pair
                text = text.replace(pair, symbol)
        if not used:
            break
    return text.split("\n"), rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and letters of the cheapest edits for each sequence."""
    short, rules = repair_rules(sequences)
    matrices = {symbol: turn_matrix(symbol) for symbol in {*"".join(sequences)}}
    for symbol, pair in rules.items():
        matrices[symbol] = joined(*[matrices[part] for part in pair])
    out = []
    for sequence in short:
        parts = [matrices[symbol] for symbol in sequence] + [INSERTIONS]
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = _cheapest(((START, START), *parts[0][START, end]) for end in ENDS if (START, end) in parts[0])
        cost, edits = ends[START, START]
        out.append((cost, "".join(edits.letters())))
    return out


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits = zip(*cheapest_edits(batch["sequence"].to_pylist())) if len(batch) else ((), ())
        yield pa.RecordBatch.from_arrays([batch["sequence"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["sequence", "cost", "audit"])


def _in_batches(rows: Iterator[tuple], names: str, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some rows each, cut early where their texts are long."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names.split())
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names.split())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Each conversation's id and rows, which are read as they are needed."""
    rows = (dict(zip(batch.schema.names, (v.as_py() for v in values))) for batch in batches for values in zip(*batch.columns))
    return groupby(rows, key=itemgetter("conv_id"))


_SEQUENCES = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, sequence string"


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults of each conversation and its sequence of roles and faults."""

    def read() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            symbols, faults, illegal, numbers, first, turn, before = [], Counter(), 0, 0, None, None, None
            for row in rows:
                if row["turn"] is not None and row["turn"] != turn:
                    turn, numbers = row["turn"], numbers + 1
                    first = turn if first is None else first
                role, fault = row["role"][:1], row["fault"]
                illegal += before is not None and before + role not in ("su", "ua", "au")
                before = role
                faults[fault] += 1
                symbol = role if role in NEXT else OTHER
                symbols.append(UNUSABLE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol)
            gaps = turn - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *[faults[f] for f in ("blank", "duplicate", "truncated")], illegal, "".join(symbols)

    return _in_batches(read(), "conv_id gaps blank duplicate truncated illegal sequence", [pa.int64()] * 6 + [pa.string()])


_REPAIRED = "conv_id long, place long, edit string, turn long, role string, text string"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits of each conversation leave, change or add."""

    def edit() -> Iterator[tuple]:
        for conv_id, rows in _conversations(batches):
            state, place = START, 0
            for letter in next(rows)["audit"]:
                row = {"turn": None, "text": ""} if letter == INSERT else next(rows)
                if letter == DELETE:
                    continue
                role = row["role"] if letter == KEEP else "assistant" if state == USER else "user"
                state = NEXT[role[0]][state]
                yield conv_id, place, letter, row["turn"], role, row["text"]
                place += 1

    return _in_batches(edit(), "conv_id place edit turn role text", [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()])


def repair(turns: DataFrame, tables: SharedTables) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``turns``, and the repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    The report has ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), the number of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours by role, ``cost`` and ``audit`` (a letter for each edit). The repaired turns
    have ``conv_id``, ``place``, ``edit``, the original ``turn``, ``role`` and ``text``; each
    conversation lies in order in one partition.

    Null texts and roles read as empty. Turns without a number come first; those of one
    number follow their role and then a digest of the text. Rows without a ``conv_id`` are
    one conversation. A repeated row is a duplicate turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))

    words = F.rtrim(F.col("text"), F.lit(SPACES))
    own = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    # The texts stay behind: the window needs no more than what has been found in them.
    judged = turns.select("conv_id", "turn", "role", "digest", own.alias("own")).withColumn("repeats", earlier)
    fault = F.when(F.col("own") == "blank", "blank").when(F.col("repeats"), "duplicate").otherwise(F.col("own"))
    order = ["conv_id", "turn", "role", "digest"]
    found = judged.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(*order, "repeats")
    found = tables.write(found.select("conv_id", "turn", "role", "fault").mapInArrow(_sequences, _SEQUENCES), "sequences")

    solved = tables.write(found.select("sequence").distinct().mapInArrow(_solved, "sequence string, cost long, audit string"), "edits")
    report = tables.write(found.join(broadcast_if_small(solved)[0], "sequence").drop("sequence"), "report")

    plans = report.select("conv_id", "audit", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")])
    rows = plans.unionByName(turns.withColumn("audit", F.lit(None).cast("string")))
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *order[1:])
    return report, in_order.select("conv_id", "audit", "turn", "role", "text").mapInArrow(_repaired, _REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation as lines of ``role:text``.

    Reads what ``repair`` returns, still in its order. Conversations without turns have no row.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read() -> Iterator[tuple]:
            for conv_id, rows in _conversations(batches):
                state = hashlib.sha256()
                for row in rows:
                    state.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
                yield conv_id, state.hexdigest()

        return _in_batches(read(), "conv_id sha256", [pa.int64(), pa.string()])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
