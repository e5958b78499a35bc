"""Customer records of one person whose names, e-mails or phones differ by typing errors.

Records that share a selective key are compared column by column: equal, close, different
or unknown. How much each outcome says is learnt from the table itself. Pairs of records
taken at random show how often it happens between strangers; expectation maximisation over
the patterns of the compared pairs finds how often it happens within a person, and how many
of the pairs are one (the model of Fellegi and Sunter). Matching pairs then join into persons.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.components import connected_components
from rillet.sources.shared_tables import SharedTables
from rillet.sources.tables import read_table

COMPARED = ("first_name", "last_name", "email", "phone", "address", "zip")
DIFFERENT, CLOSE, EQUAL = range(3)
#: Most edits between close values: one wrong, missing or added character, or two swapped.
CLOSE_EDITS = 2
#: Records with one key are compared with so many that follow in order of name and e-mail.
NEIGHBOURS = 30
#: From this probability on, a pair is one person.
MATCH = 0.5
#: Random pairs for each record.
RANDOM_PAIRS = 4
ROUNDS = 200


def comparable(customers: DataFrame) -> DataFrame:
    """The id and compared columns without control characters, outer spaces and case; empty values are null."""

    def clean(name: str) -> Column:
        text = F.lower(F.trim(F.regexp_replace(name, r"[\x00-\x1f\x7f]", "")))
        if name == "phone":
            text = F.regexp_replace(F.regexp_replace(text, "ext.*|[^0-9]", ""), "^1(?=[0-9]{10}$)", "")
        return F.nullif(F.left(text, F.lit(5)) if name == "zip" else text, F.lit("")).alias(name)

    return customers.select("customer_id", *[clean(c) for c in COMPARED])


def _keys() -> list[Column]:
    """Values that few records share unless they belong together; null where a part is unknown."""
    end_of_name = F.right(F.substring_index("email", "@", 1), F.lit(8))
    parts = [("email",), ("phone",), ("first_name", "address"), ("first_name", "zip"), ("last_name", "zip"), ("first_name", end_of_name)]
    # Concat is null if any part is.
    return [F.concat(F.lit(f"{i}"), *[F.concat(F.lit("\x1f"), c) for c in key]) for i, key in enumerate(parts)]


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of ids (``a`` before ``b``) that share a key.

    A key of up to ``NEIGHBOURS`` records gives all its pairs. In a larger one each record
    meets those next to it, so pairs grow with the records and equal ones stay linked.
    """
    keyed = records.select("customer_id", "last_name", "email", F.explode(F.array(*_keys())).alias("key")).where("key is not null")
    order = Window.partitionBy("key").orderBy("last_name", "email", "customer_id")
    following = F.collect_list("customer_id").over(order.rowsBetween(1, NEIGHBOURS))
    pairs = keyed.withColumn("following", following).select("customer_id", F.explode("following").alias("other"))
    return pairs.select(F.least("customer_id", "other").alias("a"), F.greatest("customer_id", "other").alias("b")).distinct()


def random_pairs(records: DataFrame) -> DataFrame:
    """Some pairs of ids for each record, whatever the records hold."""
    groups = max(1, records.count() // (2 * RANDOM_PAIRS))
    dealt = records.select(F.col("customer_id").alias("a"), F.pmod(F.xxhash64("customer_id"), F.lit(groups)).alias("group"))
    return dealt.join(dealt.withColumnRenamed("a", "b"), "group").where("a < b").select("a", "b")


def with_pattern(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the outcome of each comparison as an array; null where either value is unknown."""

    def outcome(name: str) -> Column:
        a, b = F.col(f"left.{name}"), F.col(f"right.{name}")
        return F.when(a == b, EQUAL).when(F.levenshtein(a, b, CLOSE_EDITS) >= 0, CLOSE).when(a.isNotNull() & b.isNotNull(), DIFFERENT)

    left, right = (records.select(F.col("customer_id").alias(c), F.struct(*COMPARED).alias(side)) for c, side in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", F.array(*[outcome(c) for c in COMPARED]).alias("pattern"))


def _counted(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct patterns, 3 for unknown, and their numbers; there are at most 4 to the power of the columns."""
    rows = pairs.groupBy("pattern").count().collect()
    patterns = np.array([[3 if x is None else x for x in r["pattern"]] for r in rows], int).reshape(-1, len(COMPARED))
    return patterns, np.array([r["count"] for r in rows], float)


def _shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each column has each outcome among those known, never quite 0."""
    counts = np.array([[weights[patterns[:, c] == level].sum() for level in range(3)] for c in range(len(COMPARED))])
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1.5)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, strangers: np.ndarray, records: int) -> np.ndarray:
    """The probability of each pattern to be of one person, given how often outcomes occur between ``strangers``.

    Before any comparison, a pair of ``records`` is as likely to be one person as all pairs
    are on average, not only those that share a key. Else the key itself would count as a match.
    """
    known = patterns < 3
    columns, level = np.arange(len(COMPARED)), np.minimum(patterns, 2)
    apart = np.where(known, np.log(strangers[columns, level]), 0).sum(axis=1)
    same, prior = np.tile([0.1, 0.2, 0.7], (len(COMPARED), 1)), 1 / (records + 1)
    for _ in range(ROUNDS):
        odds = np.log(prior) - np.log1p(-prior) + np.where(known, np.log(same[columns, level]), 0).sum(axis=1) - apart
        matched = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        same = _shares(patterns, counts * matched)
        prior = ((counts * matched).sum() + 1) / (records * (records - 1) / 2 + 2)
    return matched


def linked_customers(customers: DataFrame, tables: SharedTables) -> DataFrame:
    """Each record that belongs to the person of an earlier one: ``customer_id``, ``person_id``, ``probability``.

    ``person_id`` is the least id of the person, ``probability`` that of the record's surest
    match. Null and empty values speak neither for nor against a match.
    """
    records = tables.write(comparable(customers), "records")
    pairs = tables.write(with_pattern(candidate_pairs(records), records), "pairs")
    patterns, counts = _counted(pairs)
    strangers = random_pairs(records).join(pairs, ["a", "b"], "left_anti")
    shares = _shares(*_counted(with_pattern(strangers, records)))
    found = match_probabilities(patterns, counts, shares, records.count()) if len(patterns) else np.zeros(0)
    matching = [([None if x == 3 else int(x) for x in p], float(m)) for p, m in zip(patterns, found) if m >= MATCH]
    verdicts = pairs.sparkSession.createDataFrame(matching, "pattern array<int>, probability double")
    links = tables.write(pairs.join(F.broadcast(verdicts), pairs["pattern"].eqNullSafe(verdicts["pattern"])).select("a", "b", "probability"), "links")
    persons = connected_components(links.select("a", "b"), tables)
    surest = reduce(DataFrame.unionByName, [links.select(F.col(c).alias("node"), "probability") for c in "ab"]).groupBy("node").agg(F.max("probability").alias("probability"))
    return persons.join(surest, "node").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"), "probability")


def customer_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that are an earlier customer under another id."""
    return linked_customers(read_table(spark, tables_dir, "shop_customers"), SharedTables(spark, "record-linkage"))
