"""Connected components by alternating star contraction.

Every round replaces a link by one to the least neighbour of its end, first for
the larger neighbours of each node and then for the smaller ones. Paths shorten
by a factor each round, so the number of rounds grows with the logarithm of the
longest chain, and at the end each node is tied straight to its component's
least node. Rounds repeat until the links no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.sources.shared_tables import SharedTables


def _least_neighbours(ties: DataFrame) -> DataFrame:
    return ties.groupBy("high").agg(F.min("low").alias("least"))


def _larger_to_least(ties: DataFrame, tables: SharedTables, name: str) -> DataFrame:
    """Tie each node's larger neighbours to the least of the node and its neighbours."""
    least = tables.write(
        ties.select(F.col("high").alias("node"), F.col("low").alias("least"))
        .unionByName(ties.select(F.col("low").alias("node"), F.col("low").alias("least")))
        .groupBy("node").agg(F.min("least").alias("least")),
        name,
    )
    return ties.join(least.withColumnRenamed("node", "low"), "low").select("high", F.col("least").alias("low")).distinct()


def _smaller_to_least(ties: DataFrame, tables: SharedTables, name: str) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of those neighbours."""
    least = tables.write(_least_neighbours(ties), name)
    moved = ties.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """Each linked node with the least node of its component.

    ``links`` has two columns of node ids; order, repeats and links of a node to
    itself do not matter, and links with a null end are left out. Returns
    ``node`` and ``component`` for every node with a link to another one, except
    the least node of each component. Working tables go to ``tables``; each round
    removes those of the one before.
    """
    a, b = (F.col(c) for c in links.columns)
    ties = tables.write(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "ties-0")
    before, turn = None, 0
    while True:
        state = ties.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before or not state[0]:
            return ties.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before, turn = state, turn + 1
        larger = tables.write(_larger_to_least(ties, tables, f"least-larger-{turn}"), f"larger-{turn}")
        tables.drop(f"ties-{turn - 1}")
        ties = tables.write(_smaller_to_least(larger, tables, f"least-smaller-{turn}"), f"ties-{turn}")
        for name in (f"least-larger-{turn}", f"larger-{turn}", f"least-smaller-{turn}"):
            tables.drop(name)


def hub_ties(members: DataFrame, salts: int = 64) -> DataFrame:
    """Links that join all nodes sharing a value, one for each row at most.

    ``members`` has ``node`` and ``link``. Each node is tied to the least node of a
    salted part of its link value, and those least nodes to the least of all parts,
    so a value shared by a large share of all nodes is spread over ``salts`` tasks.
    """
    salted = members.select("node", "link", F.pmod(F.xxhash64("node"), F.lit(salts)).alias("part"))
    parts = salted.groupBy("link", "part").agg(F.min("node").alias("hub"))
    wholes = parts.groupBy("link").agg(F.min("hub").alias("hub"), F.collect_set("hub").alias("nodes"))
    return (
        salted.join(parts, ["link", "part"]).select("node", "hub")
        .unionByName(wholes.select(F.explode("nodes").alias("node"), "hub"))
        .where("node != hub")
    )
