"""Connected components: long chains, hubs, repeats and empty input."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators.components import connected_components, hub_ties
from rillet.plans.cleaning_checks import identity_clusters
from rillet.sources.shared_tables import SharedTables


def _labels(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df, SharedTables(spark, "test")).collect()}


def test_links_in_any_order_with_repeats_and_nulls(spark):
    links = [(5, 3), (3, 5), (3, 9), (7, 7), (20, 21), (22, 21), (None, 1), (9, 9)]
    assert _labels(spark, links) == {5: 3, 9: 3, 21: 20, 22: 20}


def test_no_links(spark):
    assert _labels(spark, []) == {}


def test_a_chain_of_a_thousand_customers_is_one_cluster(spark):
    # Made-up customers, each sharing a mail address with the one before and a phone with the next.
    customers = spark.range(1000).select(
        F.col("id").alias("customer_id"),
        F.format_string("c%d@example.com", F.expr("id div 2")).alias("email"),
        F.format_string("555%06d", F.expr("(id + 1) div 2")).alias("phone"),
    )
    found = identity_clusters(customers)
    assert found.count() == 1000
    assert [r.cluster_id for r in found.select("cluster_id").distinct().collect()] == [0]


def test_hub_ties_are_no_more_than_members(spark):
    members = spark.range(500).select(F.col("id").alias("node"), F.lit("x").alias("link"))
    assert hub_ties(members, 8).count() < 510
