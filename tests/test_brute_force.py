"""Queries without reference SQL, checked against plain Python computations."""

from __future__ import annotations

import os
import re

import pytest

from rillet.plans import cleaning_checks as C
from tests.conftest import data_root


def _customers(tables_dir):
    import pandas as pd

    return pd.read_parquet(os.path.join(tables_dir, "shop_customers.parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    pdf = _customers(tables_dir)
    parent = {int(i): int(i) for i in pdf["customer_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_link = {}
    for cid, email, phone in zip(pdf["customer_id"], pdf["email"], pdf["phone"]):
        links = []
        if email is not None:
            e = re.sub("[\t\n\r ]", "", email).lower()
            if e:
                links.append("e:" + e)
        if phone is not None:
            digits = re.sub("[^0-9]", "", phone)
            if len(digits) >= 7:
                links.append("p:" + digits)
        for link in links:
            if link in first_by_link:
                union(int(cid), first_by_link[link])
            else:
                first_by_link[link] = int(cid)
    expected = {cid: find(cid) for cid in parent}
    got = {r.customer_id: r.cluster_id for r in C.customer_identity_clusters(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphaned_orders_match_python(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    raw_ids = set(int(i) for i in _customers(tables_dir)["customer_id"])
    kept = {r.customer_id for r in C.clean_customers(spark, tables_dir).select("customer_id").collect()}
    expected = {}
    for r in C.clean_orders(spark, tables_dir).select("order_id", "customer_id").collect():
        if r.customer_id is None:
            expected[r.order_id] = "null_customer"
        elif r.customer_id not in kept:
            expected[r.order_id] = "removed_duplicate" if r.customer_id in raw_ids else "unknown_customer"
    got = {r.order_id: r.reason for r in C.orphaned_orders(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_are_removed_orders_with_other_totals(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    kept = {r.order_id: r.order_total for r in C.clean_orders(spark, tables_dir).collect()}
    exact_kept = {r.order_id for r in C.clean_orders_exact_total(spark, tables_dir).collect()}
    rows = C.near_duplicate_orders(spark, tables_dir).collect()
    for r in rows:
        assert r.removed_order_id not in kept and r.kept_order_id in kept
        assert r.kept_total == kept[r.kept_order_id] and r.removed_total != r.kept_total
        assert r.kept_order_id < r.removed_order_id
    # An order kept under exact comparison but removed at six digits cannot share its
    # survivor's exact total, so it must be listed.
    removed_by_rounding = exact_kept - set(kept)
    assert removed_by_rounding <= {r.removed_order_id for r in rows}
    assert len({r.removed_order_id for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphaned_order_items_match_python(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    orders = {r.order_id for r in C.clean_orders(spark, tables_dir).select("order_id").collect()}
    products = {r.product_id for r in C.clean_products(spark, tables_dir).select("product_id").collect()}
    expected = {}
    for r in C.clean_order_items(spark, tables_dir).select("order_item_id", "order_id", "product_id").collect():
        missing_order = r.order_id is None or r.order_id not in orders
        missing_product = r.product_id is None or r.product_id not in products
        if missing_order or missing_product:
            expected[r.order_item_id] = (missing_order, missing_product)
    got = {
        r.order_item_id: (r.missing_order, r.missing_product)
        for r in C.orphaned_order_items(spark, tables_dir).collect()
    }
    assert got == expected
