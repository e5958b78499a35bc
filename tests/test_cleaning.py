"""Cleaning jobs against reference SQL, a Python computation and edge rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from rillet.plans import cleaning as CL
from rillet.plans import cleaning_checks as C
from rillet.plans import cleaning_reference_sql as R
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (C.clean_customers, R.CLEAN_CUSTOMERS_SQL),
    (C.clean_order_items, R.CLEAN_ORDER_ITEMS_SQL),
    (C.clean_products, R.CLEAN_PRODUCTS_SQL),
    (C.clean_products_keep_unkeyed, R.CLEAN_PRODUCTS_KEEP_UNKEYED_SQL),
    (C.clean_orders_exact_total, R.CLEAN_ORDERS_EXACT_TOTAL_SQL),
    (C.scrub_customers, R.SCRUB_CUSTOMERS_SQL),
    (C.scrub_orders, R.SCRUB_ORDERS_SQL),
    (C.scrub_products, R.SCRUB_PRODUCTS_SQL),
    (C.coerce_product_prices, R.COERCE_PRODUCT_PRICES_SQL),
    (C.fill_customer_defaults, R.FILL_CUSTOMER_DEFAULTS_SQL),
    (C.repair_line_totals, R.REPAIR_LINE_TOTALS_SQL),
    (C.keep_first_customers, R.KEEP_FIRST_CUSTOMERS_SQL),
    (C.dirty_row_preview, R.DIRTY_ROW_PREVIEW_SQL),
    (C.dirty_row_gate, R.DIRTY_ROW_GATE_SQL),
    (C.duplicate_customer_map, R.DUPLICATE_CUSTOMER_MAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def _six_digit_key(x: float) -> str:
    """Six significant digits, halves away from zero, on the shortest decimal form."""
    if x == 0:
        return "0"
    d = Decimal(repr(x))
    exp = d.adjusted()
    return str(d.scaleb(-exp).quantize(Decimal("1.00000"), rounding=ROUND_HALF_UP)) + f"e{exp}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_orders_matches_python(spark, folder):
    """Scrub and defaults are checked by SQL; here the six-digit dedupe key is recomputed."""
    tables_dir = os.path.join(data_root(), folder)
    exact = C.clean_orders_exact_total(spark, tables_dir).toPandas()
    pdf = CL.prepare(
        spark.read.parquet(os.path.join(tables_dir, "shop_orders.parquet")), CL.ORDERS, C.RUN_TIME
    ).select(*CL.ORDERS.columns).toPandas()
    pdf["k_total"] = pdf["order_total"].map(_six_digit_key)
    pdf["k_date"] = pd.to_datetime(pdf["order_date"]).dt.floor("ms")
    pdf["k_cust"] = pdf["customer_id"].astype("Int64").astype(str)
    expected = set(
        pdf.sort_values("order_id").groupby(["k_cust", "k_date", "k_total"], dropna=False)
        .head(1)["order_id"]
    )
    got = {r.order_id for r in C.clean_orders(spark, tables_dir).select("order_id").collect()}
    assert got == expected
    assert got <= set(exact["order_id"])


def test_report_counts_are_consistent(spark, sf001):
    report = {r.table_name: r for r in C.clean_shop_tables_report(spark, sf001).collect()}
    assert set(report) == {"customers", "orders", "order_items", "products"}
    counts = {
        "customers": C.clean_customers(spark, sf001).count(),
        "orders": C.clean_orders(spark, sf001).count(),
        "order_items": C.clean_order_items(spark, sf001).count(),
        "products": C.clean_products(spark, sf001).count(),
    }
    for name, row in report.items():
        assert row.rows_out == counts[name]
        assert row.rows_in - row.rows_deleted == row.rows_out
        assert row.rows_scrubbed <= row.rows_gated
    repairs = C.repair_line_totals(spark, sf001).count()
    assert report["order_items"].totals_repaired == repairs


def test_estimates_within_five_percent(spark, sf001):
    est = {r.table_name: r.estimated_rows for r in C.estimated_dedupe_survivors(spark, sf001).collect()}
    exact = {r.table_name: r.rows_out for r in C.clean_shop_tables_report(spark, sf001).collect()}
    for name, value in est.items():
        assert abs(value - exact[name]) <= 0.05 * exact[name]


NOW = dt.datetime(2024, 6, 1)


def test_customer_edge_rows(spark):
    # Made-up customers for the test.
    rows = [
        (1, "Ann\t", "Lee", "ann@example.com", dt.datetime(2020, 1, 2)),
        (2, "ANN", "lee", "ann@example.com", dt.datetime(2020, 1, 1)),
        (3, " Bob", "Ray", "bob@example.com", dt.datetime(2020, 1, 1)),
        (4, " Cy", "O'Neil", "cy@example.com", dt.datetime(2020, 1, 1)),
        (5, "Di ", "O'Hara", "di@example.com", dt.datetime(2020, 1, 1)),
        (6, None, None, None, None),
        (7, None, None, None, dt.datetime(2021, 1, 1)),
        (8, "Ed", "Fox", "ed@example.com", dt.datetime(2020, 1, 1)),
        (9, "Ed", "Fox", "ed@example.com", dt.datetime(2020, 1, 1)),
    ]
    full = [(i, f, l, e, "555", "1 Road", "Town", "ST", "12345", t) for i, f, l, e, t in rows]
    df = spark.createDataFrame(full, CL_SCHEMA("shop_customers"))
    out = {r.customer_id: r for r in CL.clean_table(df, CL.CUSTOMERS, NOW).collect()}
    assert sorted(out) == [2, 3, 4, 5, 7, 8]
    assert out[2].first_name == "ANN"
    assert out[3].first_name == " Bob"
    assert out[4].first_name == "Cy" and out[4].last_name == "O'Neil"
    assert out[5].first_name == "Di "
    assert (out[7].first_name, out[7].email) == ("Unknown", "noemail@example.com")


def test_order_edge_rows(spark):
    # Made-up orders for the test.
    d = dt.datetime(2020, 1, 1)
    rows = [
        (1, 1, d, "paid\r\n", 10.0, None),
        (2, 2, d, "paid", None, None),
        (3, 3, d, "paid", 12345.61, "EUR"),
        (4, 3, d, "paid", 12345.64, "EUR"),
        (5, None, None, None, 5.0, "EUR"),
        (6, None, None, "paid", 5.0, "EUR"),
    ]
    full = [(i, c, t, s, tot, cur, "a", "b", "c", "d") for i, c, t, s, tot, cur in rows]
    df = spark.createDataFrame(full, CL_SCHEMA("shop_orders"))
    out = {r.order_id: r for r in CL.clean_table(df, CL.ORDERS, NOW).collect()}
    assert sorted(out) == [1, 2, 3, 5]
    assert (out[1].status, out[1].currency) == ("paid", "")
    assert (out[2].order_total, out[2].currency) == (0.0, "USD")
    assert out[5].order_date == NOW and out[5].status == "Unknown"
    kept = CL.clean_table(df, CL.ORDERS, NOW, CL.CleanOptions(preserve_nulls=True, exact_total=True))
    out2 = {r.order_id: r for r in kept.collect()}
    assert 4 in out2 and out2[1].currency == "USD"


def test_item_and_product_edge_rows(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, "A\t", 2, 3.5, 1.0), (2, 1, 1, "a", 5, 3.5, 17.5),
         (3, 1, 2, None, None, 4.0, 8.0), (4, 2, 1, "\t", 1, 2.0, None)],
        CL_SCHEMA("shop_order_items"),
    )
    out = {r.order_item_id: r for r in CL.clean_table(items, CL.ORDER_ITEMS, NOW).collect()}
    assert sorted(out) == [1, 3, 4]
    assert (out[1].sku, out[1].line_total) == ("A", 7.0)
    assert (out[3].sku, out[3].quantity, out[3].line_total) == ("UNKNOWN", 0, 0.0)
    assert (out[4].sku, out[4].line_total) == ("", 2.0)
    products = spark.createDataFrame(
        [(1, "S1", "Widget\n", None, None, "1", True, dt.datetime(2020, 1, 1)),
         (2, "s1 ", "Other", "Tools", "2.0", "1", True, dt.datetime(2021, 1, 1)),
         (3, None, None, None, "3.0", "abc", None, dt.datetime(2020, 1, 1)),
         (4, None, "Gadget", "Tools", "$4.00", " 1.5 ", True, dt.datetime(2020, 2, 1))],
        CL_SCHEMA("shop_products"),
    )
    out = {r.product_id: r for r in CL.clean_table(products, CL.PRODUCTS, NOW).collect()}
    assert sorted(out) == [1, 3]
    assert (out[1].product_name, out[1].category, out[1].price) == ("Widget", "", 0.0)
    assert (out[3].sku, out[3].product_name, out[3].category, out[3].cost) == (
        "UNKNOWN", "Unnamed Product", "Uncategorized", 0.0)
    keep = CL.clean_table(products, CL.PRODUCTS, NOW, CL.CleanOptions(dedupe_defaulted=False))
    out2 = {r.product_id: r for r in keep.collect()}
    assert sorted(out2) == [1, 3, 4] and out2[4].price == 0.0 and out2[4].cost == 1.5


def CL_SCHEMA(name):
    from rillet.sources.tables import SCHEMAS

    return SCHEMAS[name]
