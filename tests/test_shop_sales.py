"""Sales facts and regional case counts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from rillet.plans.patients import case_outcomes, occupancy
from rillet.plans.shop_sales import category_margin_monthly, category_margins, load_sales, shop_sales_load
from rillet.sources.tables import SCHEMAS

NOW = dt.datetime(2027, 1, 1)
DAY = dt.datetime(2026, 1, 1)


def _table(spark, name, *rows):
    """Rows of a table from dictionaries; other columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def _customer(customer_id, name):
    return {"customer_id": customer_id, "first_name": name, "last_name": "Doe", "email": f"{name}@example.com".lower(), "created_at": DAY}


def test_sales_point_at_survivors(spark, scratch):
    customers = _table(spark, "shop_customers", _customer(1, "Ann"), _customer(2, "ANN"), _customer(3, "Bob"))
    products = _table(
        spark, "shop_products",
        *[{"product_id": i, "sku": sku, "category": c, "created_at": DAY} for i, sku, c in ((1, "a-1", "toys"), (2, "A-1 ", "games"), (3, None, "cards"), (4, None, "maps"))],
    )
    # Orders 10 and 11 are one order once customer 2 is customer 1.
    orders = _table(
        spark, "shop_orders",
        *[{"order_id": i, "customer_id": c, "order_date": DAY, "order_total": t} for i, c, t in ((10, 1, 5.0), (11, 2, 5.0), (12, 99, 7.0))],
    )
    line = {"sku": "a-1", "quantity": 2, "unit_price": 1.5}
    items = _table(
        spark, "shop_order_items",
        *[line | {"order_item_id": i, "order_id": o, "product_id": p} for i, o, p in ((100, 10, 1), (101, 11, 2), (102, 12, 4), (103, 77, 1), (104, 12, None))],
    )
    sales, quarantine = load_sales(customers, orders, items, products, scratch, NOW)
    got = sorted(tuple(r) for r in spark.read.parquet(sales).collect())
    assert got == [(100, 10, 1, 1, DAY, "toys", 2, 1.5, 3.0), (102, 12, 99, 4, DAY, "maps", 2, 1.5, 3.0)]
    assert sorted(r.order_item_id for r in spark.read.parquet(quarantine).collect()) == [103, 104]


def test_case_outcomes(spark):
    day = dt.date(2022, 3, 5)
    north = {"Region": "North", "Date_of_Infection": day}
    patients = _table(
        spark, "patients",
        *[north | {"Patient_ID": 1, "Recovered": "NO ", "Hospital_Admission_Date": day}] * 2,
        north | {"Patient_ID": 2, "Hospitalized": "Yes"},
        {"Patient_ID": 3, "Region": "North", "Recovered": "Yes"},
        {"Patient_ID": 4, "Date_of_Infection": day, "Recovered": "no"},
    )
    got = {tuple(r) for r in case_outcomes(patients).collect()}
    assert got == {("North", 2022, 3, 2, 1, 1), ("North", None, None, 1, 0, 0), (None, 2022, 3, 1, 0, 1)}


def test_category_margins(spark):
    """A line of known cost, one without, one whose product is unknown, and one of an order without a date."""
    sales = [(1, 1, " toys", DAY, 2, 10.0), (2, 2, "toys", DAY, 1, 4.0), (3, 9, "maps", DAY, 1, 3.0), (4, 1, "toys", NOW, 3, 6.0)]
    sales = spark.createDataFrame(sales, "order_id long, product_id long, category string, order_date timestamp_ntz, quantity int, line_total double")
    products = spark.createDataFrame([(1, 1.5), (2, 0.0)], "product_id long, cost double")
    got = category_margins(sales, products, spark.createDataFrame([(4,)], "order_id long")).collect()
    assert {tuple(r) for r in got} == {("toys", 2026, 1, 14.0, 4.0, 3.0, 7.0), ("maps", 2026, 1, 3.0, 3.0, 0.0, 0.0), ("toys", None, None, 6.0, 0.0, 4.5, 1.5)}


def test_margins_cover_all_revenue(spark, sf0001):
    sales = sum(r.line_total for r in shop_sales_load(spark, sf0001).select("line_total").collect())
    rows = category_margin_monthly(spark, sf0001).collect()
    assert abs(sum(r.revenue for r in rows) - sales) < 1e-6 * sales
    assert all(abs(r.revenue - r.uncosted_revenue - r.cost - r.margin) < 1e-6 * (1 + r.revenue + r.cost) for r in rows)
    assert len(rows) == len({tuple(r)[:3] for r in rows})


def test_occupancy(spark):
    """Stays of two days, within a day, without an end, and with an end before admission."""
    day = lambda n: dt.date(2022, 3, n)
    stays = [(1, day(1), day(3), "yes "), (2, day(2), day(2), "No"), (3, day(2), None, None), (4, day(4), day(1), "Yes"), (5, None, day(9), "Yes")]
    rows = [{"Patient_ID": i, "Hospital_Admission_Date": a, "Hospital_Discharge_Date": b, "ICU_Admission": icu} for i, a, b, icu in stays]
    got = {tuple(r) for r in occupancy(_table(spark, "patients", *rows, rows[0])).collect()}
    assert got == {(None, day(1), 1, 1, 0, 0), (None, day(2), 3, 1, 0, 1), (None, day(4), 1, 1, 0, 1)}
