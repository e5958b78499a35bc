"""Hand-written rows for payload parsing, number text, time zones and the error log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rillet.functions.numbers import parse_decimal
from rillet.plans.cleaning import CUSTOMERS, ORDERS, clean_table
from rillet.plans.cleaning_checks import order_summary
from rillet.plans.series import register_series_views
from rillet.sources import payloads as P
from rillet.sources.sinks import log_failure

GOOD = '{"observations": [{"date": "2024-01-01", "value": "1.5"}]}'

# Made-up response bodies, some deliberately broken.
BODIES = {
    GOOD: "ok",
    GOOD + " ": "ok",
    GOOD + " trailing": "malformed",
    GOOD + "," + GOOD: "malformed",
    GOOD.replace('"', "'"): "malformed",
    GOOD[:-3]: "malformed",
    "": "malformed",
    None: "malformed",
    "{}": "missing_field",
    '{"observations": []}': "empty",
    '{"observations": [{"date": "2024-01-01", "value": "1.5\\n"}]}': "no_valid_rows",
}


def _payloads(spark):
    rows = [(i, "S", dt.datetime(2024, 1, 2), 200, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "fetch_id long, series_id string, fetched_at timestamp_ntz, http_status int, body string")


def test_payload_status(spark):
    got = {r.fetch_id: r.status for r in P.classified(_payloads(spark)).collect()}
    assert got == dict(enumerate(BODIES.values()))


def test_each_body_is_parsed_once(spark):
    plan = P.elements(_payloads(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_number_text_may_not_end_in_a_line_feed(spark):
    df = spark.createDataFrame([("12.50",), ("12.50\n",)], "t string")
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == [12.5, None]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_order_times_do_not_depend_on_the_session_zone(spark, new_york):
    # 02:30 does not exist in New York on that day.
    times = ["2024-03-10 02:30:00", "2024-03-10 03:30:00", "2024-03-10 03:30:00.0009", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "order_id long, t string")
    columns = {c: F.lit(None).cast("string") for c in ORDERS.columns}
    columns |= {"order_id": F.col("order_id"), "customer_id": F.lit(1).cast("long"), "order_total": F.lit(5.0), "order_date": F.col("t").cast("timestamp_ntz")}
    cleaned = clean_table(df.select(*[v.alias(k) for k, v in columns.items()]), ORDERS, dt.datetime(2027, 1, 1))
    got = {r.order_id: r.d for r in cleaned.select("order_id", F.col("order_date").cast("string").alias("d")).collect()}
    assert got == {0: times[0], 1: times[1], 3: "2027-01-01 00:00:00"}


def test_failures_are_logged_whole_with_a_line_of_the_library(spark, scratch):
    try:
        P.parse_iso_date(None)
    except Exception as exc:
        error = type(exc)("x" * 5000) if type(exc).__module__ == "builtins" else ValueError("x" * 5000)
        error.__traceback__ = exc.__traceback__
    log_failure(spark, f"{scratch}/log", error, "p", "b", dt.datetime(2024, 1, 1))
    row = spark.read.parquet(f"{scratch}/log").first()
    assert len(row.error_message) == 5000 and row.error_line < 60


def test_series_views(spark):
    store = spark.createDataFrame([("A", dt.date(2024, 1, 1), 2.7), ("B", dt.date(2024, 1, 1), 2.7)], "series_id string, obs_date date, value double")
    catalog = spark.createDataFrame([("A", "view_a", "rate", "int"), ("B", "view_b", "level", "FLOAT")], "series_id string, target_table string, metric_column string, value_type string")
    assert sorted(register_series_views(spark, store, catalog)) == ["view_a", "view_b"]
    assert spark.sql("select rate from view_a").first()[0] == 2 and spark.sql("select level from view_b").first()[0] == 2.7


def test_orders_of_duplicate_customers_count_for_the_survivor(spark):
    # Made-up customers and orders: 2 is a copy of 1, and order 11 a copy of order 10.
    at = dt.datetime(2024, 1, 1)
    people = spark.createDataFrame([(1, "Ann", at), (2, "ANN", at), (3, "Bo", at)], "customer_id long, first_name string, created_at timestamp_ntz")
    people = people.select(*[F.col(c) if c in people.columns else F.lit("x").alias(c) for c in CUSTOMERS.columns])
    orders = spark.createDataFrame([(10, 1, at, 5.0), (11, 2, at, 5.0), (12, 2, at, 7.0), (13, 9, at, 1.0), (14, None, at, 1.0)], "order_id long, customer_id long, order_date timestamp_ntz, order_total double")
    orders = orders.select(*[F.col(c) if c in orders.columns else F.lit("x").alias(c) for c in ORDERS.columns])
    got = {tuple(r) for r in order_summary(people, orders, dt.datetime(2027, 1, 1)).collect()}
    assert got == {(1, 2, 12.0), (3, 0, 0.0)}
