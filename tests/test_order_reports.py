"""Order values beside known indicators and as quantiles, against nested loops and exact ranks."""

from __future__ import annotations

import datetime as dt

from rillet.plans.cleaning_checks import clean_orders
from rillet.plans.order_reports import order_value_quantiles, sales_and_indicators, sales_with_known_indicators
from rillet.plans.series_reports import series_vintage_history
from tests.oracle import normalized


def _known(days, history):
    """For every day and series the newest value known before midnight, comparing all with all."""
    out = []
    for day, (orders, sales) in days.items():
        midnight, newest = dt.datetime.combine(day, dt.time()), {}
        for series_id, obs_date, value, known_from in history:
            if known_from < midnight:
                newest[series_id] = max(newest.get(series_id, (dt.date.min,)), (obs_date, known_from, value))
        out += [(day, s, obs_date, value, orders, sales) for s, (obs_date, _, value) in newest.items()]
    return out


def test_what_was_known(spark):
    """Revisions, late old values and values that arrive at midnight itself."""
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    date = lambda day: dt.date(2024, 1, day)
    history = [("A", date(1), 1.0, at(2)), ("A", date(1), 2.0, at(4, 9)), ("A", date(3), 3.0, at(4, 8)), ("A", date(2), 9.0, at(6)), ("A", date(3), 4.0, at(7, 1)), ("B", date(1), 5.0, at(20))]
    orders = [(at(d, h), float(d)) for d, h in ((1, 0), (2, 5), (2, 23), (3, 0), (4, 12), (5, 1), (8, 0), (9, 0), (12, 0))]
    got = sales_and_indicators(
        spark.createDataFrame(orders, "order_date timestamp_ntz, order_total double"),
        spark.createDataFrame(history, "series_id string, obs_date date, value double, known_from timestamp_ntz"),
    )
    days = {}
    for t, total in orders:
        n, s = days.get(t.date(), (0, 0.0))
        days[t.date()] = (n + 1, s + total)
    assert normalized(got.collect()) == normalized(_known(days, history))


def _dated(spark, tables):
    undated = {r.order_id for r in spark.read.parquet(f"{tables}/shop_orders.parquet").where("order_date is null").select("order_id").collect()}
    return [r for r in clean_orders(spark, tables).select("order_id", "order_date", "order_total", "shipping_state").collect() if r.order_id not in undated]


def test_sales_with_known_indicators(spark, sf0001):
    days = {}
    for r in _dated(spark, sf0001):
        n, s = days.get(r.order_date.date(), (0, 0.0))
        days[r.order_date.date()] = (n + 1, s + r.order_total)
    history = [(r.series_id, r.obs_date, r.value, r.known_from) for r in series_vintage_history(spark, sf0001).collect()]
    last = {}
    for row in sorted(history, key=lambda r: r[3]):
        last[row[:2], row[3].date()] = row
    assert normalized(sales_with_known_indicators(spark, sf0001).collect()) == normalized(_known(days, last.values()))


def test_quantiles_are_within_their_rank_error(spark, sf001):
    groups = {}
    for r in _dated(spark, sf001):
        month = r.order_date.date().replace(day=1)
        starts = {"month": month, "quarter": month.replace(month=(month.month - 1) // 3 * 3 + 1), "year": month.replace(month=1), "all": None}
        for period, start in starts.items():
            for state in (r.shipping_state.strip(" "), None):
                groups.setdefault((period, start, state), []).append(r.order_total)
    got = order_value_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        totals = groups[r.period, r.period_start, r.shipping_state]
        assert r.orders == len(totals)
        for q, value in ((0.5, r.median_total), (0.9, r.p90_total), (0.95, r.p95_total)):
            assert value in totals
            assert sum(t < value for t in totals) <= (q + 0.01) * len(totals) and sum(t <= value for t in totals) >= (q - 0.01) * len(totals)
