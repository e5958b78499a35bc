"""Job and stream guarantees: versioned writes, reruns, restarts and failure logs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from rillet.plans import cleaning_checks as C
from rillet.plans import series as S
from rillet.plans.cleaning_run import run_cleaning
from rillet.plans.series_run import read_store, run_refresh, seed_store, series_store
from rillet.sources.sinks import committed_versions, read_current, write_version
from rillet.sources.tables import SCHEMAS, read_table
from rillet.streaming import runs
from rillet.streaming.orders_stream import cleaned_orders, merge_batch, start_orders_stream, survivors
from rillet.streaming.series_stream import start_landing_stream, start_refresh_stream

NOW = dt.datetime(2027, 1, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land_in_parts(spark, sf001, table, folder, parts):
    """Copy a table into ``parts`` files in a landing folder, in reverse key order."""
    df = read_table(spark, sf001, table)
    key = df.columns[0]
    split = df.withColumn("__part", F.abs(F.hash(key)) % parts)
    for i in reversed(range(parts)):
        split.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}")
        )
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                shutil.move(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"{i}-{name}"))


def test_versions_commit_only_on_success(spark, scratch):
    root = os.path.join(scratch, "t")
    write_version(spark.range(3), root)
    with pytest.raises(Exception):
        write_version(spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id"))
                      .select(F.assert_true(F.col("id").isNull() & F.lit(False))), root)
    assert len(committed_versions(spark, root)) == 1
    assert read_current(spark, root).count() == 3


def test_refresh_rerun_changes_nothing(spark, sf001, scratch):
    store_root = os.path.join(scratch, "store")
    seed_store(spark, store_root, read_table(spark, sf001, "series_values"))
    payloads = read_table(spark, sf001, "payloads")
    catalog = read_table(spark, sf001, "series_catalog")
    found = []
    for _ in range(2):
        run_refresh(spark, payloads, catalog, store_root, os.path.join(scratch, "status"))
        found.append(_rows(read_store(spark, store_root).select(*S.STORE_COLUMNS)))
    assert found[0] == found[1] == _rows(S.series_refresh_result(spark, sf001))
    status = spark.read.parquet(os.path.join(scratch, "status"))
    assert status.count() == 2 * catalog.count()


def _payload(fetch_id, series_id, date, value):
    body = f'{{"observations": [{{"date": "{date}", "value": "{value}"}}]}}'
    return (fetch_id, series_id, dt.datetime(2026, 1, 1), 200, body)


@pytest.mark.parametrize("order", [(7, 9), (9, 7)])
def test_tied_fetches_settle_alike_in_any_order(spark, scratch, order):
    """Made-up payloads; the store does not exist before the first one."""
    root = os.path.join(scratch, "store")
    catalog = spark.createDataFrame([("A",), ("B",)], "series_id string")
    for fetch_id in order:
        batch = spark.createDataFrame([_payload(fetch_id, "A", "2025-12-01", fetch_id)], SCHEMAS["payloads"])
        run_refresh(spark, batch, catalog, root)
    assert [(r.series_id, r.value, r.fetch_id) for r in read_store(spark, root).collect()] == [("A", 9.0, 9)]


def test_refresh_reads_each_body_once(spark, scratch):
    """Made-up payloads; the store and the status log both need their observations."""
    reads = spark.sparkContext.accumulator(0)

    def read(body):
        reads.add(1)
        return body

    rows = [_payload(1, "A", "2025-12-01", 1), _payload(2, "B", "2025-12-01", "n/a"), _payload(3, "B", "2025-12-02", 2)]
    payloads = spark.createDataFrame(rows, SCHEMAS["payloads"]).withColumn("body", F.udf(read, "string")("body"))
    catalog = spark.createDataFrame([("A",), ("B",), ("C",)], "series_id string")
    root, log = os.path.join(scratch, "store"), os.path.join(scratch, "status")
    run_refresh(spark, payloads, catalog, root, log)
    assert reads.value == len(rows)
    assert sorted((r.series_id, r.value) for r in read_store(spark, root).collect()) == [("A", 1.0), ("B", 2.0)]
    status = spark.read.parquet(log).select("series_id", "payloads", "usable_payloads", "valid_rows", "status")
    assert _rows(status) == [("A", 1, 1, 1, "ok"), ("B", 2, 2, 1, "ok"), ("C", 0, 0, 0, "no_payload")]


def test_refresh_rewrites_only_series_with_new_values(spark, scratch):
    """Made-up payloads: the second run has values for B alone."""
    root = os.path.join(scratch, "store")
    catalog = spark.createDataFrame([("A",), ("B",)], "series_id string")

    def refresh(*rows):
        run_refresh(spark, spark.createDataFrame(rows, SCHEMAS["payloads"]), catalog, root)
        return {r.series_id: r.version for r in series_store(spark, root).folders().collect()}

    first = refresh(_payload(1, "A", "2025-12-01", 1), _payload(2, "B", "2025-12-01", 2))
    second = refresh(_payload(3, "B", "2025-12-02", 3), _payload(4, "A", "2025-12-02", "n/a"))
    third = refresh(_payload(5, "C", "2025-12-02", 3))
    assert first["A"] == second["A"] and first["B"] != second["B"] and second == third
    assert sorted((r.series_id, r.value) for r in read_store(spark, root).collect()) == [("A", 1.0), ("B", 2.0), ("B", 3.0)]


def test_refresh_stream_in_batches_equals_batch(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, sf001, "payloads", landing, 3)
    store_root = os.path.join(scratch, "store")
    seed_store(spark, store_root, read_table(spark, sf001, "series_values"))
    query = start_refresh_stream(
        spark, landing, read_table(spark, sf001, "series_catalog"), store_root,
        checkpoint=os.path.join(scratch, "ckpt"), max_files_per_trigger=1,
    )
    query.awaitTermination()
    got = read_store(spark, store_root).select(*S.STORE_COLUMNS)
    assert _rows(got) == _rows(S.series_refresh_result(spark, sf001))
    versions = len(committed_versions(spark, store_root))
    again = start_refresh_stream(
        spark, landing, read_table(spark, sf001, "series_catalog"), store_root,
        checkpoint=os.path.join(scratch, "ckpt"), max_files_per_trigger=1,
    )
    again.awaitTermination()
    assert len(committed_versions(spark, store_root)) == versions


def test_landing_stream_lands_each_fetch_once(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, sf001, "payloads", landing, 2)
    # The same payload file landed a second time must add nothing.
    first = sorted(n for n in os.listdir(landing) if n.endswith(".parquet"))[0]
    shutil.copy(os.path.join(landing, first), os.path.join(landing, "z-copy-" + first))
    target = os.path.join(scratch, "obs")
    ckpt = os.path.join(scratch, "ckpt")
    start_landing_stream(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target)
    assert _rows(got) == _rows(S.clean_observations(spark, sf001))
    start_landing_stream(spark, landing, target, ckpt).awaitTermination()
    assert spark.read.parquet(target).count() == got.count()


@pytest.mark.parametrize("run,batch,table", [
    (runs.observation_landing_stream, S.clean_observations, "payloads"),
    (runs.series_refresh_stream, S.series_refresh_result, "payloads"),
    (runs.clean_orders_incremental, C.clean_orders, "shop_orders"),
])
def test_runs_stream_tables_kept_as_folders(spark, sf0001, scratch, run, batch, table):
    for name in {table, "series_catalog", "series_values"}:
        read_table(spark, sf0001, name).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    assert _rows(run(spark, scratch)) == _rows(batch(spark, sf0001)) != []


def test_orders_stream_equals_batch_cleaning(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    _land_in_parts(spark, sf001, "shop_orders", landing, 4)
    target = os.path.join(scratch, "orders")
    start_orders_stream(
        spark, landing, target, os.path.join(scratch, "ckpt"), NOW, max_files_per_trigger=1
    ).awaitTermination()
    assert _rows(cleaned_orders(spark, target)) == _rows(C.clean_orders(spark, sf001))


def test_orders_batch_rewrites_only_its_months(spark, scratch):
    """Made-up orders; the second batch has a lower id for one order of the first month."""
    root = os.path.join(scratch, "orders")

    def merge(*rows):
        rows = [(i, 1, month and dt.datetime(2026, month, 31, 23, 59), "paid", 5.0, "USD", *["x"] * 4) for i, month in rows]
        merge_batch(spark, spark.createDataFrame(rows, SCHEMAS["shop_orders"]), root, NOW)
        return {r.order_month.isoformat(): r.version for r in survivors(spark, root).folders().collect()}

    first = merge((7, 1), (8, 3), (9, None))
    second = merge((3, 1), (4, 5))
    assert set(first) == {"2026-01-01", "2026-03-01", "2027-01-01"}
    assert {month for month in first if first[month] == second[month]} == {"2026-03-01", "2027-01-01"}
    assert sorted(r.order_id for r in cleaned_orders(spark, root).collect()) == [3, 4, 8, 9]
    march = survivors(spark, root).folders().where("order_month = '2026-03-01'")
    assert [r.order_id for r in survivors(spark, root).rows(march).collect()] == [8]


def test_failed_run_logs_and_rethrows(spark, sf001, scratch):
    inputs = {name: read_table(spark, sf001, table) for name, table in C.SHOP_TABLES.items()}
    # A customer table missing a column the cleaner needs makes the run fail.
    inputs["customers"] = inputs["customers"].drop("email")
    error_log = os.path.join(scratch, "errors")
    with pytest.raises(Exception):
        run_cleaning(spark, inputs, os.path.join(scratch, "out"), NOW,
                     os.path.join(scratch, "runs"), error_log)
    log = spark.read.parquet(error_log).collect()
    assert len(log) == 1
    assert log[0].procedure_name == "clean_customers"
    assert log[0].error_number and log[0].error_message


def test_run_report_matches_pure_report(spark, sf001, scratch):
    inputs = {name: read_table(spark, sf001, table) for name, table in C.SHOP_TABLES.items()}
    report = run_cleaning(spark, inputs, os.path.join(scratch, "out"), NOW,
                          os.path.join(scratch, "runs"), os.path.join(scratch, "errors"))
    assert _rows(report) == _rows(C.clean_shop_tables_report(spark, sf001))
