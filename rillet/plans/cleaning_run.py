"""Running the cleaners as jobs: versioned writes, a run log and a failure log.

A run reads the raw tables, never modifies them, and writes each cleaned
table as a new committed version under ``target_root/<table>``; a table's
old version stays current until its new one has committed. Report rows are
appended to the run log. On any failure one error-log row is appended and
the error is raised again. Removed duplicates are not repointed in referring
tables (see :mod:`rillet.plans.cleaning_checks` for the reports on that).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.cleaning import (
    DEFAULT_OPTIONS,
    SPECS,
    CleanOptions,
    clean_table,
    report_row,
    stage_stats,
)
from rillet.sources.sinks import append_rows, log_failure, new_version_id, write_version

PROCEDURES = {
    "customers": "clean_customers",
    "orders": "clean_orders",
    "order_items": "clean_order_items",
    "products": "clean_products",
}


def _write_clean(
    df: DataFrame, table: str, target_root: str, now: dt.datetime, options: CleanOptions
) -> str:
    return write_version(clean_table(df, SPECS[table], now, options), f"{target_root}/{table}")


def clean_and_store(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    target_root: str,
    now: dt.datetime,
    error_log: str,
    options: CleanOptions = DEFAULT_OPTIONS,
) -> str:
    """Clean one table and commit it as a new version; returns the version path."""
    try:
        return _write_clean(df, table, target_root, now, options)
    except Exception as exc:
        log_failure(spark, error_log, exc, PROCEDURES[table], f"table {table}, whole table", now)
        raise


def run_cleaning(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    target_root: str,
    now: dt.datetime,
    run_log: str,
    error_log: str,
    options: CleanOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Clean every table in ``inputs`` (keyed 'customers', 'orders', ...) and report.

    Returns this run's report rows, also appended to ``run_log`` with the run
    id and time. ``rows_out`` is counted on the committed output, which for
    Parquet is a footer read.
    The stages are counted in a scan of their own: counts observed during the write
    would take rows twice where Spark repeats the tasks of a lost executor.
    """
    run_id = new_version_id("clean")
    table = None
    try:
        reports = None
        for table, df in inputs.items():
            path = _write_clean(df, table, target_root, now, options)
            rows_out = spark.read.parquet(path).count()
            row = report_row(
                stage_stats(df, SPECS[table], now, options), table, F.lit(rows_out)
            )
            reports = row if reports is None else reports.unionByName(row)
        report = reports.withColumns(
            {"run_id": F.lit(run_id), "run_at": F.lit(now).cast("timestamp_ntz")}
        )
        append_rows(report, run_log)
    except Exception as exc:
        log_failure(spark, error_log, exc, PROCEDURES.get(table, "clean_shop_tables"),
                    f"run {run_id}, table {table}", now)
        raise
    return (
        spark.read.parquet(run_log)
        .filter(F.col("run_id") == run_id)
        .drop("run_id", "run_at")
    )
