"""Stage-level views and data-quality checks around the shop-table cleaning.

Each function isolates one stage of :mod:`rillet.plans.cleaning` or reports
a side effect of it (removed duplicates, rows left pointing at removed keys).
The runners at the end read the shop tables from a folder and pin the run
time, so that repeated runs give the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import number_or_zero
from rillet.functions.text import ci_key
from rillet.operators.broadcast import broadcast_if_small
from rillet.operators.components import connected_components, hub_ties
from rillet.operators.dedupe import keep_first, survivor_map
from rillet.plans.cleaning import (
    CUSTOMERS,
    DEFAULT_OPTIONS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SCRUBBED,
    SPECS,
    CleanOptions,
    CleanSpec,
    clean_table,
    cleaning_report,
    dedupe_columns,
    fill_stage,
    gate_columns,
    gate_flag,
    prepare,
    scrub_stage,
)
from rillet.sources.shared_tables import SharedTables
from rillet.sources.tables import read_table

# The run time pinned for the reporting runners, so reruns agree.
RUN_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)

SHOP_TABLES = {
    "customers": "shop_customers",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "products": "shop_products",
}

# Rows shown by the stewards' preview of gated customers.
PREVIEW_ROWS = 500


def dirty_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the shop tables with a flagged column, naming the flagged columns."""
    out = None
    for name, df in tables.items():
        spec = SPECS[name]
        part = df.select(
            F.lit(name).alias("table_name"),
            F.col(spec.id_col).alias("row_id"),
            gate_columns(spec).alias("flagged"),
        ).filter(F.size("flagged") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def gated_preview(customers: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The gated customer rows with the lowest ids, raw (a top-k report)."""
    return (
        customers.filter(gate_flag(CUSTOMERS))
        .orderBy(F.col("customer_id").asc())
        .limit(rows)
        .select(*CUSTOMERS.columns)
    )


def scrub_only(df: DataFrame, spec: CleanSpec, options: CleanOptions = DEFAULT_OPTIONS) -> DataFrame:
    """The scrub stage alone: id, the scrubbed columns and whether the row changed."""
    return scrub_stage(df, spec, options).select(
        spec.id_col, *spec.scrub_columns, F.col(SCRUBBED).alias("changed")
    )


def coerce_prices(products: DataFrame) -> DataFrame:
    """Imported price and cost text next to the doubles read from them."""
    return products.select(
        "product_id",
        F.col("price").alias("price_text"),
        number_or_zero(F.col("price")).alias("price"),
        F.col("cost").alias("cost_text"),
        number_or_zero(F.col("cost")).alias("cost"),
    )


def defaults_only(customers: DataFrame, now: dt.datetime) -> DataFrame:
    """The default stage alone on raw customer rows."""
    return fill_stage(customers, CUSTOMERS, now).select(*CUSTOMERS.columns)


def line_total_repairs(items: DataFrame) -> DataFrame:
    """Order lines whose stored total differs from quantity times unit price.

    NULL quantity reads as 0 and NULL price or total as 0.0.
    """
    old = F.coalesce(F.col("line_total"), F.lit(0.0))
    product = F.coalesce(F.col("quantity"), F.lit(0)).cast("double") * F.coalesce(
        F.col("unit_price"), F.lit(0.0)
    )
    return items.select(
        "order_item_id", old.alias("old_line_total"), product.alias("line_total")
    ).filter(F.col("old_line_total") != F.col("line_total"))


def keep_first_raw_customers(customers: DataFrame) -> DataFrame:
    """Deduplication alone on raw customers: earliest record per name and e-mail.

    NULL reads as '' in the key and a NULL ``created_at`` as 1900-01-01.
    """
    keys = [ci_key(F.coalesce(F.col(c), F.lit(""))) for c in ("first_name", "last_name", "email")]
    order = [
        F.coalesce(F.col("created_at"), F.lit("1900-01-01").cast("timestamp_ntz")),
        F.col("customer_id"),
    ]
    return keep_first(customers, keys, order).select(*CUSTOMERS.columns)


def duplicate_map(customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Each customer id that cleaning removes, with the id of its survivor."""
    prepared = prepare(customers, CUSTOMERS, now)
    keys, order = dedupe_columns(CUSTOMERS)
    return survivor_map(prepared, keys, order, "customer_id").select("removed_id", "kept_id")


def near_duplicates(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders removed as duplicates although their total differs from the survivor's."""
    prepared = prepare(orders, ORDERS, now)
    keys, order = dedupe_columns(ORDERS)
    pairs = survivor_map(prepared, keys, order, "order_id", extra=("order_total",))
    return pairs.filter(F.col("removed_order_total") != F.col("kept_order_total")).select(
        F.col("removed_id").alias("removed_order_id"),
        F.col("kept_id").alias("kept_order_id"),
        F.col("removed_order_total").alias("removed_total"),
        F.col("kept_order_total").alias("kept_total"),
    )


def orphaned_order_rows(orders: DataFrame, customers: DataFrame, now: dt.datetime) -> DataFrame:
    """Cleaned orders whose customer is NULL, unknown or removed as a duplicate.

    Customers are reduced to one status row per raw id (kept or removed), so
    the orders meet a single equi-join on ``customer_id``.
    """
    clean_orders = clean_table(orders, ORDERS, now).select("order_id", "customer_id")
    kept_ids = clean_table(customers, CUSTOMERS, now).select(
        "customer_id", F.lit(True).alias("kept")
    )
    status = customers.select("customer_id").join(kept_ids, "customer_id", "left")
    # Salts spread the orders of one busy customer, and those without a customer, over several tasks.
    salts = 16
    status = status.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    clean_orders = clean_orders.withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(salts)).cast("int"))
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("kept").isNull() & F.col("known").isNull(), F.lit("unknown_customer"))
        .when(F.col("kept").isNull(), F.lit("removed_duplicate"))
    )
    return (
        clean_orders.join(
            status.select("customer_id", "salt", "kept", F.lit(True).alias("known")), ["customer_id", "salt"], "left"
        )
        .select("order_id", "customer_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def orphaned_item_rows(
    items: DataFrame, orders: DataFrame, products: DataFrame, now: dt.datetime
) -> DataFrame:
    """Cleaned order lines whose order or product is NULL, missing or removed."""
    clean_items = clean_table(items, ORDER_ITEMS, now).select(
        "order_item_id", "order_id", "product_id"
    )
    order_ids = clean_table(orders, ORDERS, now).select(
        "order_id", F.lit(True).alias("__order_found")
    )
    product_ids = clean_table(products, PRODUCTS, now).select(
        "product_id", F.lit(True).alias("__product_found")
    )
    # Cleaned products cannot outnumber the raw table, so the raw size bounds the broadcast.
    _, products_small = broadcast_if_small(products.select("product_id"))
    if products_small:
        product_ids = F.broadcast(product_ids)
    joined = clean_items.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    return (
        joined.select(
            "order_item_id",
            "order_id",
            "product_id",
            F.col("__order_found").isNull().alias("missing_order"),
            F.col("__product_found").isNull().alias("missing_product"),
        )
        .filter(F.col("missing_order") | F.col("missing_product"))
    )


def survivor_estimates(
    tables: dict[str, DataFrame], now: dt.datetime, relative_error: float = 0.01
) -> DataFrame:
    """Estimated rows each cleaner keeps: the distinct deduplication keys, by HyperLogLog++.

    One scan per table and a map-side sketch; no shuffle of rows. With the
    default ``relative_error`` of 1%, a 5% error is five standard deviations.
    """
    out = None
    for name, df in tables.items():
        spec = SPECS[name]
        keys, _ = dedupe_columns(spec)
        parts = [F.coalesce(k.cast("string"), F.lit("\u0000")) for k in keys[:-1]]
        key_text = F.concat_ws("\u0001", *parts)
        part = prepare(df, spec, now).agg(
            F.approx_count_distinct(key_text, rsd=relative_error).cast("double").alias(
                "estimated_rows"
            )
        ).select(F.lit(name).alias("table_name"), "estimated_rows")
        out = part if out is None else out.unionByName(part)
    return out


def order_summary(customers: DataFrame, orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Order count and total spend of each cleaned customer.

    Orders of removed duplicates are repointed to the survivor before they are
    cleaned, so an order recorded under two copies of a customer counts once.
    """
    survivors = duplicate_map(customers, now).select(F.col("removed_id").alias("customer_id"), "kept_id")
    repointed = orders.join(survivors, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")
    ).select(*orders.columns)
    spent = clean_table(repointed, ORDERS, now).groupBy("customer_id").agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("total_spend")
    )
    return clean_table(customers, CUSTOMERS, now).select("customer_id").join(spent, "customer_id", "left").select(
        "customer_id", F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers grouped into identities linked through a shared e-mail or phone.

    E-mails link when equal after lower-casing and removing tabs, LF, CR and
    spaces (and non-empty); phones when their digits are equal and number at
    least 7. Links chain: clusters are connected components, labelled by
    their least customer id.
    """
    email = F.lower(F.translate(F.col("email"), "\t\n\r ", ""))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    edges = customers.select(
        F.col("customer_id").alias("node"),
        F.explode(
            F.array(
                F.when(email != F.lit(""), F.concat(F.lit("e:"), email)),
                F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)),
            )
        ).alias("link"),
    ).filter(F.col("link").isNotNull())
    tables = SharedTables(customers.sparkSession, "identity-clusters")
    found = connected_components(hub_ties(edges), tables)
    return customers.join(found, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id")
    )


# --- runners over a folder of tables -------------------------------------------------


def _shop(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOP_TABLES[name])


def _all_shop(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _shop(spark, tables_dir, name) for name in SHOP_TABLES}


def _clean_stored(
    spark: SparkSession, tables_dir: str, table: str, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Clean one shop table as a job: commit it under a fresh run folder and read it back."""
    from rillet.plans.cleaning_run import clean_and_store
    from rillet.sources.sinks import scratch_root

    root = scratch_root(spark, f"clean-{table}")
    path = clean_and_store(
        spark, _shop(spark, tables_dir, table), table, f"{root}/tables", RUN_TIME,
        error_log=f"{root}/error_log", options=options,
    )
    return spark.read.schema(_cleaned_schema(table)).parquet(path)


def _cleaned_schema(table: str):
    from pyspark.sql import types as T

    from rillet.sources.tables import SCHEMAS

    base = SCHEMAS[SHOP_TABLES[table]]
    if table == "products":
        return T.StructType(
            [T.StructField(f.name, T.DoubleType(), True) if f.name in ("price", "cost") else f
             for f in base.fields]
        )
    return base


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customers, committed as a new table version."""
    return _clean_stored(spark, tables_dir, "customers")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders, totals compared at six significant digits."""
    return _clean_stored(spark, tables_dir, "orders")


def clean_orders_exact_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders, totals compared exactly."""
    return _clean_stored(spark, tables_dir, "orders", CleanOptions(exact_total=True))


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order lines with recomputed totals."""
    return _clean_stored(spark, tables_dir, "order_items")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products, the earliest kept per SKU."""
    return _clean_stored(spark, tables_dir, "products")


def clean_products_keep_unkeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned products keeping every product that arrived without a SKU."""
    return _clean_stored(spark, tables_dir, "products", CleanOptions(dedupe_defaulted=False))


def clean_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run over all four shop tables; returns its report rows.

    Writes the cleaned tables, the run log and (on failure) the error log
    under a fresh run folder.
    """
    from rillet.plans.cleaning_run import run_cleaning
    from rillet.sources.sinks import scratch_root

    root = scratch_root(spark, "clean-shop-tables")
    return run_cleaning(
        spark, _all_shop(spark, tables_dir), f"{root}/tables", RUN_TIME,
        run_log=f"{root}/run_log", error_log=f"{root}/error_log",
    )


def clean_shop_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report row per shop table of what each cleaning stage did."""
    out = None
    for name, df in _all_shop(spark, tables_dir).items():
        part = cleaning_report(df, SPECS[name], RUN_TIME)
        out = part if out is None else out.unionByName(part)
    return out


def dirty_row_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged rows of the four shop tables."""
    return dirty_rows(_all_shop(spark, tables_dir))


def dirty_row_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first gated customer rows by id, raw."""
    return gated_preview(_shop(spark, tables_dir, "customers"))


def scrub_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer scrub stage alone."""
    return scrub_only(_shop(spark, tables_dir, "customers"), CUSTOMERS)


def scrub_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order scrub stage alone."""
    return scrub_only(_shop(spark, tables_dir, "orders"), ORDERS)


def scrub_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product scrub stage alone."""
    return scrub_only(_shop(spark, tables_dir, "products"), PRODUCTS)


def coerce_product_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product price and cost text read as doubles."""
    return coerce_prices(_shop(spark, tables_dir, "products"))


def fill_customer_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer NULLs replaced by placeholders and the run time."""
    return defaults_only(_shop(spark, tables_dir, "customers"), RUN_TIME)


def repair_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose stored total is wrong, with the repaired total."""
    return line_total_repairs(_shop(spark, tables_dir, "order_items"))


def keep_first_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customers deduplicated by name and e-mail."""
    return keep_first_raw_customers(_shop(spark, tables_dir, "customers"))


def duplicate_customer_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed customer ids mapped to their survivors."""
    return duplicate_map(_shop(spark, tables_dir, "customers"), RUN_TIME)


def near_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders merged although their totals differ."""
    return near_duplicates(_shop(spark, tables_dir, "orders"), RUN_TIME)


def orphaned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders left without a cleaned customer."""
    return orphaned_order_rows(
        _shop(spark, tables_dir, "orders"), _shop(spark, tables_dir, "customers"), RUN_TIME
    )


def orphaned_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order lines left without a cleaned order or product."""
    return orphaned_item_rows(
        _shop(spark, tables_dir, "order_items"),
        _shop(spark, tables_dir, "orders"),
        _shop(spark, tables_dir, "products"),
        RUN_TIME,
    )


def estimated_dedupe_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated row counts the four cleaners keep."""
    return survivor_estimates(_all_shop(spark, tables_dir), RUN_TIME)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer identities linked through e-mail or phone."""
    return identity_clusters(_shop(spark, tables_dir, "customers"))



def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and spend per cleaned customer."""
    return order_summary(_shop(spark, tables_dir, "customers"), _shop(spark, tables_dir, "orders"), RUN_TIME)
