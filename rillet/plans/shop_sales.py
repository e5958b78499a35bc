"""Sales facts: cleaned order lines joined to their cleaned order and product.

Ids of customers, orders and products that cleaning removes as duplicates are replaced
by their survivors' before the next table is cleaned, so rows that differ only in such
ids merge. Maps and cleaned tables are written once; the joins then start from plain
scans, where Spark can split a busy customer or product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.dates import calendar_attributes
from rillet.operators.dedupe import survivor_map
from rillet.plans.cleaning import (
    CUSTOMERS, DEFAULT_OPTIONS, ORDER_ITEMS, ORDERS, PRODUCTS, CleanOptions, CleanSpec, clean_table, dedupe_columns, prepare,
)
from rillet.plans.cleaning_checks import RUN_TIME
from rillet.sources.shared_tables import SharedTables
from rillet.sources.sinks import write_version
from rillet.sources.tables import read_table

FACT_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_id", "order_date", "category", "quantity", "unit_price", "line_total")


def removed_ids(df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS) -> DataFrame:
    """``removed_id, kept_id``, one row for each id that cleaning removes as a duplicate."""
    keys, order = dedupe_columns(spec, options)
    pairs = survivor_map(prepare(df, spec, now, options), keys, order, spec.id_col)
    return pairs.groupBy("removed_id").agg(F.min("kept_id").alias("kept_id"))


def repointed(df: DataFrame, removed: DataFrame, id_col: str) -> DataFrame:
    """``df`` with removed ids in ``id_col`` replaced by their survivors'."""
    names = removed.select(F.col("removed_id").alias(id_col), "kept_id")
    return df.join(names, id_col, "left").withColumn(id_col, F.coalesce("kept_id", id_col)).select(*df.columns)


def load_sales(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, target_root: str, now: dt.datetime) -> tuple[str, str]:
    """Write the sales facts and the lines without a cleaned order or product.

    Returns the paths of the new versions of ``<target_root>/sales`` and
    ``<target_root>/quarantine``. The facts are committed last; a run that fails leaves
    the old ones current. Products that came without a SKU are all kept.
    """
    tables = SharedTables(items.sparkSession, "shop-sales")
    unkeyed = CleanOptions(dedupe_defaulted=False)
    orders = tables.write(repointed(orders, tables.write(removed_ids(customers, CUSTOMERS, now), "removed-customers"), "customer_id"), "orders")
    items = repointed(items, tables.write(removed_ids(products, PRODUCTS, now, unkeyed), "removed-products"), "product_id")
    items = repointed(items, tables.write(removed_ids(orders, ORDERS, now), "removed-orders"), "order_id")
    kept_orders = tables.write(clean_table(orders, ORDERS, now).select("order_id", "customer_id", "order_date", F.lit(True).alias("has_order")), "kept-orders")
    kept_products = tables.write(clean_table(products, PRODUCTS, now, unkeyed).select("product_id", "category", F.lit(True).alias("has_product")), "kept-products")
    lines = clean_table(items, ORDER_ITEMS, now).join(kept_orders, "order_id", "left").join(kept_products, "product_id", "left")
    lines = tables.write(lines.withColumn("matched", F.col("has_order").isNotNull() & F.col("has_product").isNotNull()), "lines")
    quarantine = write_version(lines.where("not matched").select(*ORDER_ITEMS.columns), f"{target_root}/quarantine")
    return write_version(lines.where("matched").select(*FACT_COLUMNS), f"{target_root}/sales"), quarantine


def category_margins(sales: DataFrame, products: DataFrame, undated: DataFrame) -> DataFrame:
    """Revenue, cost and margin of each product category and month of order.

    ``sales`` are sales facts, ``products`` the cleaned products with their ``cost``, of which
    0 is unknown. Lines of unknown cost count as ``uncosted_revenue`` and have no margin. Orders
    in ``undated`` (``order_id``) came without a date and count under a NULL month.
    """
    costs = products.select("product_id", F.nullif("cost", F.lit(0.0)).alias("unit_cost"))
    lines = sales.join(costs, "product_id", "left").join(undated.select("order_id", F.lit(True).alias("undated")), "order_id", "left")
    cost, month = F.col("quantity") * F.col("unit_cost"), calendar_attributes(F.to_date(F.when(F.col("undated").isNull(), F.col("order_date"))))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return lines.groupBy(F.trim("category").alias("category"), *[month[c].alias(c) for c in ("YearNumber", "MonthNumber")]).agg(
        total(F.col("line_total")).alias("revenue"),
        total(F.when(F.col("unit_cost").isNull(), F.col("line_total"))).alias("uncosted_revenue"),
        total(cost).alias("cost"),
        total(F.col("line_total") - cost).alias("margin"),
    )


def category_margin_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories earn money, by month, from newly loaded sales facts."""
    undated = read_table(spark, tables_dir, "shop_orders").where("order_date is null")
    products = clean_table(read_table(spark, tables_dir, "shop_products"), PRODUCTS, RUN_TIME, CleanOptions(dedupe_defaulted=False))
    return category_margins(shop_sales_load(spark, tables_dir), products, undated)


def shop_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales facts of the shop tables into a new folder and read them back."""
    customers, orders, items, products = (read_table(spark, tables_dir, f"shop_{t}") for t in ("customers", "orders", "order_items", "products"))
    root = SharedTables(spark, "shop-sales-load").root
    return spark.read.parquet(load_sales(customers, orders, items, products, root, RUN_TIME)[0])
