"""Reference SQL (DuckDB) for the cleaning jobs, used by the tests.

The four cleaners share one shape (gate, scrub, fill, deduplicate), so the
statements are assembled from a few text fragments; every constant below is
plain SQL over views named like the input tables, with the run time pinned
at 2027-01-01 00:00:00. Order cleaning at six significant digits has no
entry here: its rounding is tested against a Python computation instead.
"""

from __future__ import annotations

NOW_SQL = "TIMESTAMP '2027-01-01 00:00:00'"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

LETTERS_SPACE = "[^A-Za-z ]"
EMAIL = "[^A-Za-z0-9@._-]"
PHONE = "[^0-9 +()-]"
PRINTABLE = "[^ -~]"

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "address",
                    "city", "state", "zip", "created_at"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "order_total", "currency",
                 "shipping_address", "shipping_city", "shipping_state", "shipping_zip"]
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "sku", "quantity", "unit_price",
                "line_total"]
PRODUCT_COLUMNS = ["product_id", "sku", "product_name", "category", "price", "cost",
                   "is_active", "created_at"]

CUSTOMER_GATE = {"first_name": LETTERS_SPACE, "last_name": LETTERS_SPACE, "city": LETTERS_SPACE,
                 "state": LETTERS_SPACE, "email": EMAIL, "phone": PHONE}
ORDER_TEXT = ["status", "currency", "shipping_address", "shipping_city", "shipping_state",
              "shipping_zip"]
ORDER_GATE = {c: PRINTABLE for c in ORDER_TEXT}
ITEM_GATE = {"sku": PRINTABLE}
PRODUCT_GATE = {c: PRINTABLE for c in ["sku", "product_name", "category"]}


def _scrubbed(col: str, null_as_empty: bool) -> str:
    src = f"coalesce({col}, '')" if null_as_empty else col
    return f"trim(replace(replace(replace({src}, chr(9), ''), chr(10), ''), chr(13), ''), ' ')"


def _flag(col: str, cls: str) -> str:
    return f"coalesce(regexp_matches({col}, '{cls}'), false)"


def _ci(col: str) -> str:
    return f"lower(rtrim({col}, ' '))"


def _number(col: str) -> str:
    text = f"trim({col}, ' ')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({text}, '{DECIMAL_RE}') "
        f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END, 0.0)"
    )


def _scrub_ctes(table: str, gate: dict[str, str], scrub_cols: list[str], null_as_empty: bool,
                gate_all: bool = False) -> str:
    gated = "true" if gate_all else " OR ".join(_flag(c, p) for c, p in gate.items())
    news = ", ".join(f"{_scrubbed(c, null_as_empty)} AS n_{c}" for c in scrub_cols)
    diffs = " OR ".join(
        f"rtrim(coalesce(n_{c}, ''), ' ') <> rtrim(coalesce({c}, ''), ' ')" for c in scrub_cols
    )
    return (
        f"g AS (SELECT *, ({gated}) AS gated, {news} FROM {table}),\n"
        f"s AS (SELECT *, gated AND ({diffs}) AS changed FROM g)"
    )


def _after_scrub(columns: list[str], scrub_cols: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN changed THEN n_{c} ELSE {c} END AS {c}" if c in scrub_cols else c
        for c in columns
    )


def _clean_sql(table: str, columns: list[str], gate: dict[str, str], scrub_cols: list[str],
               null_as_empty: bool, fills: dict[str, str], keys: list[str], order: str,
               unkeyed: str | None = None, repair: str | None = None) -> str:
    filled = ", ".join(f"{fills[c]} AS {c}" if c in fills else c for c in columns)
    unkeyed_sql = f"CASE WHEN {unkeyed} THEN {columns[0]} END" if unkeyed else "NULL"
    final_cols = ", ".join(
        f"{repair} AS {c}" if repair and c == "line_total" else c for c in columns
    )
    return f"""
WITH {_scrub_ctes(table, gate, scrub_cols, null_as_empty)},
c AS (SELECT {_after_scrub(columns, scrub_cols)} FROM s),
f AS (SELECT {filled}, {unkeyed_sql} AS unkeyed FROM c),
x AS (SELECT {final_cols}, unkeyed FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)}, unkeyed ORDER BY {order}) AS rn
      FROM x)
SELECT {", ".join(columns)} FROM r WHERE rn = 1
"""


CUSTOMER_FILLS = {
    "first_name": "coalesce(first_name, 'Unknown')", "last_name": "coalesce(last_name, 'Unknown')",
    "city": "coalesce(city, 'Unknown')", "state": "coalesce(state, 'Unknown')",
    "email": "coalesce(email, 'noemail@example.com')", "phone": "coalesce(phone, 'N/A')",
    "address": "coalesce(address, 'N/A')", "zip": "coalesce(zip, '00000')",
    "created_at": f"coalesce(created_at, {NOW_SQL})",
}
ORDER_FILLS = {
    "order_total": "coalesce(order_total, 0.0)", "status": "coalesce(status, 'Unknown')",
    "shipping_city": "coalesce(shipping_city, 'Unknown')",
    "shipping_state": "coalesce(shipping_state, 'Unknown')",
    "currency": "coalesce(currency, 'USD')",
    "shipping_address": "coalesce(shipping_address, 'N/A')",
    "shipping_zip": "coalesce(shipping_zip, '00000')",
    "order_date": f"coalesce(order_date, {NOW_SQL})",
}
ITEM_FILLS = {
    "sku": "coalesce(sku, 'UNKNOWN')", "quantity": "coalesce(quantity, 0)",
    "unit_price": "coalesce(unit_price, 0.0)", "line_total": "coalesce(line_total, 0.0)",
}
PRODUCT_FILLS = {
    "sku": "coalesce(sku, 'UNKNOWN')", "product_name": "coalesce(product_name, 'Unnamed Product')",
    "category": "coalesce(category, 'Uncategorized')", "price": _number("price"),
    "cost": _number("cost"), "is_active": "coalesce(is_active, true)",
    "created_at": f"coalesce(created_at, {NOW_SQL})",
}

CLEAN_CUSTOMERS_SQL = _clean_sql(
    "shop_customers", CUSTOMER_COLUMNS, CUSTOMER_GATE,
    ["first_name", "last_name", "email", "phone", "city", "state"], False, CUSTOMER_FILLS,
    [_ci("first_name"), _ci("last_name"), _ci("email")], "created_at, customer_id",
)

CLEAN_ORDERS_EXACT_TOTAL_SQL = _clean_sql(
    "shop_orders", ORDER_COLUMNS, ORDER_GATE, ORDER_TEXT, True, ORDER_FILLS,
    ["customer_id", "date_trunc('millisecond', order_date)", "order_total"], "order_id",
)

CLEAN_ORDER_ITEMS_SQL = _clean_sql(
    "shop_order_items", ITEM_COLUMNS, ITEM_GATE, ["sku"], False, ITEM_FILLS,
    ["order_id", "product_id", _ci("sku")], "order_item_id",
    repair="CAST(quantity AS DOUBLE) * unit_price",
)

CLEAN_PRODUCTS_SQL = _clean_sql(
    "shop_products", PRODUCT_COLUMNS, PRODUCT_GATE, ["sku", "product_name", "category"], True,
    PRODUCT_FILLS, [_ci("sku")], "created_at, product_id",
)

CLEAN_PRODUCTS_KEEP_UNKEYED_SQL = _clean_sql(
    "shop_products", PRODUCT_COLUMNS, PRODUCT_GATE, ["sku", "product_name", "category"], True,
    PRODUCT_FILLS, [_ci("sku")], "created_at, product_id", unkeyed="sku IS NULL",
)


def _scrub_only_sql(table: str, id_col: str, gate: dict[str, str], scrub_cols: list[str],
                    null_as_empty: bool) -> str:
    return f"""
WITH {_scrub_ctes(table, gate, scrub_cols, null_as_empty)}
SELECT {id_col}, {_after_scrub(scrub_cols, scrub_cols)}, changed FROM s
"""


SCRUB_CUSTOMERS_SQL = _scrub_only_sql(
    "shop_customers", "customer_id", CUSTOMER_GATE,
    ["first_name", "last_name", "email", "phone", "city", "state"], False,
)
SCRUB_ORDERS_SQL = _scrub_only_sql("shop_orders", "order_id", ORDER_GATE, ORDER_TEXT, True)
SCRUB_PRODUCTS_SQL = _scrub_only_sql(
    "shop_products", "product_id", PRODUCT_GATE, ["sku", "product_name", "category"], True
)

COERCE_PRODUCT_PRICES_SQL = f"""
SELECT product_id, price AS price_text, {_number("price")} AS price,
       cost AS cost_text, {_number("cost")} AS cost
FROM shop_products
"""

FILL_CUSTOMER_DEFAULTS_SQL = f"""
SELECT {", ".join(f"{CUSTOMER_FILLS[c]} AS {c}" if c in CUSTOMER_FILLS else c
                  for c in CUSTOMER_COLUMNS)}
FROM shop_customers
"""

REPAIR_LINE_TOTALS_SQL = """
SELECT order_item_id, coalesce(line_total, 0.0) AS old_line_total,
       CAST(coalesce(quantity, 0) AS DOUBLE) * coalesce(unit_price, 0.0) AS line_total
FROM shop_order_items
WHERE coalesce(line_total, 0.0) <> CAST(coalesce(quantity, 0) AS DOUBLE) * coalesce(unit_price, 0.0)
"""

KEEP_FIRST_CUSTOMERS_SQL = f"""
SELECT {", ".join(CUSTOMER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {_ci("coalesce(first_name, '')")}, {_ci("coalesce(last_name, '')")},
                 {_ci("coalesce(email, '')")}
    ORDER BY coalesce(created_at, TIMESTAMP '1900-01-01 00:00:00'), customer_id) AS rn
  FROM shop_customers) WHERE rn = 1
"""

_CUSTOMER_GATED = " OR ".join(_flag(c, p) for c, p in CUSTOMER_GATE.items())

DIRTY_ROW_PREVIEW_SQL = f"""
SELECT {", ".join(CUSTOMER_COLUMNS)} FROM shop_customers
WHERE {_CUSTOMER_GATED}
ORDER BY customer_id LIMIT 500
"""


def _flagged_list(gate: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN {_flag(c, p)} THEN '{c}' END" for c, p in sorted(gate.items()))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


DIRTY_ROW_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{name}' AS table_name, {id_col} AS row_id, "
    f"{_flagged_list(gate)} AS flagged FROM {table}) WHERE len(flagged) > 0"
    for name, table, id_col, gate in [
        ("customers", "shop_customers", "customer_id", CUSTOMER_GATE),
        ("orders", "shop_orders", "order_id", ORDER_GATE),
        ("order_items", "shop_order_items", "order_item_id", ITEM_GATE),
        ("products", "shop_products", "product_id", PRODUCT_GATE),
    ]
)

DUPLICATE_CUSTOMER_MAP_SQL = CLEAN_CUSTOMERS_SQL.replace(
    f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM r WHERE rn = 1",
    "SELECT removed_id, kept_id FROM (SELECT customer_id AS removed_id, first_value(customer_id) "
    "OVER (PARTITION BY lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), "
    "lower(rtrim(email, ' ')), unkeyed ORDER BY created_at, customer_id) AS kept_id, rn FROM r) "
    "WHERE rn > 1",
)
