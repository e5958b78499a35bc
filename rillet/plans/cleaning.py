"""Declarative cleaning of the shop tables.

Each table is described by a :class:`CleanSpec`; :func:`clean_table` runs its
stages in order, all as column expressions over one scan plus one shuffle for
deduplication:

1. **gate** – a row is gated when a listed column holds a character outside
   that column's allowed class (NULL never gates);
2. **scrub** – in gated rows the listed columns lose tabs, LF and CR, then
   outer spaces; the new values replace the old only when some column then
   differs other than by trailing spaces. Tables with ``null_as_empty`` read
   NULL as ``''`` here, so a rewritten row's NULLs become ``''``;
3. **numbers** – numeric columns: NULL becomes 0; text columns are read as
   plain decimal numbers, anything unreadable becoming 0.0;
4. **defaults** – NULLs become fixed placeholders or the run time ``now``;
5. **repair** – a derived column is recomputed on every row;
6. **deduplicate** – the first row per key is kept (see ``keep_first``).

The stage order matters: deduplication sees scrubbed and defaulted values.
Deleting a duplicate does not repoint rows of other tables that refer to it;
:mod:`rillet.plans.cleaning_checks` reports such rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.numbers import number_or_zero, significant_digits_key
from rillet.functions.text import (
    OUTSIDE_EMAIL,
    OUTSIDE_LETTERS_SPACE,
    OUTSIDE_PHONE,
    OUTSIDE_PRINTABLE_ASCII,
    any_of,
    ci_key,
    differs_beyond_trailing_spaces,
    outside_class,
    scrub,
)
from rillet.operators.dedupe import keep_first

NOW = object()  # marks a default that takes the run time

GATED = "__gated"
SCRUBBED = "__scrubbed"
DEFAULTED = "__defaulted"
REPAIRED = "__repaired"
UNKEYED = "__unkeyed"
FLAGS = (GATED, SCRUBBED, DEFAULTED, REPAIRED, UNKEYED)


@dataclass(frozen=True)
class CleanSpec:
    """How one table is cleaned.

    ``dedupe_keys`` pairs a column with how it is compared: ``ci`` (ignoring
    case and trailing spaces), ``exact``, ``millis`` (a timestamp to the
    millisecond) or ``sig6`` (a double at six significant digits).
    """

    table_name: str
    id_col: str
    columns: tuple[str, ...]
    gate: dict[str, str]
    scrub_columns: tuple[str, ...]
    null_as_empty: bool
    zero_numbers: dict[str, str] = field(default_factory=dict)
    text_numbers: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    repair_total: tuple[str, str, str] | None = None
    dedupe_keys: tuple[tuple[str, str], ...] = ()
    dedupe_order: tuple[str, ...] = ()


CUSTOMERS = CleanSpec(
    table_name="customers",
    id_col="customer_id",
    columns=("customer_id", "first_name", "last_name", "email", "phone", "address", "city",
             "state", "zip", "created_at"),
    gate={
        "first_name": OUTSIDE_LETTERS_SPACE,
        "last_name": OUTSIDE_LETTERS_SPACE,
        "city": OUTSIDE_LETTERS_SPACE,
        "state": OUTSIDE_LETTERS_SPACE,
        "email": OUTSIDE_EMAIL,
        "phone": OUTSIDE_PHONE,
    },
    scrub_columns=("first_name", "last_name", "email", "phone", "city", "state"),
    null_as_empty=False,
    defaults={
        "first_name": "Unknown", "last_name": "Unknown", "city": "Unknown", "state": "Unknown",
        "email": "noemail@example.com", "phone": "N/A", "address": "N/A", "zip": "00000",
        "created_at": NOW,
    },
    dedupe_keys=(("first_name", "ci"), ("last_name", "ci"), ("email", "ci")),
    dedupe_order=("created_at", "customer_id"),
)

_ORDER_TEXT = ("status", "currency", "shipping_address", "shipping_city", "shipping_state",
               "shipping_zip")

ORDERS = CleanSpec(
    table_name="orders",
    id_col="order_id",
    columns=("order_id", "customer_id", "order_date", "status", "order_total", "currency",
             "shipping_address", "shipping_city", "shipping_state", "shipping_zip"),
    gate={c: OUTSIDE_PRINTABLE_ASCII for c in _ORDER_TEXT},
    scrub_columns=_ORDER_TEXT,
    null_as_empty=True,
    zero_numbers={"order_total": "double"},
    defaults={
        "status": "Unknown", "shipping_city": "Unknown", "shipping_state": "Unknown",
        "currency": "USD", "shipping_address": "N/A", "shipping_zip": "00000", "order_date": NOW,
    },
    dedupe_keys=(("customer_id", "exact"), ("order_date", "millis"), ("order_total", "sig6")),
    dedupe_order=("order_id",),
)

ORDER_ITEMS = CleanSpec(
    table_name="order_items",
    id_col="order_item_id",
    columns=("order_item_id", "order_id", "product_id", "sku", "quantity", "unit_price",
             "line_total"),
    gate={"sku": OUTSIDE_PRINTABLE_ASCII},
    scrub_columns=("sku",),
    null_as_empty=False,
    zero_numbers={"quantity": "int", "unit_price": "double", "line_total": "double"},
    defaults={"sku": "UNKNOWN"},
    repair_total=("line_total", "quantity", "unit_price"),
    dedupe_keys=(("order_id", "exact"), ("product_id", "exact"), ("sku", "ci")),
    dedupe_order=("order_item_id",),
)

PRODUCTS = CleanSpec(
    table_name="products",
    id_col="product_id",
    columns=("product_id", "sku", "product_name", "category", "price", "cost", "is_active",
             "created_at"),
    gate={c: OUTSIDE_PRINTABLE_ASCII for c in ("sku", "product_name", "category")},
    scrub_columns=("sku", "product_name", "category"),
    null_as_empty=True,
    text_numbers=("price", "cost"),
    defaults={
        "sku": "UNKNOWN", "product_name": "Unnamed Product", "category": "Uncategorized",
        "is_active": True, "created_at": NOW,
    },
    dedupe_keys=(("sku", "ci"),),
    dedupe_order=("created_at", "product_id"),
)

SPECS = {spec.table_name: spec for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS)}


@dataclass(frozen=True)
class CleanOptions:
    """Switches for behaviour that the default cleaning reproduces as found.

    * ``gate`` – False scrubs every row, not only gated ones;
    * ``preserve_nulls`` – a rewritten row keeps its NULLs instead of ``''``;
    * ``exact_total`` – order totals compare exactly, not at six digits;
    * ``dedupe_defaulted`` – False keeps every row whose whole key was NULL
      before the defaults instead of collapsing them into one;
    * ``case_sensitive`` – text keys compare with case.
    """

    gate: bool = True
    preserve_nulls: bool = False
    exact_total: bool = False
    dedupe_defaulted: bool = True
    case_sensitive: bool = False


DEFAULT_OPTIONS = CleanOptions()


def _now_literal(now: dt.datetime) -> Column:
    # Text, as a datetime literal would shift with the session time zone.
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def gate_flag(spec: CleanSpec) -> Column:
    """True when some gated column of the row holds a disallowed character."""
    return any_of([outside_class(F.col(c), pattern) for c, pattern in spec.gate.items()])


def gate_columns(spec: CleanSpec) -> Column:
    """The names of the row's flagged columns, ascending, as an array."""
    flags = [F.when(outside_class(F.col(c), p), F.lit(c)) for c, p in sorted(spec.gate.items())]
    return F.array_compact(F.array(*flags))


def scrub_stage(df: DataFrame, spec: CleanSpec, options: CleanOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Gate and scrub; adds the ``__gated`` and ``__scrubbed`` flags."""
    gated = gate_flag(spec) if options.gate else F.lit(True)
    new = {}
    for c in spec.scrub_columns:
        value = scrub(F.col(c), null_as_empty=spec.null_as_empty)
        if options.preserve_nulls and spec.null_as_empty:
            value = F.when(F.col(c).isNotNull(), value)
        new[c] = value
    changed = gated & any_of(
        [differs_beyond_trailing_spaces(new[c], F.col(c)) for c in spec.scrub_columns]
    )
    flagged = df.withColumns({GATED: gated, SCRUBBED: changed})
    return flagged.withColumns(
        {c: F.when(F.col(SCRUBBED), new[c]).otherwise(F.col(c)) for c in spec.scrub_columns}
    )


def _key_source_columns(spec: CleanSpec) -> list[str]:
    return [c for c, _ in spec.dedupe_keys]


def fill_stage(
    df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Numbers, defaults and repair; adds the ``__defaulted``, ``__repaired`` and
    ``__unkeyed`` columns."""
    now_lit = _now_literal(now)
    filled_cols = list(spec.zero_numbers) + list(spec.text_numbers) + list(spec.defaults)
    defaulted = sum(
        (F.col(c).isNull().cast("int") for c in filled_cols), F.lit(0)
    )
    if options.dedupe_defaulted:
        unkeyed = F.lit(None).cast("bigint")
    else:
        all_null = ~any_of([F.col(c).isNotNull() for c in _key_source_columns(spec)])
        unkeyed = F.when(all_null, F.col(spec.id_col))
    out = df.withColumns({DEFAULTED: defaulted, UNKEYED: unkeyed})
    updates: dict[str, Column] = {}
    for c, kind in spec.zero_numbers.items():
        zero = F.lit(0) if kind == "int" else F.lit(0.0)
        updates[c] = F.coalesce(F.col(c), zero.cast(kind))
    for c in spec.text_numbers:
        updates[c] = number_or_zero(F.col(c))
    for c, value in spec.defaults.items():
        updates[c] = F.coalesce(F.col(c), now_lit if value is NOW else F.lit(value))
    out = out.withColumns(updates)
    if spec.repair_total:
        total, qty, price = spec.repair_total
        product = F.col(qty).cast("double") * F.col(price)
        out = out.withColumns({REPAIRED: F.col(total) != product}).withColumn(total, product)
    else:
        out = out.withColumn(REPAIRED, F.lit(False))
    return out


def prepare(
    df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Every stage before deduplication, with the flag columns kept for reporting."""
    staged = fill_stage(scrub_stage(df, spec, options), spec, now, options)
    return staged.select(*spec.columns, *FLAGS)


def dedupe_columns(
    spec: CleanSpec, options: CleanOptions = DEFAULT_OPTIONS
) -> tuple[list[Column], list[Column]]:
    """The deduplication key and order of a prepared table."""
    keys: list[Column] = []
    for c, kind in spec.dedupe_keys:
        col = F.col(c)
        if kind == "ci":
            keys.append(F.rtrim(col) if options.case_sensitive else ci_key(col))
        elif kind == "millis":
            # Taking off the rest keeps the wall-clock time; date_trunc would go through the session time zone.
            below = F.extract(F.lit("SECOND"), col) % F.lit(Decimal("0.001"))
            keys.append(col - F.make_dt_interval(secs=below))
        elif kind == "sig6":
            keys.append(col if options.exact_total else significant_digits_key(col, 6))
        else:
            keys.append(col)
    keys.append(F.col(UNKEYED))
    order = [F.col(c).asc_nulls_first() for c in spec.dedupe_order]
    return keys, order


def dedupe_stage(
    prepared: DataFrame, spec: CleanSpec, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Keep the first row per deduplication key."""
    keys, order = dedupe_columns(spec, options)
    return keep_first(prepared, keys, order)


def clean_table(
    df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Run every stage of ``spec`` over ``df``; returns the cleaned rows."""
    return dedupe_stage(prepare(df, spec, now, options), spec, options).select(*spec.columns)


REPORT_METRICS = ("rows_in", "rows_gated", "rows_scrubbed", "values_defaulted",
                  "totals_repaired")


def stage_stats(
    df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """One row of per-stage counts over ``df`` (a map-side partial aggregate, no shuffle of rows)."""
    prepared = prepare(df, spec, now, options)
    return prepared.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(GATED)).alias("rows_gated"),
        F.count_if(F.col(SCRUBBED)).alias("rows_scrubbed"),
        F.coalesce(F.sum(F.col(DEFAULTED)), F.lit(0)).cast("bigint").alias("values_defaulted"),
        F.count_if(F.col(REPAIRED)).alias("totals_repaired"),
    )


def report_row(stats: DataFrame, table_name: str, rows_out: Column) -> DataFrame:
    """Shape stage counts and the surviving row count into a report row."""
    return stats.select(
        F.lit(table_name).alias("table_name"),
        *REPORT_METRICS[:5],
        (F.col("rows_in") - rows_out).cast("bigint").alias("rows_deleted"),
        rows_out.cast("bigint").alias("rows_out"),
    )


def cleaning_report(
    df: DataFrame, spec: CleanSpec, now: dt.datetime, options: CleanOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """One report row of what each stage did to ``df``.

    Both inputs of the report are single-row aggregates (partial on the map
    side); they are combined by a union and a sum, not a join.
    """
    stats = stage_stats(df, spec, now, options).withColumn("rows_out", F.lit(0).cast("bigint"))
    kept = dedupe_stage(prepare(df, spec, now, options), spec, options).agg(
        *[F.lit(0).cast("bigint").alias(c) for c in REPORT_METRICS],
        F.count(F.lit(1)).alias("rows_out"),
    )
    summed = stats.unionByName(kept).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in (*REPORT_METRICS, "rows_out")]
    )
    return report_row(summed, spec.table_name, F.col("rows_out"))
