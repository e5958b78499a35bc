"""Landed API payloads: classification, flattening and typed observations.

Bodies are read with ``from_json`` and a fixed schema, which streams the text
straight into ``array<struct<date, value>>`` (a truncated body gives no array,
never a partial one). Only when that finds no array is the body parsed again
as a VARIANT (``try_parse_json``): that rare path still reads an array whose
elements are not all objects (such elements get NULL fields), and tells
malformed text (NULL) from valid JSON without the field. Everything runs per
row inside the JVM; only the jobs that need one row per fetch or per key add
a shuffle.

Validity of an observation:

* the payload's ``http_status`` is NULL or 2xx and its body is a JSON object
  holding an ``observations`` array;
* ``date`` is a real date written ``yyyy-MM-dd``;
* ``value`` is a finite plain decimal number (no ``.``, ``NaN``, ``inf``,
  ``-``, ``n/a`` or empty text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.dates import parse_iso_date
from rillet.functions.numbers import parse_decimal

OBS = "__obs"
TYPED = "__typed"


def http_ok(status: Column) -> Column:
    """NULL or a 2xx status."""
    return status.isNull() | status.between(200, 299)


def element_date_text(element: Column) -> Column:
    return F.try_variant_get(element, "$.date", "string")


def element_value_text(element: Column) -> Column:
    return F.try_variant_get(element, "$.value", "string")


def element_valid(element: Column) -> Column:
    """True when an observation element (``struct<date, value>``) is valid."""
    return parse_iso_date(element.getField("date")).isNotNull() & parse_decimal(
        element.getField("value")
    ).isNotNull()


OBSERVATIONS_SCHEMA = "array<struct<observations: array<struct<date: string, value: string>>>>"


def _in_array(body: Column) -> Column:
    """The body as the only element of a JSON array, so text after its end makes it invalid."""
    return F.concat(F.lit("["), body, F.lit("]"))


def _valid_json(body: Column) -> Column:
    parsed = F.try_parse_json(_in_array(body))
    one = F.try_variant_get(parsed, "$[0]", "variant").isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.coalesce(one, F.lit(False))


def _variant_observations(body: Column) -> Column:
    arr = F.when(_valid_json(body), F.try_variant_get(F.try_parse_json(_in_array(body)), "$[0].observations", "array<variant>"))
    return F.transform(
        arr,
        lambda e: F.struct(element_date_text(e).alias("date"), element_value_text(e).alias("value")),
    )


def observations_array(body: Column) -> Column:
    """The body's observations as ``array<struct<date, value>>``, NULL when it has none.

    ``coalesce`` evaluates the variant fallback only for rows where the fast
    fixed-schema read found no array.
    """
    fast = F.from_json(_in_array(body), OBSERVATIONS_SCHEMA, {"allowSingleQuotes": "false"})
    # The lambda names the parsed array, so that it is not parsed for each use.
    only = F.get(F.transform(F.array(fast), lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0)))), F.lit(0))
    return F.coalesce(only.getField("observations"), _variant_observations(body))


def with_observations(payloads: DataFrame) -> DataFrame:
    """Add the body's observations array as ``__obs``."""
    return payloads.withColumn(OBS, observations_array(F.col("body")))


def usable(parsed: DataFrame) -> DataFrame:
    """Payloads with an acceptable status and an observations array."""
    return parsed.filter(http_ok(F.col("http_status")) & F.col(OBS).isNotNull())


def classified(payloads: DataFrame) -> DataFrame:
    """Per landed row: status, array length and valid element count (no shuffle).

    Status is the first rule that applies: ``http_error``, ``malformed``,
    ``missing_field``, ``empty``, ``no_valid_rows``, else ``ok``.
    """
    parsed = with_observations(payloads)
    obs = F.col(OBS)
    http_error = ~http_ok(F.col("http_status"))
    n_valid = F.size(F.filter(obs, element_valid))
    # A body with an array is valid JSON, so the second parse runs only for the rest.
    status = (
        F.when(http_error, F.lit("http_error"))
        .when(obs.isNotNull() & (F.size(obs) == 0), F.lit("empty"))
        .when(obs.isNotNull() & (n_valid == 0), F.lit("no_valid_rows"))
        .when(obs.isNotNull(), F.lit("ok"))
        .when(~_valid_json(F.col("body")), F.lit("malformed"))
        .otherwise(F.lit("missing_field"))
    )
    return parsed.select(
        "fetch_id",
        "series_id",
        "fetched_at",
        "http_status",
        status.alias("status"),
        F.when(~http_error & obs.isNotNull(), F.size(obs).cast("bigint")).alias("observations"),
        F.when(~http_error & obs.isNotNull(), n_valid.cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
        .alias("valid_rows"),
    )


def elements(payloads: DataFrame) -> DataFrame:
    """One row per observation element of a usable payload, fields as written.

    Columns: fetch_id, series_id, fetched_at, position (0-based), date_text,
    value_text. Copies of a landed row are not removed here.
    """
    # The outer form keeps the filter above the parsed array, so each body is parsed once.
    parsed = with_observations(payloads.filter(http_ok(F.col("http_status"))))
    exploded = parsed.select(
        "fetch_id", "series_id", "fetched_at", F.posexplode_outer(F.col(OBS)).alias("pos", "elem")
    ).filter(F.col("pos").isNotNull())
    return exploded.select(
        "fetch_id",
        "series_id",
        "fetched_at",
        F.col("pos").cast("bigint").alias("position"),
        F.col("elem.date").alias("date_text"),
        F.col("elem.value").alias("value_text"),
    )


def with_typed(payloads: DataFrame) -> DataFrame:
    """Replace the body by ``__typed``: its observations as ``struct<obs_date, value>``.

    A field that is not valid is NULL; a payload that is not usable has no array. Payloads that were read so before are returned as they are, so a job with
    several uses of them can keep this result and read each body once.
    """
    if TYPED in payloads.columns:
        return payloads

    def typed(element: Column) -> Column:
        return F.struct(
            parse_iso_date(element.getField("date")).alias("obs_date"),
            parse_decimal(element.getField("value")).alias("value"),
        )

    read = F.when(http_ok(F.col("http_status")), observations_array(F.col("body")))
    return payloads.select("fetch_id", "series_id", "fetched_at", F.transform(read, typed).alias(TYPED))


def observations(payloads: DataFrame) -> DataFrame:
    """Typed valid observations: fetch_id, series_id, obs_date, value, fetched_at, position.

    Copies of a landed row are not removed; callers that need one row per
    element drop duplicates on ``(fetch_id, position)``, and last-wins
    selections are unaffected by exact copies.
    """
    # The outer form keeps the filter above the parsed array, so each body is parsed once.
    exploded = with_typed(payloads).select(
        "fetch_id", "series_id", "fetched_at", F.posexplode_outer(TYPED).alias("pos", "elem")
    )
    typed = exploded.select(
        "fetch_id",
        "series_id",
        F.col("elem.obs_date").alias("obs_date"),
        F.col("elem.value").alias("value"),
        "fetched_at",
        F.col("pos").cast("bigint").alias("position"),
    )
    return typed.filter(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
