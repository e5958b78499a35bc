"""Economic series: refresh of the long-form store from landed payloads.

The store holds one row per ``(series_id, obs_date)`` with the value and the
ordering columns of the payload it came from (``fetched_at``, ``position``).
Keeping those columns makes every refresh an idempotent "latest wins"
selection: a late or replayed payload never undoes a newer value, invalid or
missing observations never change a stored value, and nothing is deleted.

All selections are ``keep_first`` windows on ``(series_id, obs_date)``. The
key includes the date, so even the series fetched most often spreads over
many tasks; the group limit before the shuffle forwards one candidate per key
and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import is_whole, truncate_to_int32
from rillet.operators.broadcast import broadcast_if_small
from rillet.operators.dedupe import keep_first
from rillet.sources import payloads as P
from rillet.sources.tables import read_table

STORE_COLUMNS = ("series_id", "obs_date", "value", "fetched_at", "position")
KEY = ("series_id", "obs_date")

# Source priority on a full tie of (fetched_at, position): payload rows win.
_PAYLOAD, _STORED = 1, 0


def _key_cols() -> list[Column]:
    return [F.col(c) for c in KEY]


def _latest_first() -> list[Column]:
    return [
        F.col("fetched_at").desc_nulls_last(),
        F.col("position").desc_nulls_last(),
        F.col("fetch_id").desc_nulls_last(),
        F.col("__src").desc(),
    ]


def catalog_filter(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of series present in the catalog (exact ``series_id`` match)."""
    ids, _ = broadcast_if_small(catalog.select("series_id").distinct())
    return rows.join(ids, "series_id", "left_semi")


def valid_observations(payloads: DataFrame) -> DataFrame:
    """One row per valid observation element: copies of a landed row count once."""
    return P.observations(payloads).dropDuplicates(["fetch_id", "position"])


def latest_valid(payloads: DataFrame) -> DataFrame:
    """The last valid observation per series and date over all payloads.

    Greatest ``fetched_at``, then ``position``, then ``fetch_id``; a later
    repeat of a date inside one body wins.
    """
    obs = P.observations(payloads).withColumn("__src", F.lit(_PAYLOAD))
    return keep_first(obs, _key_cols(), _latest_first()).select(
        "fetch_id", "series_id", "obs_date", "value", "fetched_at", "position"
    )


def _with_stored(store: DataFrame, observations: DataFrame) -> DataFrame:
    fetch_id = F.col("fetch_id") if "fetch_id" in store.columns else F.lit(None).cast("bigint").alias("fetch_id")
    stored = store.select(*STORE_COLUMNS, fetch_id, F.lit(_STORED).alias("__src"))
    return stored.unionByName(observations.select(*STORE_COLUMNS, "fetch_id", F.lit(_PAYLOAD).alias("__src")))


def candidates(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    return _with_stored(store, catalog_filter(P.observations(payloads), catalog))


def upserted(store: DataFrame, observations: DataFrame) -> DataFrame:
    """The latest value per key of ``store`` and ``observations``, with the ``fetch_id`` it came from.

    A store that keeps ``fetch_id`` settles ties between fetches alike in whatever order they arrive.
    """
    winners = keep_first(_with_stored(store, observations), _key_cols(), _latest_first())
    return winners.select(*STORE_COLUMNS, "fetch_id")


def refresh_store(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """The store after upserting the valid observations of cataloged series.

    Per key the candidate with the greatest ``fetched_at``, then ``position``,
    then ``fetch_id`` wins; a payload beats a stored row on a full tie.
    """
    return upserted(store, catalog_filter(P.observations(payloads), catalog)).select(*STORE_COLUMNS)


def merge_source_wins(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keyed merge where this run's latest observation replaces the stored row unconditionally."""
    order = [
        F.col("__src").desc(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("position").desc_nulls_last(),
        F.col("fetch_id").desc_nulls_last(),
    ]
    winners = keep_first(candidates(store, payloads, catalog), _key_cols(), order)
    return winners.select(*STORE_COLUMNS)


def revisions(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored values that the refresh replaces by a different payload value.

    The latest payload candidate per key meets the stored row on the key;
    it wins when it is not older in ``(fetched_at, position)``.
    """
    latest = catalog_filter(latest_valid(payloads), catalog)
    old = store.select(
        *KEY,
        F.col("value").alias("old_value"),
        F.col("fetched_at").alias("old_fetched_at"),
        F.col("position").alias("old_position"),
    )
    joined = old.join(latest, list(KEY), "inner")
    newer = (F.col("fetched_at") > F.col("old_fetched_at")) | (
        (F.col("fetched_at") == F.col("old_fetched_at"))
        & (F.col("position") >= F.col("old_position"))
    )
    return joined.filter(newer & (F.col("value") != F.col("old_value"))).select(
        "series_id",
        "obs_date",
        "old_value",
        F.col("value").alias("new_value"),
        "old_fetched_at",
        F.col("fetched_at").alias("new_fetched_at"),
        "fetch_id",
    )


def latest_per_series(store: DataFrame) -> DataFrame:
    """Each series' most recent date, its value and how many dates it holds.

    A partial aggregate per series, so the busiest series is combined on the
    map side.
    """
    return store.groupBy("series_id").agg(
        F.max("obs_date").alias("obs_date"),
        F.max_by("value", "obs_date").alias("value"),
        F.count(F.lit(1)).alias("observations"),
    )


def _int_series(catalog: DataFrame) -> Column:
    return F.upper(F.col("value_type")) == F.lit("INT")


def typed_views(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows routed to their catalog table and metric, typed by value type."""
    routes, _ = broadcast_if_small(
        catalog.select("series_id", "target_table", "metric_column", "value_type")
    )
    is_float = F.upper(F.col("value_type")) == F.lit("FLOAT")
    is_int = _int_series(catalog)
    return store.join(routes, "series_id", "inner").select(
        "series_id",
        "target_table",
        "metric_column",
        "obs_date",
        F.when(is_float, F.col("value")).alias("float_value"),
        F.when(is_int, truncate_to_int32(F.col("value"))).alias("int_value"),
    )


def register_series_views(spark: SparkSession, store: DataFrame, catalog: DataFrame) -> list[str]:
    """Create one temporary view per catalog series, named by its target table.

    Each view has ``obs_date`` and the series' metric column, typed DOUBLE or
    INT. Only the catalog's routing rows pass through the driver.
    """
    views = typed_views(store, catalog)
    names = []
    for route in catalog.select("series_id", "target_table", "metric_column", "value_type").collect():
        is_int = (route.value_type or "").upper() == "INT"
        metric = F.col("int_value" if is_int else "float_value").alias(route.metric_column)
        views.filter(F.col("series_id") == route.series_id).select("obs_date", metric) \
            .createOrReplaceTempView(route.target_table)
        names.append(route.target_table)
    return names


def int_truncations(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid observations of INT series that lose a fraction or do not fit 32 bits."""
    int_ids, _ = broadcast_if_small(
        catalog.filter(_int_series(catalog)).select("series_id").distinct()
    )
    obs = valid_observations(payloads).join(int_ids, "series_id", "left_semi")
    int_value = truncate_to_int32(F.col("value"))
    return obs.filter(~is_whole(F.col("value")) | int_value.isNull()).select(
        "fetch_id", "position", "series_id", "obs_date", "value", int_value.alias("int_value")
    )


def uncataloged(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Landed series unknown to the catalog, with fetch counts and time span."""
    ids, _ = broadcast_if_small(catalog.select("series_id").distinct())
    return (
        payloads.select("series_id", "fetch_id", "fetched_at")
        .join(ids, "series_id", "left_anti")
        .groupBy("series_id")
        .agg(
            F.count_distinct("fetch_id").alias("payloads"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def payload_classes(payloads: DataFrame) -> DataFrame:
    """One status row per distinct fetch: the body is dropped before the shuffle."""
    return (
        P.classified(payloads)
        .dropDuplicates(["fetch_id"])
        .select("fetch_id", "series_id", "fetched_at", "status", "observations", "valid_rows")
    )


def status_by_series(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """One status row per catalog series: fetches, usable fetches, valid rows, status."""
    typed = F.col(P.TYPED)
    valid = F.filter(typed, lambda e: e.getField("obs_date").isNotNull() & e.getField("value").isNotNull())
    per_fetch = P.with_typed(payloads).select(
        "fetch_id",
        "series_id",
        F.when(typed.isNotNull(), F.size(valid)).alias("valid_rows"),
    ).dropDuplicates(["fetch_id"])
    per_series = per_fetch.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count("valid_rows").alias("usable_payloads"),
        F.sum("valid_rows").alias("valid_rows"),
    )
    counts = [
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("payloads", "usable_payloads", "valid_rows")
    ]
    joined = catalog.select("series_id").join(per_series, "series_id", "left").select(
        "series_id", *counts
    )
    status = (
        F.when(F.col("payloads") == 0, F.lit("no_payload"))
        .when(F.col("valid_rows") > 0, F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return joined.withColumn("status", status)


def late(payloads: DataFrame, store: DataFrame) -> DataFrame:
    """Usable payloads older than the newest stored value of their series."""
    newest = store.groupBy("series_id").agg(F.max("fetched_at").alias("store_fetched_at"))
    fetches = (
        P.usable(P.with_observations(payloads))
        .select("fetch_id", "series_id", "fetched_at")
        .dropDuplicates(["fetch_id"])
    )
    return fetches.join(newest, "series_id", "inner").filter(
        F.col("fetched_at") < F.col("store_fetched_at")
    ).select("fetch_id", "series_id", "fetched_at", "store_fetched_at")


def repeated_dates(payloads: DataFrame) -> DataFrame:
    """Date texts occurring in more than one element of one payload, and the winning value.

    Positions and values are gathered as sets, so landed copies are harmless and one
    shuffle is enough; a set holds elements of a single payload body at most.
    """
    elems = P.elements(payloads).filter(F.col("date_text").isNotNull())
    grouped = elems.groupBy("fetch_id", "date_text").agg(
        F.first("series_id").alias("series_id"),
        F.size(F.collect_set("position")).cast("bigint").alias("occurrences"),
        F.max_by("value_text", "position").alias("last_value_text"),
        (
            F.size(F.collect_set("value_text"))
            + F.max(F.col("value_text").isNull().cast("int"))
        ).cast("bigint").alias("distinct_values"),
    )
    return grouped.filter(F.col("occurrences") > 1).select(
        "fetch_id", "series_id", "date_text", "occurrences", "last_value_text", "distinct_values"
    )


def parsed_elements(payloads: DataFrame) -> DataFrame:
    """Raw text rows, one per element of a usable payload; copies of a fetch count once."""
    return P.elements(payloads).dropDuplicates(["fetch_id", "position"])


def database_tables(store: DataFrame, payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """The contents of every catalog target table after a source-wins merge.

    Tables start as the stored rows of their series. Per key the latest valid
    observation replaces or inserts; INT series are truncated toward zero, and
    a series with a staged value outside 32 bits fails as a whole, keeping
    its old rows.
    """
    routes, _ = broadcast_if_small(catalog.select("series_id", "target_table", "value_type"))
    staged = catalog_filter(latest_valid(payloads), catalog).join(routes, "series_id", "inner")
    is_int = F.upper(F.col("value_type")) == F.lit("INT")
    staged = staged.withColumn(
        "__int", F.when(is_int, truncate_to_int32(F.col("value")))
    ).withColumn("__bad", is_int & F.col("__int").isNull())
    failed = staged.filter(F.col("__bad")).select("series_id").distinct()
    good = staged.join(failed, "series_id", "left_anti").select(
        "series_id",
        "obs_date",
        F.when(is_int, F.col("__int").cast("double")).otherwise(F.col("value")).alias("value"),
        F.lit(_PAYLOAD).alias("__src"),
    )
    old = store.join(routes.select("series_id"), "series_id", "left_semi").select(
        "series_id", "obs_date", "value", F.lit(_STORED).alias("__src")
    )
    merged = keep_first(old.unionByName(good), _key_cols(), [F.col("__src").desc()])
    return merged.join(routes, "series_id", "inner").select("target_table", "obs_date", "value")


# --- runners over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "series_values"),
        read_table(spark, tables_dir, "payloads"),
        read_table(spark, tables_dir, "series_catalog"),
    )


def series_refresh_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series store after upserting every landed payload."""
    return refresh_store(*_inputs(spark, tables_dir))


def series_merge_source_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after an unconditional source-wins merge."""
    return merge_source_wins(*_inputs(spark, tables_dir))


def revised_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values revised by the landed payloads."""
    return revisions(*_inputs(spark, tables_dir))


def series_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' latest date and value after the refresh."""
    return latest_per_series(refresh_store(*_inputs(spark, tables_dir)))


def series_database_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of the per-series database tables after the merge."""
    return database_tables(*_inputs(spark, tables_dir))


def series_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows routed and typed per catalog series; also creates each series' own view."""
    store, catalog = (read_table(spark, tables_dir, t) for t in ("series_values", "series_catalog"))
    register_series_views(spark, store, catalog)
    return typed_views(store, catalog)


def series_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per catalog series."""
    return status_by_series(
        read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "series_catalog")
    )


def payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per distinct fetch."""
    return payload_classes(read_table(spark, tables_dir, "payloads"))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observation text rows of usable payloads."""
    return parsed_elements(read_table(spark, tables_dir, "payloads"))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid observations, one per element."""
    return valid_observations(read_table(spark, tables_dir, "payloads"))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid observation per series and date."""
    return latest_valid(read_table(spark, tables_dir, "payloads"))


def uncataloged_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed series that the catalog does not know."""
    return uncataloged(
        read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "series_catalog")
    )


def int_series_truncation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INT-series observations that do not load losslessly as integers."""
    return int_truncations(
        read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "series_catalog")
    )


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable payloads older than the store's newest value of their series."""
    return late(read_table(spark, tables_dir, "payloads"), read_table(spark, tables_dir, "series_values"))


def payload_repeated_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates repeated inside one payload and the value that wins."""
    return repeated_dates(read_table(spark, tables_dir, "payloads"))
