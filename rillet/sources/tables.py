"""Fixed schemas for the input tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable when a
file is empty or a column is all NULL, and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()
_DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "series_catalog": _struct(
        ("series_id", _S), ("subject", _S), ("target_table", _S), ("metric_column", _S),
        ("value_type", _S), ("frequency", _S), ("refresh_at", _S),
    ),
    "payloads": _struct(
        ("fetch_id", _L), ("series_id", _S), ("fetched_at", _TS), ("http_status", _I), ("body", _S),
    ),
    "series_values": _struct(
        ("series_id", _S), ("obs_date", _DT), ("value", _D), ("fetched_at", _TS), ("position", _L),
    ),
    "shop_customers": _struct(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("phone", _S),
        ("address", _S), ("city", _S), ("state", _S), ("zip", _S), ("created_at", _TS),
    ),
    "shop_orders": _struct(
        ("order_id", _L), ("customer_id", _L), ("order_date", _TS), ("status", _S),
        ("order_total", _D), ("currency", _S), ("shipping_address", _S), ("shipping_city", _S),
        ("shipping_state", _S), ("shipping_zip", _S),
    ),
    "shop_order_items": _struct(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("sku", _S),
        ("quantity", _I), ("unit_price", _D), ("line_total", _D),
    ),
    "shop_products": _struct(
        ("product_id", _L), ("sku", _S), ("product_name", _S), ("category", _S), ("price", _S),
        ("cost", _S), ("is_active", T.BooleanType()), ("created_at", _TS),
    ),
    "businesses": _struct(
        ("business", _S), ("year_founded", _I), ("category_code", _S), ("country_code", _S),
    ),
    "new_businesses": _struct(
        ("business", _S), ("year_founded", _I), ("category_code", _S), ("country_code", _S),
    ),
    "countries": _struct(("country_code", _S), ("country", _S), ("continent", _S)),
    "categories": _struct(("category_code", _S), ("category", _S)),
    "patients": _struct(
        ("Patient_ID", _L), ("Age", _I), ("Gender", _S), ("Region", _S),
        ("Preexisting_Condition", _S), ("Date_of_Infection", _DT), ("COVID_Strain", _S),
        ("Symptoms", _S), ("Severity", _S), ("Hospitalized", _S), ("Hospital_Admission_Date", _DT),
        ("Hospital_Discharge_Date", _DT), ("ICU_Admission", _S), ("Ventilator_Support", _S),
        ("Recovered", _S), ("Date_of_Recovery", _DT), ("Reinfection", _S),
        ("Date_of_Reinfection", _DT), ("Vaccination_Status", _S), ("Vaccine_Type", _S),
        ("Doses_Received", _I), ("Date_of_Last_Dose", _DT), ("Long_COVID_Symptoms", _S),
        ("Occupation", _S), ("Smoking_Status", _S), ("BMI", _D),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [read_table(spark, tables_dir, name) for name in names]
