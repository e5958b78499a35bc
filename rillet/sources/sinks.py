"""Table sinks: versioned replace, append logs and the failure log.

A replaced table is a root folder of versions, ``<root>/v=<id>/``. A new
version is written beside the old ones and becomes current only when Spark's
output committer has written its ``_SUCCESS`` marker, so a failed or killed
write never replaces good data, readers never see half a table, and no
rename is needed (object stores have no atomic rename). Readers take the
newest committed version. Old versions are left in place for the operator's
retention policy; nothing here deletes data.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKAGE = Path(__file__).resolve().parents[1]
VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"

ERROR_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType(), False),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("error_time", T.TimestampNTZType(), False),
        T.StructField("procedure_name", T.StringType(), True),
        T.StructField("batch_info", T.StringType(), True),
        T.StructField("error_number", T.StringType(), True),
        T.StructField("error_line", T.IntegerType(), True),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, hroot = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of ``root``, or None."""
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def new_version_id(label: str = "") -> str:
    """A version id that sorts after every earlier one from this clock."""
    suffix = f"-{label}" if label else ""
    return f"{time.time_ns():020d}{suffix}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    label: str = "",
) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path.

    The version becomes current only once the write has committed.
    """
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version_id(label)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(
    spark: SparkSession, root: str, schema: T.StructType | None = None
) -> DataFrame:
    """The current version of the table at ``root``.

    With ``schema`` a table that has no version yet reads as empty; without
    it, a missing table raises.
    """
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first use)."""
    df.write.mode("append").parquet(path)


def _error_details(exc: BaseException) -> tuple[str, int | None]:
    """Error code, and the last line of this package that the error passed through."""
    if isinstance(exc, PySparkException):
        code = exc.getCondition() or type(exc).__name__
    else:
        code = type(exc).__name__
    frames = traceback.extract_tb(exc.__traceback__)
    own = [f for f in frames if Path(f.filename).is_relative_to(PACKAGE)]
    line = (own or frames)[-1].lineno if frames else None
    return code, line


def log_failure(
    spark: SparkSession,
    error_log: str,
    exc: BaseException,
    procedure: str,
    batch_info: str,
    now: dt.datetime | None = None,
) -> None:
    """Append one error-log row describing ``exc``."""
    code, line = _error_details(exc)
    row = (
        str(uuid.uuid4()),
        str(exc),
        now or dt.datetime.now(),
        procedure,
        batch_info,
        code,
        line,
    )
    append_rows(spark.createDataFrame([row], ERROR_LOG_SCHEMA), error_log)


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, under the session's shared checkpoint folder.

    The checkpoint folder comes from ``spark.checkpoint.dir``; a session
    without one is rejected rather than given a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return f"{base.rstrip('/')}/rillet/{label}-{new_version_id()}"
