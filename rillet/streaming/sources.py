"""Streaming reads of landed tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.sinks import is_folder
from rillet.sources.tables import SCHEMAS, table_path


def table_landing(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """The folder in which the files of ``table`` land, and their glob if other tables share it.

    A table is a folder of files or, beside the other tables, one file.
    """
    path = table_path(tables_dir, table)
    return (path, None) if is_folder(spark, path) else (tables_dir, path.rsplit("/", 1)[1])


def table_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``landing_dir`` as rows of ``table``.

    ``file_glob`` restricts the files read (for a folder shared by several
    tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
