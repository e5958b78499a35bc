"""A table kept in parts, of which a run rewrites only those that its new rows touch.

A part is all rows with one value of a column, such as a series or a day:

* ``<root>/rows/v=<run>/<part column>=<value>/`` holds rows,
* ``<root>/v=<run>/`` holds one row per part, which names its current folder.

A run writes new folders for the touched parts beside the old ones and then commits
a new list of folders. One that fails before that changes nothing for readers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.sources.sinks import VERSION_PREFIX, read_current, write_version

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks for each core: Spark's default starts one for each folder, up to 10,000."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


class PartedTable:
    """The table at ``root``, which need not exist yet.

    ``schema`` includes the column ``part``, never null. Rows are written in ranges of
    ``part`` and ``spread_by``, so a part far larger than the rest is split over tasks.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: str, spread_by: str):
        self.spark, self.root, self.schema, self.part, self.spread_by = spark, root, schema, part, spread_by

    def folders(self) -> DataFrame:
        """Each part and the version that holds its current rows."""
        return read_current(self.spark, self.root, T.StructType([self.schema[self.part], T.StructField("version", T.StringType())]))

    def rows(self, folders: DataFrame | None = None) -> DataFrame:
        """The current rows, or those of the parts in ``folders`` alone.

        The names of the folders pass through Spark's driver, which lists the files of
        every table it reads anyway; as a filter on folders they keep others from being read.
        """
        found = (self.folders() if folders is None else folders).select("version", F.col(self.part).cast("string")).collect()
        if not found:
            return self.spark.createDataFrame([], self.schema)
        with listing_in_few_tasks(self.spark):
            stored = (
                self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("v", T.StringType())]))
                .option("basePath", f"{self.root}/rows")
                .parquet(*sorted({f"{self.root}/rows/{VERSION_PREFIX}{version}" for version, _ in found}))
            )
        place = F.concat(F.col("v"), F.lit("/"), F.col(self.part).cast("string"))
        # Nothing has replaced a part of the newest version, so a reader of all rows need not name those.
        newest = max(version for version, _ in found) if folders is None else None
        current = place.isin([f"{version}/{part}" for version, part in found if version != newest])
        return stored.where(current if newest is None else current | (F.col("v") == newest)).select(*self.schema.names)

    def upsert(self, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], label: str = "") -> str:
        """Replace the parts that ``incoming`` has rows for by ``merge(their stored rows, incoming)``.

        ``incoming`` is read twice, so a caller persists what takes long to compute. Returns
        the path of the new list of folders.
        """
        folders = self.folders()
        touched = incoming.select(self.part).distinct().persist(StorageLevel.DISK_ONLY)
        try:
            stored = self.rows(folders.join(touched, self.part, "left_semi"))
            rows = merge(stored, incoming).select(*self.schema.names)
            path = write_version(rows.repartitionByRange(self.part, self.spread_by), f"{self.root}/rows", [self.part], label)
            version = path.rsplit(VERSION_PREFIX, 1)[1]
            # The parts written are those touched, which saves listing and opening every new file.
            current = folders.join(touched, self.part, "left_anti").unionByName(touched.withColumn("version", F.lit(version)))
            return write_version(current.coalesce(1), self.root, label=label)
        finally:
            touched.unpersist()
