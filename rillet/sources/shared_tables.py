"""Intermediate tables in the folder that driver and executors share.

A stage that is read more than once is written as Parquet under the session's
``spark.checkpoint.dir``. That cuts lineage, survives lost executors and gives
later joins a plain scan to start from, so skewed keys can be split at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="rillet-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


class SharedTables:
    """Tables of one run, in a new folder of their own.

    Tables that a returned DataFrame still reads stay there; the folder can go
    when the application has ended.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._paths: dict[str, str] = {}
        self._given = 0

    def path(self, name: str) -> str:
        """A path in the run's folder that no earlier call has returned."""
        self._paths[name] = f"{self.root}/{self._given}-{name}"
        self._given += 1
        return self._paths[name]

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written files."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
