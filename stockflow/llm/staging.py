"""Intermediate tables of one run, written to the cluster's shared folder.

Operators that read an expensive intermediate twice, or that loop, write it as
Parquet instead of caching it: a lost executor then costs the tasks it was running,
not the history of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.sinks import new_version, workspace


class Staging:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = workspace(spark, "staging", f"{job}-{new_version()}")
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.staged_path = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this object wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(stored.staged_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
