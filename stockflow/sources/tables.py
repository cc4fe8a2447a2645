"""Scans of the raw source tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.schemas import SCHEMAS


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the result is
    a plain lazy scan; callers select and filter as usual.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(root, name))


@dataclass
class Sources:
    """Lazy handles on the source tables of one root folder.

    Each attribute is a fresh scan; building two reports from one ``Sources`` lets
    Spark reuse identical scans and exchanges inside one plan.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
