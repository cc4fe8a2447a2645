"""Shared pieces of the streaming jobs.

A streaming job keeps what it has seen in Spark's keyed streaming state: the newest row of
every key, or every distinct row once.  A micro-batch reads its own rows and the state of
their keys, so its work does not grow with the batches before it, and rows may arrive in any
order and more than once.  The maintained table is a view of that state.  It can be read at
any time and shows the last committed batch.

Progress and state live in the query's checkpoint folder, so a stopped job resumes after the
last committed batch.  State that is larger than the executors' memory needs the RocksDB
provider (``spark.sql.streaming.stateStore.providerClass``) from the first run on.
"""

from __future__ import annotations

import os

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.schemas import SCHEMAS


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of a Parquet table with its declared schema.

    The table is a folder that receives new files; a table stored as one local file
    is watched through its parent folder, restricted to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def update_state(rows: DataFrame, checkpoint: str) -> None:
    """Take everything available now into the state of ``rows``, then stop.

    ``rows`` is a stream with one keyed aggregation.
    """
    writer = rows.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def collect_distinct(rows: DataFrame, checkpoint: str) -> None:
    """Take everything available now into a state that holds each row of the stream once, then stop."""
    writer = rows.dropDuplicates().writeStream.outputMode("append").format("noop").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def append_rows(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Append everything available now to the Parquet table at ``path``, each row once, then stop."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_state(spark: SparkSession, checkpoint: str, schema: str, values: str | None = None) -> DataFrame:
    """The state behind ``checkpoint`` as a table with the columns of ``schema``.

    They are those of the key and the columns ``values`` of the aggregates, which Spark names
    after their functions: ``max``, or ``max.*`` for the fields of a greatest struct.  Before
    the first batch the table is empty.
    """
    empty = spark.createDataFrame([], schema)
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as err:
        if err.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return empty
    return state.select("key.*", *([f"value.{values}"] if values else [])).select(*empty.columns)
