"""Writers of report tables.

A published table is a folder of immutable versions::

    <root>/<name>/data/<version>/part-*.parquet           rows of one run, or
    <root>/<name>/data/<version>/_part=<value>/*.parquet  rows of one run by partition
    <root>/<name>/commits/<version>/part-*.json           one row, written after the data

A version becomes visible only when its commit row exists, and the commit row is
written by a second job that starts after the data job has committed.  Readers
therefore see either the previous complete version or the new complete one, never
a partly written table, and a run that stops half way leaves only an uncommitted
data folder that no reader follows.  Rerunning simply publishes a new version.

The commit row of a partitioned version lists the folder of every partition.  A run that
changes a few of them writes only these, and lists the others where an earlier version put
them.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMIT_SCHEMA = (
    "version string, row_count bigint, note string, schema string, "
    "parts array<struct<part: string, folder: string, row_count: bigint>>"
)


def workspace(spark: SparkSession, *parts: str) -> str:
    """Folder for tables written by jobs that were given no output folder.

    It lives under the shared ``spark.checkpoint.dir`` of the cluster.  Only a local
    session without that setting gets a fresh temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running report jobs")
        base = tempfile.mkdtemp(prefix="stockflow-")
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), "stockflow", *parts])


def new_version() -> str:
    """Sortable, unique version name: milliseconds since the epoch and a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/data/{version}"


def _commit(df: DataFrame, root: str, name: str, version: str, row_count: int, note: str, parts: list | None) -> None:
    row = (version, row_count, note, df.schema.json(), parts)
    commit = df.sparkSession.createDataFrame([row], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{name}/commits/{version}")


def publish(df: DataFrame, root: str, name: str, note: str = "") -> tuple[str, int]:
    """Write ``df`` as a new version of table ``name`` and make it visible atomically.

    Returns the version and the number of rows written.
    """
    version = new_version()
    data_path = version_path(root, name, version)
    df.write.mode("errorifexists").parquet(data_path)
    row_count = df.sparkSession.read.schema(df.schema).parquet(data_path).count()
    _commit(df, root, name, version, row_count, note, None)
    return version, row_count


@contextmanager
def _open_files(spark: SparkSession, count: int = 32) -> Iterator[None]:
    """Let each task write up to ``count`` partitions at once; only rows of further ones are sorted first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, count)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def publish_parts(
    df: DataFrame, root: str, name: str, part: Column, kept: Iterable[Row] = (), note: str = "", dealt: bool = False
) -> tuple[str, int]:
    """Publish a version made of the partitions of ``df`` and of ``kept`` ones, which are not written again.

    ``part`` names the partition of a row; it must be plain text such as a date, with few
    distinct values, since the commit row lists them all.  ``kept`` are entries of the
    ``parts`` of an earlier version with the same columns.  Spark sizes the files: large
    partitions are split over several tasks, small ones share one.  With ``dealt`` each
    task of ``df`` already holds few partitions, and nothing is shuffled.
    """
    version = new_version()
    data_path = version_path(root, name, version)
    rows = df.withColumn("_part", part)
    rows = rows if dealt else rows.hint("rebalance", "_part")
    with _open_files(df.sparkSession):
        rows.write.mode("errorifexists").partitionBy("_part").parquet(data_path)
    written = df.sparkSession.read.schema(StructType.fromJson(df.schema.jsonValue()).add("_part", "string")).parquet(data_path)
    parts = [(r["_part"], f"{version}/_part={r['_part']}", r["count"]) for r in written.groupBy("_part").count().collect()]
    parts = sorted([*parts, *((p.part, p.folder, p.row_count) for p in kept)])
    row_count = sum(rows for _, _, rows in parts)
    _commit(df, root, name, version, row_count, note, parts)
    return version, row_count


def published_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Committed versions of a table, one row each (version, row_count, note, schema, parts)."""
    path = f"{root.rstrip('/')}/{name}/commits"
    try:
        return spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
    except Exception as err:  # a table never published has no commits folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _COMMIT_SCHEMA)
        raise


def latest_version(spark: SparkSession, root: str, name: str) -> Row | None:
    """The newest committed version row of a table, or None."""
    rows = published_versions(spark, root, name).orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def read_version(spark: SparkSession, root: str, name: str, version: Row, parts: Iterable[Row] | None = None) -> DataFrame:
    """Rows of a committed version; with ``parts`` only those partitions of it."""
    schema = StructType.fromJson(json.loads(version.schema))
    if version.parts is None:
        return spark.read.schema(schema).parquet(version_path(root, name, version.version))
    folders = [version_path(root, name, p.folder) for p in (version.parts if parts is None else parts)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Rows of the newest committed version of a table, or None if it was never published."""
    latest = latest_version(spark, root, name)
    return None if latest is None else read_version(spark, root, name, latest)


def superseded_folders(spark: SparkSession, root: str, name: str, keep_versions: int = 1) -> DataFrame:
    """Data folders of committed versions that none of the newest ``keep_versions`` reads any more.

    The library never deletes published data; whoever owns the storage may remove these
    folders once no reader is left on an older version.
    """
    versions = published_versions(spark, root, name)
    newest = [r.version for r in versions.select("version").orderBy(F.col("version").desc()).limit(keep_versions).collect()]
    folders = versions.select("version", F.explode(F.coalesce(F.col("parts.folder"), F.array("version"))).alias("folder"))
    old = folders.where(~F.col("version").isin(newest)).select("folder").distinct()
    in_use = folders.where(F.col("version").isin(newest)).select("folder")
    return old.join(in_use, "folder", "left_anti").select(F.concat(F.lit(f"{root.rstrip('/')}/{name}/data/"), "folder").alias("folder"))


class RunFolders:
    """Intermediate tables of one run: written once, read several times, removed at its end."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a new folder and return the written table."""
        path = f"{self.root}/{name}/{new_version()}"
        df.write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete every folder that this object wrote; results that read them have to be stored before."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        while self._made:
            path = hadoop(self._made.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
