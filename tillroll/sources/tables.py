"""Versioned Parquet tables: each write is all or nothing for readers.

A table lives in ``<root>/<name>/``. Every write goes to a new version
folder whose name sorts after all earlier ones, through Spark's ordinary
file commit, which writes ``_SUCCESS`` only after every task's output is in
place. Readers take the newest version that has ``_SUCCESS``. So a write
that is stopped part way (a lost driver, a killed job) leaves a version
without the marker that no reader ever sees, and a rerun simply writes a
newer complete version: readers see the old contents or the new, never a
partial table, and nothing is written twice into one version.

Rows can also be added without rewriting the table. Each addition is a folder
of its own with the same marker, and belongs to the newest version written
before it. An addition has a name, and one already in place is not added
again, so a load that is stopped and rerun adds its rows once.

A table that is upserted again and again is written in key buckets. Each write
holds new versions of the buckets it touched, and readers take the newest
committed version of every bucket, so the others are neither read nor written.

Old versions are kept. Tables written through ``retention.TableStore`` can have them removed; for others that is left to
the storage's housekeeping.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version(root: str, name: str) -> str:
    """Path for the next version of a table."""
    return f"{table_path(root, name)}/{_new_version()}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding ``path`` (HDFS, object stores, local), and the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed(spark: SparkSession, root: str, name: str, kinds: str) -> list[str]:
    """Paths of a table's complete folders whose names start with one of ``kinds``, oldest first."""
    fs, base = file_system(spark, table_path(root, name))
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(base):
        folder = status.getPath()
        if (status.isDirectory() and folder.getName().startswith(tuple(kinds))
                and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, MARKER))):
            found.append(folder.toString())
    return sorted(found, key=lambda path: path.rsplit("/", 1)[1][1:])


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    return _committed(spark, root, name, "v")


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths that make up a table now: its newest committed version and what was added since."""
    parts = _committed(spark, root, name, "va")
    versions = [at for at, path in enumerate(parts) if path.rsplit("/", 1)[1].startswith("v")]
    return parts[versions[-1]:] if versions else parts


def table_buckets(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The newest committed folder of every key bucket of a table; empty if it is not written in buckets."""
    newest = {}
    for version in _committed(spark, root, name, "b"):
        fs, folder = file_system(spark, version)
        paths = [status.getPath() for status in fs.listStatus(folder) if status.isDirectory()]
        newest.update({path.getName().removeprefix("bucket="): path.toString() for path in paths})
    return newest


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """What a table holds now (newest buckets, or newest version with its additions), or None if never written."""
    parts = list(table_buckets(spark, root, name).values()) or table_parts(spark, root, name)
    return spark.read.parquet(*parts) if parts else None


def write_table(df: DataFrame, root: str, name: str, count_rows: bool = False) -> tuple[str, int | None]:
    """Write ``df`` as a new version of table ``name``; return its path and, if asked, its row count.

    The count is taken from the committed version itself (Parquet footers),
    so it reports what readers will see.
    """
    path = new_version(root, name)
    df.write.mode("errorifexists").parquet(path)
    if not count_rows:
        return path, None
    return path, df.sparkSession.read.parquet(path).count()


def write_buckets(df: DataFrame, root: str, name: str) -> str:
    """Write new versions of the buckets named in column ``bucket`` of ``df``; all others stay. Return the path."""
    path = f"{table_path(root, name)}/b{_new_version()[1:]}"
    df.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").mode("errorifexists").parquet(path)
    return path


def append_table(df: DataFrame, root: str, name: str, addition: str) -> str:
    """Add the rows of ``df`` to table ``name`` as the named ``addition``, once; return where they are."""
    for path in table_parts(df.sparkSession, root, name):
        if path.endswith(f"-{addition}"):
            return path
    path = f"{table_path(root, name)}/a{_new_version()[1:]}-{addition}"
    df.write.mode("errorifexists").parquet(path)
    return path
