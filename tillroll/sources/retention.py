"""Tables that are replaced again and again without filling the storage.

A ``TableStore`` writes versions as ``write_table`` does and remembers them.
Versions that it wrote, that a newer one has replaced and that nobody reads
can then be removed, as can what its own stopped writes left behind. It never
touches folders that it did not write itself.

Readers in any process say what they read by a file under ``_readers``. A
version to be removed is first marked as retired, then checked for readers; a
reader first leaves its file, then checks for the mark. So whichever comes
second sees the other, and no version goes while it is read. A reader that
died without closing keeps its version until its file is removed by hand.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import committed_versions, file_system, new_version, table_path

READERS = "_readers"
RETIRED = "_retired"


def _touch(spark: SparkSession, path: str) -> None:
    fs, file = file_system(spark, path)
    fs.create(file, True).close()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, file = file_system(spark, path)
    return fs.exists(file)


def stored_versions(spark: SparkSession, root: str, name: str) -> int:
    """Versions of a table that take up storage, complete or not."""
    fs, folder = file_system(spark, table_path(root, name))
    return sum(status.getPath().getName().startswith("v") for status in fs.listStatus(folder)) if fs.exists(folder) else 0


class TableReader:
    """The newest version of a table at the time of opening; it stays readable until ``close``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        while True:
            versions = committed_versions(spark, root, name)
            if not versions:
                raise FileNotFoundError(f"{name} has not been written in {root}")
            self._version = versions[-1]
            self._sign = f"{table_path(root, name)}/{READERS}/{self._version.rsplit('/', 1)[1]}/{uuid.uuid4().hex}"
            _touch(spark, self._sign)
            if _exists(spark, self._version) and not _exists(spark, f"{self._version}/{RETIRED}"):
                break
            self.close()
        self.rows: DataFrame = spark.read.parquet(self._version)

    def close(self) -> None:
        fs, sign = file_system(self._spark, self._sign)
        fs.delete(sign, False)

    def __enter__(self) -> TableReader:
        return self

    def __exit__(self, *_) -> None:
        self.close()


class TableStore:
    """Writes tables under ``root`` and removes those of its own versions that have been replaced."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: dict[str, set[str]] = {}
        self._writing: set[str] = set()
        self._lock = threading.Lock()

    def write(self, df: DataFrame, name: str) -> str:
        """Replace what table ``name`` holds with the rows of ``df``; return the new version's path."""
        path = new_version(self.root, name)
        with self._lock:
            self._written.setdefault(name, set()).add(path)
            self._writing.add(path)
        try:
            df.write.mode("errorifexists").parquet(path)
        finally:
            with self._lock:
                self._writing.discard(path)
        return path

    def open(self, name: str) -> TableReader:
        return TableReader(self.spark, self.root, name)

    def remove_replaced(self, name: str) -> int:
        """Remove this store's versions of ``name`` that are neither current nor read nor being written; return how many."""
        # Later versions may have been committed meanwhile; the newest one seen here is spared all the same.
        with self._lock:
            idle = self._written.get(name, set()) - self._writing
        current = [path.rsplit("/", 1)[1] for path in committed_versions(self.spark, self.root, name)][-1:]
        removed = 0
        for path in sorted(idle):
            if path.rsplit("/", 1)[1] not in current and self._retire(path, name):
                with self._lock:
                    self._written[name].discard(path)
                removed += 1
        return removed

    def _retire(self, path: str, name: str) -> bool:
        fs, folder = file_system(self.spark, path)
        if not fs.exists(folder):
            return True
        _touch(self.spark, f"{path}/{RETIRED}")
        _, readers = file_system(self.spark, f"{table_path(self.root, name)}/{READERS}/{folder.getName()}")
        if fs.exists(readers) and len(fs.listStatus(readers)):
            fs.delete(file_system(self.spark, f"{path}/{RETIRED}")[1], False)
            return False
        return fs.delete(folder, True)
