"""Access to the raw, cleaned and current retail tables of one landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.cleaning import LINEAGE, clean_table
from tillroll.operators.current import current_from_raw
from tillroll.session import checkpoint_root
from tillroll.sources.raw import read_raw
from tillroll.sources.tables import read_table


class RetailData:
    """Lazy views of a landing folder holding ``raw_<table>.parquet`` extracts.

    ``current(table, columns)`` builds the latest-version table from the raw
    rows each time it is called; pass only the columns a report reads so the
    scan and the merge shuffle carry nothing else.

    ``tables`` names a folder of current tables that a load has written
    (``current_<table>``, as by ``incremental_load``). Reports then read those
    and merge nothing; the versions found at first use stay in use, so all
    reports over one RetailData agree. Reports take it in place of a folder.

    ``database`` names a database that ``store_bucketed`` has filled. Orders and
    their lines lie together there, so reports join them without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: str | None = None, database: str | None = None):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.database = database
        self._written: dict[str, DataFrame] = {}
        checkpoint_root(spark)

    @classmethod
    def of(cls, spark: SparkSession, source: str | RetailData) -> RetailData:
        """``source`` itself, or the landing folder that it names."""
        return source if isinstance(source, RetailData) else cls(spark, source)

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)

    def clean(self, table: str) -> DataFrame:
        return clean_table(self.raw(table), table)

    def current(self, table: str, columns: list[str] | None = None, reuse: bool = False) -> DataFrame:
        """The current table; ``reuse`` pins it once with a reliable checkpoint.

        Pin a table a job reads more than once (a report plus its reporting
        date, or several aggregates of the same orders): the merge shuffle then
        runs once, and the pinned rows live in the shared checkpoint folder, so
        a lost executor costs no recomputation from the raw extracts.
        """
        if self.tables is not None or self.database is not None:
            return self._current_written(table, columns)
        df = current_from_raw(self.raw(table), table, columns)
        return df.checkpoint(eager=True) if reuse else df

    def _current_written(self, table: str, columns: list[str] | None) -> DataFrame:
        if table not in self._written:
            written = (read_table(self.spark, self.tables, f"current_{table}") if self.database is None
                       else self.spark.table(f"{self.database}.current_{table}"))
            if written is None:
                raise FileNotFoundError(f"no current_{table} has been written in {self.tables}")
            self._written[table] = written
        written = self._written[table]
        return written if columns is None else written.select(*dict.fromkeys([schemas.KEYS[table], *columns, *LINEAGE]))


BUCKET_KEYS = {"orders": "order_id", "order_items": "order_id", "customers": "customer_id", "products": "product_id", "reviews": "order_id"}


def store_bucketed(data: RetailData, database: str, buckets: int = 64) -> RetailData:
    """Store the current tables in an existing ``database``, bucketed by the key they are joined on, and return them.

    Orders, order lines and reviews are all bucketed by order, so joins and
    sums per order read them in place. Choose ``buckets`` so
    that one is some hundred MB. Tables that exist are not replaced: give each
    load a database of its own. Rows without a key share a bucket.
    """
    for table, key in BUCKET_KEYS.items():
        (data.current(table).repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .mode("errorifexists").saveAsTable(f"{database}.current_{table}"))
    return RetailData(data.spark, data.folder, database=database)
