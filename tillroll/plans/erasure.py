"""Erases customers from the stored tables for good.

Their rows in the customer table go. Their orders and reviews stay, without
the customer's id, so that revenue and ratings do not change. Erased ids are
kept as SHA-256 digests in a table of their own, which every later load
consults: extracts that still hold an erased customer bring nothing back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import clean_text, normalize_identifier
from tillroll.operators.cleaning import clean_table
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.operators.joins import join_spread
from tillroll.plans.common import as_of_date
from tillroll.plans.warehouse import RetailData
from tillroll.session import scratch_folder
from tillroll.sources.retention import TableStore, stored_versions
from tillroll.sources.tables import read_table

ERASED = "erased_customers"
TABLES = ("customers", "orders", "reviews")
REPORT = "table_name string, rows_deleted long, rows_changed long, rows_left long"


def _digest(customer_id: str) -> Column:
    return F.sha2(F.col(customer_id), 256)


def _without_erased(rows: DataFrame, table: str, erased: DataFrame | None) -> DataFrame:
    """Stored or pinned rows with erased customers removed from customers, and their ids from all other tables."""
    if erased is None:
        return rows
    marked = join_spread(rows.withColumn("_digest", _digest("customer_id")), erased.select(F.col("digest").alias("_digest"), F.lit(True).alias("_erased")),
                         "_digest", "left")
    if table == "customers":
        return marked.where("_erased is null").select(rows.columns)
    return marked.withColumn("customer_id", F.when(F.col("_erased").isNull(), F.col("customer_id"))).select(rows.columns)


def load_table(store: TableStore, raw: DataFrame, table: str) -> None:
    """Clean raw extracts and write them as the new version of ``table``, leaving out whoever has been erased."""
    store.write(_without_erased(clean_table(raw, table), table, read_table(store.spark, store.root, ERASED)), table)
    store.remove_replaced(table)


def _sizes(store: TableStore, table: str) -> tuple[int, int]:
    """Rows of a table, and those of them with a customer."""
    return tuple(read_table(store.spark, store.root, table).agg(F.count(F.lit(1)), F.count("customer_id")).first())


def erase_customers(store: TableStore, customer_ids: DataFrame) -> DataFrame:
    """Erase the customers in column ``customer_id`` from all stored tables and their older versions.

    Ids are compared as cleaned ('007' is '7'); null and unknown ones change
    nothing. Returns per table the rows deleted, changed and left. The ids are
    recorded first, so after a stop the same store can simply erase again. If an older
    version has to stay, because someone reads it or another store wrote it,
    the erasure is not complete and an error says which table is concerned.
    """
    spark = store.spark
    ids = customer_ids.select(normalize_identifier(clean_text(F.col("customer_id").cast("string"))).alias("customer_id")).dropna()
    digests = ids.select(_digest("customer_id").alias("digest"))
    known = read_table(spark, store.root, ERASED)
    store.write((digests if known is None else digests.unionByName(known)).distinct(), ERASED)
    store.remove_replaced(ERASED)
    erased = read_table(spark, store.root, ERASED)

    report, kept = [], []
    for table in TABLES:
        rows, named = _sizes(store, table)
        store.write(_without_erased(read_table(spark, store.root, table), table, erased), table)
        store.remove_replaced(table)
        rows_left, named_left = _sizes(store, table)
        report.append((table, rows - rows_left, 0 if table == "customers" else named - named_left, rows_left))
        if stored_versions(spark, store.root, table) > 1:
            kept.append(table)
    if kept:
        raise RuntimeError(f"older versions with erased customers are still stored, as they are being read or were written elsewhere: {', '.join(kept)}")
    return spark.createDataFrame(report, REPORT)


def inactive_customers(orders: DataFrame, as_of: Column, months: int = 36) -> DataFrame:
    """Customers of current orders whose last order is before ``as_of`` minus ``months`` months."""
    last = orders.where("customer_id is not null").groupBy("customer_id").agg(F.max("order_date").alias("last"))
    return last.where(F.col("last") < F.add_months(as_of, -months)).select("customer_id")


def erase_inactive_customers(spark: SparkSession, folder: str, target: str | None = None, months: int = 36) -> DataFrame:
    """Load customers, orders and reviews into ``target`` and erase who has not ordered for ``months`` months."""
    data = RetailData(spark, folder)
    store = TableStore(spark, target or scratch_folder(spark, "erasure"))
    for table in TABLES:
        load_table(store, data.raw(table), table)
    orders = data.current("orders", ["customer_id", "order_date"], reuse=True)
    return erase_customers(store, inactive_customers(orders, as_of_date(orders, None), months))


def erase_inactive_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return erase_inactive_customers(spark, folder)


# --- reference SQL -------------------------------------------------------------

ERASE_INACTIVE_CUSTOMERS_SQL = CURRENT_TABLES_SQL + """,
listed AS (SELECT customer_id FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
           HAVING max(order_date) < (SELECT max(order_date) FROM current_orders) - INTERVAL 36 MONTH),
marked AS (SELECT 'customers' AS table_name, customer_id IN (FROM listed) AS hit FROM clean_customers
           UNION ALL SELECT 'orders', customer_id IN (FROM listed) FROM clean_orders
           UNION ALL SELECT 'reviews', customer_id IN (FROM listed) FROM clean_reviews)
SELECT table_name, count(*) FILTER (WHERE hit AND table_name = 'customers') AS rows_deleted,
       count(*) FILTER (WHERE hit AND table_name != 'customers') AS rows_changed,
       count(*) FILTER (WHERE hit IS NOT TRUE OR table_name != 'customers') AS rows_left
FROM marked GROUP BY table_name"""
