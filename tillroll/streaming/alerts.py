"""Alerts on customers who have stopped ordering, kept right while orders stream in.

The stream keeps the current orders and, per customer, the order dates that
no order followed in time, each with the date its alert falls due. Alerts are
those due by the reporting date: they come up as that date moves on, without
a new order of the customer. Late, re-dated or reassigned orders change what
is kept for the customers they had and have, which withdraws alerts or notes
a return; nothing is recomputed for anyone else.

Those customers are saved before any table changes and stay due until their
dates are written, so a batch replayed after a stop misses and repeats none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_table
from tillroll.operators.current import upsert_table
from tillroll.plans.common import as_of_date
from tillroll.plans.lapses import order_lapses
from tillroll.session import scratch_folder
from tillroll.sources.tables import read_table, table_buckets, write_buckets, write_table
from tillroll.streaming.upserts import base_of, raw_glob, raw_stream, run_stream

ORDERS = "current_orders"
LAPSES = "customer_lapses"
DUE = "customer_lapses_due"
LAPSE = "array<struct<last_order_date: date, alert_date: date, returned_on: date>>"


def _affected_customers(orders: DataFrame, state: str) -> DataFrame:
    """Customers of the given new versions of orders and of the versions stored so far, and those still due."""
    spark = orders.sparkSession
    affected = orders.select("customer_id")
    stored = read_table(spark, state, ORDERS)
    if stored is not None:
        affected = affected.unionByName(stored.join(orders.select("order_id"), "order_id", "left_semi").select("customer_id"))
    due = read_table(spark, state, DUE)
    if due is not None:
        affected = affected.unionByName(due)
    return affected.dropna().distinct()


def _update_lapses(due: DataFrame, state: str, months: int, buckets: int) -> None:
    """Find the lapses of the customers who are due again; only the key buckets that they fall into are rewritten.

    A customer left without any keeps an empty list, so that a bucket always has rows to replace its older version.
    """
    spark = due.sparkSession
    written = table_buckets(spark, state, LAPSES)
    if written:
        buckets = int(next(iter(written)).rsplit("-", 1)[1])
    bucket = F.concat(F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))
    # at most one row per bucket
    touched = [row.bucket for row in due.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    orders = read_table(spark, state, ORDERS).select("customer_id", "order_date")
    found = order_lapses(orders.join(due, "customer_id", "left_semi"), months)
    lists = found.groupBy("customer_id").agg(F.collect_list(F.struct("last_order_date", "alert_date", "returned_on")).alias("lapses"))
    fresh = due.join(lists, "customer_id", "left").select("customer_id", F.coalesce("lapses", F.array().cast(LAPSE)).alias("lapses"))
    paths = [written[b] for b in touched if b in written]
    if paths:
        fresh = fresh.unionByName(spark.read.parquet(*paths).join(due, "customer_id", "left_anti").select("customer_id", "lapses"))
    write_buckets(fresh.withColumn("bucket", bucket), state, LAPSES)


def churn_alerts(spark: SparkSession, state: str, as_of: str | dt.date | Column | None = None) -> DataFrame:
    """The alerts due by ``as_of`` (the latest order date by default), with the date of return where there is one.

    One row per customer and last order date before the silence. May be read
    at any time, also while the stream runs.
    """
    lapses, orders = read_table(spark, state, LAPSES), read_table(spark, state, ORDERS)
    if lapses is None:
        return spark.createDataFrame([], "customer_id string, last_order_date date, alert_date date, returned_on date")
    return lapses.select("customer_id", F.inline("lapses")).where(F.col("alert_date") <= as_of_date(orders, as_of))


def stream_churn_alerts(spark: SparkSession, source: str, state: str, months: int = 3, files_per_batch: int | None = None,
                        buckets: int = 16) -> DataFrame:
    """Stream raw order extracts from ``source`` and return the alerts once every file present has been processed.

    A customer is reported after ``months`` calendar months without an order.
    Progress is kept under ``state``, which belongs to one value of ``months``;
    call again for new files or after a stop. ``buckets`` holds for new tables;
    choose it so that one is some hundred MB.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = clean_table(batch, "orders").persist()
        try:
            write_table(_affected_customers(orders, state), state, DUE)
            due = read_table(spark, state, DUE)
            upsert_table(orders, state, ORDERS, "order_id", buckets)
            _update_lapses(due, state, months, buckets)
            write_table(due.limit(0), state, DUE)
        finally:
            orders.unpersist()

    run_stream(raw_stream(spark, source, "orders", files_per_batch, base_of(source)), state, handle)
    return churn_alerts(spark, state)


def stream_churn_alerts_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return stream_churn_alerts(spark, raw_glob(folder, "orders"), state or scratch_folder(spark, "stream-churn-alerts"))
