"""Waits until the next order, against a curve worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans.repurchase import repurchase_curve


def test_open_waits_count_until_they_leave(spark):
    day = dt.date(2024, 1, 1)
    # a: waits of 10 and 20 days, then open for 30; b: open for 15; c: two orders on one day, open for 5.
    placed = [("a", 0), ("a", 10), ("a", 30), ("b", 45), ("c", 55), ("c", 55), (None, 3), ("d", None), ("e", 61)]
    rows = [(customer, None if at is None else day + dt.timedelta(at)) for customer, at in placed]
    orders = spark.createDataFrame(rows, "customer_id string, order_date date")
    got = repurchase_curve(orders, F.lit(day + dt.timedelta(60))).orderBy("days").collect()
    assert [(r.days, r.waiting, r.ordered) for r in got] == [(10, 4, 1), (20, 2, 1)]
    assert [r.repurchased_share for r in got] == pytest.approx([1 - 3 / 4, 1 - 3 / 4 * 1 / 2])


def test_no_orders_give_no_rows(spark):
    orders = spark.createDataFrame([], "customer_id string, order_date date")
    assert repurchase_curve(orders, F.lit("2024-01-01").cast("date")).count() == 0
