"""Customers who stop ordering for months, and when they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.current import CURRENT_TABLES_SQL


def first_day_beyond(day: Column, months: int) -> Column:
    """The first date that still lies after ``day`` when moved back by ``months`` calendar months.

    Moving back ends on the last day of a shorter month, so it is the day
    after ``day``, ``months`` later; where that month has no such day, it is
    the first of the month after.
    """
    following = F.date_add(day, 1)
    later = F.add_months(following, months)
    return F.when(F.dayofmonth(later) < F.dayofmonth(following), F.date_add(later, 1)).otherwise(later)


def order_lapses(orders: DataFrame, months: int = 3) -> DataFrame:
    """Per customer and order date that no order followed in time: the alert date, and the date of the next order if any.

    Alert dates may lie in the future. Orders without a customer or a date do
    not count. A customer's orders are reduced to distinct dates before they
    are put in order, so a guest login with most of all orders is a few
    thousand rows.
    """
    days = orders.select("customer_id", F.col("order_date").alias("last_order_date")).dropna().distinct()
    following = F.lead("last_order_date").over(Window.partitionBy("customer_id").orderBy("last_order_date"))
    found = days.select("customer_id", "last_order_date", first_day_beyond(F.col("last_order_date"), months).alias("alert_date"),
                        following.alias("returned_on"))
    return found.where("returned_on is null or returned_on > alert_date")


# --- reference SQL -------------------------------------------------------------

CHURN_ALERTS_SQL = CURRENT_TABLES_SQL + """,
days AS (SELECT DISTINCT customer_id, order_date FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
silences AS (
  SELECT customer_id, order_date AS last_order_date,
         order_date + CAST(list_min(list_filter(range(80, 100), lambda x: order_date + CAST(x AS INTEGER) - INTERVAL 3 MONTH > order_date)) AS INTEGER) AS alert_date,
         lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on
  FROM days)
SELECT customer_id, last_order_date, alert_date, returned_on FROM silences
WHERE alert_date <= (SELECT max(order_date) FROM current_orders) AND (returned_on IS NULL OR returned_on > alert_date)"""
