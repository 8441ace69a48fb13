"""How long customers wait before they order again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.current import CURRENT_TABLES_SQL


def repurchase_curve(orders: DataFrame, as_of: Column) -> DataFrame:
    """Per number of days after which someone ordered again: how many were still waiting, and the share back by then.

    Every day on which a customer ordered starts a wait, which ends on that
    customer's next order date or is still open at ``as_of``. Open waits count
    as waiting for as long as they have lasted and then leave the count, so
    recent customers neither raise nor lower the share (the Kaplan-Meier
    estimate). Orders without a customer or a date, or after ``as_of``, do not
    count.
    """
    days = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of)).select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = days.select("order_date", following.alias("next"))
    lengths = (waits.groupBy(F.date_diff(F.coalesce("next", as_of), "order_date").alias("days"))
               .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("ordered")))
    # One row per length in days, so these windows hold no more rows than the history has days.
    longest_first, shortest_first = Window.orderBy(F.col("days").desc()), Window.orderBy("days")
    counted = lengths.withColumn("waiting", F.sum("waits").over(longest_first))
    still_waiting = F.product(1 - F.col("ordered") / F.col("waiting")).over(shortest_first)
    return (counted.withColumn("repurchased_share", 1 - still_waiting).where(F.col("ordered") > 0)
            .select("days", "waiting", "ordered", "repurchased_share"))


# --- reference SQL -------------------------------------------------------------

REPURCHASE_CURVE_SQL = CURRENT_TABLES_SQL + """,
today AS (SELECT max(order_date) AS day FROM current_orders),
days AS (SELECT DISTINCT customer_id, order_date FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
waits AS (SELECT a.customer_id, a.order_date, min(b.order_date) AS next FROM days a
          LEFT JOIN days b ON a.customer_id = b.customer_id AND b.order_date > a.order_date GROUP BY ALL),
lengths AS (SELECT date_diff('day', order_date, coalesce(next, day)) AS n, next IS NOT NULL AS ended FROM waits, today),
steps AS (SELECT e.n, (SELECT count(*) FROM lengths l WHERE l.n >= e.n) AS waiting, count(*) AS ordered
          FROM lengths e WHERE ended GROUP BY e.n)
SELECT CAST(n AS INTEGER) AS days, CAST(waiting AS BIGINT) AS waiting, CAST(ordered AS BIGINT) AS ordered,
       1 - (SELECT product(1 - s.ordered / s.waiting) FROM steps s WHERE s.n <= steps.n) AS repurchased_share
FROM steps"""
