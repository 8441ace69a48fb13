"""The dashboard's summary table: sales by month, country and category, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.operators.joins import join_spread
from tillroll.plans.common import line_revenue, money, month_of


def _sums() -> list:
    return [F.sum(c).alias(c) for c in ("units", "revenue")]


def sales_cube(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per subset of (month, country, category) and combination of its values, the grand total included.

    Counts of orders and buyers do not add up over categories, so they come
    from two tables of one row per buyer and month: one split by category, one
    whole. An order is one row before it reaches either, so orders are counted
    without a distinct count, and customers join after that, when a busy or an
    unknown account is a few rows. ``items`` is read twice: pass a pinned or
    stored table. Lines without a current order do not count.
    """
    lines = items.select("order_id", "product_id", F.col("quantity").alias("units"), line_revenue().alias("revenue"))
    headers = orders.select("order_id", "customer_id", month_of("order_date").alias("month"))
    baskets = (join_spread(lines, products.select("product_id", "category"), "product_id", "left")
               .groupBy("order_id", "category").agg(*_sums()).join(headers, "order_id").checkpoint())
    split = baskets.groupBy("customer_id", "month", "category").agg(F.count(F.lit(1)).alias("orders"), *_sums())
    whole = (baskets.groupBy("order_id", "customer_id", "month").agg(*_sums())
             .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), *_sums())
             .withColumn("category", F.lit(None).cast("string")))

    def levels(buyers: DataFrame, by_category: bool) -> DataFrame:
        located = join_spread(buyers.checkpoint(), customers.select("customer_id", "country"), "customer_id", "left")
        month, country, category = (F.col(c) for c in ("month", "country", "category"))
        always = ["category"] if by_category else []
        # a customer is one row here, per month or for all time, so customers are counted as rows
        ever = located.groupBy("customer_id", "country", *always).agg(F.sum("orders").alias("orders"), *_sums())
        found = []
        for people, months in ((located, ["month"]), (ever, [])):
            by_country = (people.groupBy(*months, "country", *always)
                          .agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("buyers"), *_sums()))
            # and has one country, so countries add up
            kept = [F.col(c) for c in (*months, *always)]
            totals = (by_country.groupingSets([[*kept, country], kept], *kept, country)
                      .agg((F.grouping("country") == 0).alias("by_country"), F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"),
                           F.sum("units").cast("long").alias("units"), money(F.sum("revenue")).alias("line_revenue")))
            found.append(totals.select(
                F.lit(bool(months)).alias("by_month"), "by_country", F.lit(by_category).alias("by_category"),
                (month if months else F.lit(None).cast("date")).alias("month"), "country",
                (category if by_category else F.lit(None).cast("string")).alias("category"), "orders", "buyers", "units", "line_revenue"))
        return found[0].unionByName(found[1])

    # Without any line there is no total either.
    return levels(split, True).unionByName(levels(whole, False)).where("orders > 0")


# --- reference SQL -------------------------------------------------------------

SALES_CUBE_SQL = CURRENT_TABLES_SQL + """,
sold AS (SELECT date_trunc('month', o.order_date)::DATE AS month, c.country, p.category, o.order_id, o.customer_id, i.quantity, i.unit_price
         FROM current_order_items i JOIN current_orders o USING (order_id)
         LEFT JOIN current_customers c ON c.customer_id = o.customer_id LEFT JOIN current_products p ON p.product_id = i.product_id)
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category, month, country, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS line_revenue
FROM sold GROUP BY CUBE (month, country, category) HAVING count(*) > 0"""
