"""Product analyses: best and worst sellers, per-category leaders, margins.

Order lines are aggregated per product before the product dimension is
joined, so a product on a large share of all lines (a carrier bag) is one
row at the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rounded_ratio
from tillroll.functions.numbers import rounded_ratio_sql as _ratio
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.plans.common import line_revenue, money, round2


def product_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: buyers, units, rounded revenue and rounded revenue per line.

    Lines join current orders (for the buyer) and current products. The
    distinct buyer count is planned by Spark as a two-level aggregate keyed
    first by (product, customer), which spreads a hot product over tasks.
    """
    lines = items.select("order_id", "product_id", "quantity", line_revenue().alias("_rev"))
    per = (lines.join(orders.select("order_id", "customer_id"), "order_id")
           .groupBy("product_id")
           .agg(F.count_distinct("customer_id").alias("unique_customers"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("_rev").alias("_rev"),
                F.count("_rev").alias("_n_rev")))
    return (per.join(products.select("product_id", "product_name", "category"), "product_id")
            .select("product_id", "product_name", "category", "unique_customers", "total_quantity",
                    round2(F.col("_rev")).alias("total_revenue"),
                    rounded_ratio(F.col("_rev"), F.col("_n_rev")).alias("avg_revenue")))


def product_performance(orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest rounded line revenue (nulls first, ties by id)."""
    sales = product_sales(orders, items, products)
    return sales.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("product_id").asc()).limit(n)


def worst_products(orders: DataFrame, items: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sold products with the lowest rounded line revenue (nulls last, ties by id)."""
    sales = product_sales(orders, items, products)
    return sales.orderBy(F.col("total_revenue").asc_nulls_last(), F.col("product_id").asc()).limit(n)


def top_products_per_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                              k: int = 3) -> DataFrame:
    """Products ranked by exact line revenue within their category; ranks ≤ k, ties kept.

    The window runs over one row per product, partitioned by category.
    """
    per = (items.join(orders.select("order_id"), "order_id", "left_semi")
           .groupBy("product_id")
           .agg(F.sum(line_revenue()).alias("total_revenue")))
    sold = (per.where(F.col("total_revenue").isNotNull())
            .join(products.select("product_id", "product_name", "category"), "product_id"))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("total_revenue").desc()))
    return (sold.withColumn("rank", rank.cast("long"))
            .where(F.col("rank") <= k)
            .select("category", "product_id", "product_name",
                    money(F.col("total_revenue")).alias("total_revenue"), "rank"))


def product_margin(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost at the current unit cost, margin and rounded margin % per product.

    Cost is constant per product, so Σ cost × quantity = cost × Σ quantity:
    lines are summed per product first and the cost is applied after the
    join, exactly.
    """
    counted = (items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
               .join(orders.select("order_id"), "order_id", "left_semi")
               .groupBy("product_id")
               .agg(F.sum(line_revenue()).alias("_revenue"), F.sum("quantity").alias("_units")))
    costed = counted.join(products.where(F.col("cost").isNotNull())
                          .select("product_id", "category", "cost"), "product_id")
    cost_total = F.col("cost") * F.col("_units")
    margin = F.col("_revenue") - cost_total
    return costed.select(
        "product_id", "category",
        money(F.col("_revenue")).alias("revenue"),
        money(cost_total).alias("cost_total"),
        money(margin).alias("margin"),
        rounded_ratio(margin, F.col("_revenue"), factor=100).alias("margin_pct"))


# --- reference SQL -------------------------------------------------------------
# Independent DuckDB formulations over CURRENT_TABLES_SQL.

TOP_PRODUCTS_PER_CATEGORY_SQL = CURRENT_TABLES_SQL + """
SELECT category, product_id, product_name, total_revenue, rank FROM (
  SELECT p.category, p.product_id, p.product_name, CAST(t.total AS DECIMAL(38,2)) AS total_revenue,
         CAST(rank() OVER (PARTITION BY p.category ORDER BY t.total DESC) AS BIGINT) AS rank
  FROM (SELECT oi.product_id, sum(oi.unit_price * oi.quantity) AS total
        FROM current_order_items oi JOIN current_orders o ON oi.order_id = o.order_id
        GROUP BY oi.product_id) t
  JOIN current_products p ON t.product_id = p.product_id
  WHERE t.total IS NOT NULL) r
WHERE rank <= 3"""

PRODUCT_MARGIN_SQL = CURRENT_TABLES_SQL + f"""
SELECT product_id, category, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(cost_total AS DECIMAL(38,2)) AS cost_total,
       CAST(revenue - cost_total AS DECIMAL(38,2)) AS margin,
       {_ratio("revenue - cost_total", "revenue", 100)} AS margin_pct
FROM (SELECT p.product_id, p.category, sum(oi.unit_price * oi.quantity) AS revenue,
             sum(p.cost * oi.quantity) AS cost_total
      FROM current_order_items oi
      JOIN current_orders o ON oi.order_id = o.order_id
      JOIN current_products p ON oi.product_id = p.product_id
      WHERE oi.quantity IS NOT NULL AND oi.unit_price IS NOT NULL AND p.cost IS NOT NULL
      GROUP BY p.product_id, p.category) m"""
