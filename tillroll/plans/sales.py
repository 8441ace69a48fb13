"""The wide sales table behind the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.operators.history import values_on_date
from tillroll.plans.common import line_revenue, money


def sales_facts(sold: DataFrame, products: DataFrame, price_rows: DataFrame) -> DataFrame:
    """One row per order line with its product, and price and cost as known on the order date.

    ``sold`` holds the current lines, each with its order's columns and its
    customer's country, and is read twice; pass it pinned. ``price_rows`` are
    all cleaned product rows. A line without a match keeps its row, with nulls.
    All that is known of a product on a date is put together first, once per
    product and date, so the lines themselves are moved only once.
    """
    prices = values_on_date(sold, price_rows, "product_id", "order_date", ["price", "cost"])
    asked = sold.select("product_id", "order_date").where(F.col("product_id").isNotNull()).distinct()
    known = (asked.join(prices, ["product_id", "order_date"], "left")
             .join(products.select("product_id", "product_name", "category"), "product_id", "left")
             .select(F.col("product_id").alias("_product"), F.col("order_date").alias("_date"), "price", "cost", "product_name", "category"))
    return (sold.join(known, (F.col("product_id") == F.col("_product")) & F.col("order_date").eqNullSafe(F.col("_date")), "left")
            .select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                    money(line_revenue()).alias("line_revenue"), "order_date", "customer_id", "payment_method",
                    "order_status", "country", "product_name", "category",
                    F.col("price").alias("list_price"), F.col("cost").alias("unit_cost")))


# --- reference SQL -------------------------------------------------------------

SALES_FACT_TABLE_SQL = CURRENT_TABLES_SQL + """,
priced AS (
  SELECT i.order_item_id, p.price, p.cost
  FROM current_order_items i JOIN current_orders o ON o.order_id = i.order_id
  JOIN clean_products p ON p.product_id = i.product_id AND CAST(p.extracted_at AS DATE) <= o.order_date
  QUALIFY row_number() OVER (PARTITION BY i.order_item_id
                             ORDER BY p.extracted_at DESC, p.src_file DESC, p.src_line DESC) = 1)
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
       CAST(i.unit_price * i.quantity AS DECIMAL(38,2)) AS line_revenue, o.order_date, o.customer_id,
       o.payment_method, o.order_status, c.country, p.product_name, p.category, v.price AS list_price, v.cost AS unit_cost
FROM current_order_items i
LEFT JOIN current_orders o ON o.order_id = i.order_id
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
LEFT JOIN current_products p ON p.product_id = i.product_id
LEFT JOIN priced v ON v.order_item_id = i.order_item_id"""
