"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.session import checkpoint_root

# Products of one basket that a task pairs at a time.
SHEET = 256


def products_bought_together(items: DataFrame, sheet: int = SHEET) -> DataFrame:
    """Every pair of products that share an order, with the orders of both and of each, and the lift over chance.

    A basket is the set of products on an order's lines; lines without an
    order or a product do not count. Baskets of more than ``sheet`` products
    are dealt to sheets, and each pair of sheets is one piece of work, so the
    pairs of a huge basket are spread over tasks. Pairs are counted before
    they are shuffled, which leaves a popular pair one row per task.
    """
    checkpoint_root(items.sparkSession)
    baskets = items.select("order_id", "product_id").dropna().distinct().checkpoint()
    large = (baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > sheet)
             .select("order_id", F.ceil(F.col("n") / sheet).alias("sheets")))
    dealt = (baskets.join(large, "order_id", "left").withColumn("sheets", F.coalesce("sheets", F.lit(1).cast("long")))
             .withColumn("mine", F.pmod(F.xxhash64("product_id"), F.col("sheets")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sheets") - 1))))
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    pieces = dealt.groupBy("order_id", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("mine") == low, F.col("product_id"))).alias("left"),
        F.collect_list(F.when(F.col("mine") == high, F.col("product_id"))).alias("right"))
    one = pieces.select("low", "high", "right", F.explode("left").alias("one"))
    pairs = one.select("one", F.explode(F.filter("right", lambda x: (F.col("low") != F.col("high")) | (x > F.col("one")))).alias("two"))
    together = (pairs.groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b"))
                .agg(F.count(F.lit(1)).alias("orders_together")))
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    everything = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (together.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


# --- reference SQL -------------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = CURRENT_TABLES_SQL + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM current_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders_together,
       CAST(any_value(x.n) AS BIGINT) AS orders_a, CAST(any_value(y.n) AS BIGINT) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
