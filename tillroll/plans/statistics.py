"""Order statistics, exact and approximate distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rounded_ratio
from tillroll.functions.numbers import rounded_ratio_sql as _ratio
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.operators.ranking import exact_percentiles
from tillroll.plans.common import month_of, round2

# Rank accuracy of approximate percentiles: the rank error is at most 1/ACCURACY of n.
ACCURACY = 10_000
# Relative standard deviation asked of approximate distinct counts.
DISTINCT_RSD = 0.01


def order_statistics(orders: DataFrame) -> DataFrame:
    """One-row summary of order_amount; one row even when there are no orders.

    The exact median is formed from (amount, count) pairs over range
    partitions, and the mode from the same kind of pairs with a distributed
    top-1; both enter the summary as scalar subqueries.
    """
    amount = F.col("order_amount")
    stats = orders.agg(
        F.max(amount).alias("max_order"),
        F.min(amount).alias("min_order"),
        rounded_ratio(F.sum(amount), F.count(amount)).alias("avg_order"),
        F.stddev_samp(amount.cast("double")).alias("_std"),
        F.try_divide(F.sum(amount).cast("double"), F.count(amount)).alias("_mean"),
        round2(F.sum(amount)).alias("total_order_value"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"))
    mode = (orders.groupBy("order_amount").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), amount.asc_nulls_last())
            .limit(1).select("order_amount").scalar())
    median = exact_percentiles(orders, "order_amount", [0.5]).select("value").scalar()
    cv = F.round(F.try_divide(F.col("_std") * 100, F.col("_mean")), 2)
    return stats.select(
        "max_order", "min_order", "avg_order",
        median.alias("median_order"),
        F.round(F.col("_std"), 2).cast("decimal(38,2)").alias("std_order"),
        "total_order_value", "total_orders", "unique_customers",
        F.when(F.col("_mean") != 0, cv).cast("decimal(38,2)").alias("cv_percent"),
        mode.alias("mode_order"))


def _approx_quantiles(df: DataFrame, column: str, quantiles: list[float], accuracy: int) -> DataFrame:
    """(quantile, value) interpolated between the two neighbouring ranks of a quantile sketch.

    The count is taken first, so that the sketch can be asked for both ranks; the rank error is at most
    1/accuracy of n. Values are null when there are none.
    """
    values = df.select(F.col(column).cast("double").alias("value")).where("value is not null")
    n = values.count()
    places = [q * max(n - 1, 0) for q in quantiles]
    ranks = [(int(place) + step + 0.5) / max(n, 1) for place in places for step in (0, 1)]
    found = values.agg(F.percentile_approx("value", [min(rank, 1.0) for rank in ranks], accuracy).alias("found"))
    rows = [F.struct(F.lit(q).alias("quantile"),
                     (F.col("found")[2 * i] + (F.col("found")[2 * i + 1] - F.col("found")[2 * i]) * F.lit(place % 1))
                     .alias("value")) for i, (q, place) in enumerate(zip(quantiles, places))]
    return found.select(F.inline(F.array(*rows)))


def approx_order_amount_median(orders: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median order amount with rank error at most 1/accuracy of n."""
    return _approx_quantiles(orders, "order_amount", [0.5], accuracy).select(F.col("value").alias("median_order"))


def approx_lifetime_value_quantiles(clv: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate deciles 0.1-0.9 of non-null lifetime value, one row per quantile."""
    return _approx_quantiles(clv, "lifetime_value", [i / 10 for i in range(1, 10)], accuracy)


def approx_monthly_active_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per month of a dated order."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(month_of("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("estimated_customers")))


def approx_product_unique_customers(orders: DataFrame, items: DataFrame, products: DataFrame,
                                    log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct buyers for every sold product.

    The sketch of a product with few buyers is a short list of their hashes,
    so the many slow sellers cost little in every task.
    """
    per = (items.select("order_id", "product_id")
           .join(orders.select("order_id", "customer_id"), "order_id")
           .groupBy("product_id")
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets)).cast("double")
                .alias("estimated_customers")))
    return per.join(products.select("product_id"), "product_id")


# --- reference SQL -------------------------------------------------------------

ORDER_STATISTICS_SQL = CURRENT_TABLES_SQL + f"""
SELECT max(order_amount) AS max_order, min(order_amount) AS min_order,
       {_ratio("sum(order_amount)", "count(order_amount)")} AS avg_order,
       quantile_cont(CAST(order_amount AS DOUBLE), 0.5) AS median_order,
       CAST(round(stddev_samp(CAST(order_amount AS DOUBLE)), 2) AS DECIMAL(38,2)) AS std_order,
       CAST(round(sum(order_amount), 2) AS DECIMAL(38,2)) AS total_order_value,
       CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(round(100 * stddev_samp(CAST(order_amount AS DOUBLE))
                  / nullif(avg(CAST(order_amount AS DOUBLE)), 0), 2) AS DECIMAL(38,2)) AS cv_percent,
       (SELECT order_amount FROM current_orders GROUP BY order_amount
        ORDER BY count(*) DESC, order_amount ASC NULLS LAST LIMIT 1) AS mode_order
FROM current_orders"""
