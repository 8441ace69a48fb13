"""Review analyses: ratings by product category and monthly review volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import mean_rating
from tillroll.functions.numbers import rounded_ratio_sql as _ratio
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.plans.common import month_of


def review_rating_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and rounded mean rating per category of the reviewed order's products.

    Lines are reduced to distinct (order, category) pairs before the reviews
    join, so each (review, category) pair is counted once however many lines
    of that category the order has.
    """
    order_categories = (items.join(products.select("product_id", "category"), "product_id")
                        .select("order_id", "category")
                        .distinct())
    rated = reviews.where(F.col("rating").isNotNull()).select("order_id", "rating")
    pairs = rated.join(order_categories, "order_id")
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        mean_rating(F.col("rating")).alias("avg_rating"))


def monthly_review_summary(reviews: DataFrame) -> DataFrame:
    """Reviews, rated reviews, rounded mean rating and reviews with text per review month."""
    return reviews.groupBy(month_of("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        mean_rating(F.col("rating")).alias("avg_rating"),
        F.count_if(F.col("review_text") != "").alias("with_text"))


# --- reference SQL -------------------------------------------------------------

REVIEW_RATING_BY_CATEGORY_SQL = CURRENT_TABLES_SQL + f"""
SELECT category, CAST(count(*) AS BIGINT) AS reviews,
       {_ratio("sum(CAST(rating AS DECIMAL(38,6)))", "count(*)")} AS avg_rating
FROM (SELECT DISTINCT r.review_id, r.rating, p.category
      FROM current_reviews r
      JOIN current_order_items oi ON r.order_id = oi.order_id
      JOIN current_products p ON oi.product_id = p.product_id
      WHERE r.rating IS NOT NULL) pairs
GROUP BY category"""

MONTHLY_REVIEW_SUMMARY_SQL = CURRENT_TABLES_SQL + f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(rating) AS BIGINT) AS rated,
       {_ratio("sum(CAST(rating AS DECIMAL(38,6)))", "count(rating)")} AS avg_rating,
       CAST(count(*) FILTER (WHERE review_text <> '') AS BIGINT) AS with_text
FROM current_reviews GROUP BY 1"""
