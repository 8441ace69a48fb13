"""Signup cohorts: retention in the signup month and the full cohort triangle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import rounded_ratio
from tillroll.functions.numbers import rounded_ratio_sql as _ratio
from tillroll.operators.current import CURRENT_TABLES_SQL
from tillroll.plans.common import month_of


def _cohorts(customers: DataFrame) -> DataFrame:
    return (customers.select("customer_id", month_of("signup_date").alias("cohort_month"))
            .where(F.col("cohort_month").isNotNull()))


def cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (cohort_month, month_number, customer) with an order in that month.

    month_number is 12 × year difference + month difference + 1, so 1 is the
    signup month. Orders are first reduced to distinct (customer, month)
    pairs, which combines map-side and shrinks a very active account to one
    row per month before the join with the customers.
    """
    active = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", month_of("order_date").alias("order_month"))
              .distinct())
    joined = active.join(_cohorts(customers), "customer_id")
    number = (F.lit(12) * (F.year("order_month") - F.year("cohort_month"))
              + F.month("order_month") - F.month("cohort_month") + 1)
    return joined.select("cohort_month", number.cast("int").alias("month_number"), "customer_id")


def cohort_sizes(customers: DataFrame) -> DataFrame:
    """Current customers per signup month, buyers or not (one row per calendar month)."""
    return _cohorts(customers).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))


def cohort_matrix(customers: DataFrame, orders: DataFrame, min_month: int = 1,
                  max_month: int | None = None) -> DataFrame:
    """Active customers and rounded retention per cohort and month_number ≥ ``min_month``.

    The size table has one row per calendar month, a bound set by the
    calendar rather than the data, so it is broadcast.
    """
    activity = cohort_activity(customers, orders).where(F.col("month_number") >= min_month)
    if max_month is not None:
        activity = activity.where(F.col("month_number") <= max_month)
    counts = activity.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(F.broadcast(cohort_sizes(customers)), "cohort_month")
            .select("cohort_month", "month_number", "active_customers",
                    rounded_ratio(F.col("active_customers"), F.col("_size"), 100).alias("retention_rate")))


def cohort_retention(customers: DataFrame, orders: DataFrame, month_number: int = 1) -> DataFrame:
    """Share of each signup cohort that ordered in month ``month_number`` (1 = signup month)."""
    matrix = cohort_matrix(customers, orders, month_number, month_number)
    return (matrix.select("cohort_month", "active_customers", "retention_rate")
            .orderBy("cohort_month"))


# --- reference SQL -------------------------------------------------------------
# Independent DuckDB formulations over CURRENT_TABLES_SQL, in the shape of a
# cohort CTE chain: sizes, activity by month number, then the join.

_COHORT_SIZES = """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS size
FROM current_customers WHERE signup_date IS NOT NULL GROUP BY 1"""

_COHORT_ACTIVITY = """
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       12 * (year(o.order_date) - year(c.signup_date)) + month(o.order_date) - month(c.signup_date) + 1
         AS month_number,
       count(DISTINCT c.customer_id) AS active
FROM current_customers c JOIN current_orders o ON c.customer_id = o.customer_id
WHERE c.signup_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2"""

COHORT_RETENTION_SQL = CURRENT_TABLES_SQL + f"""
SELECT s.cohort_month, CAST(a.active AS BIGINT) AS active_customers,
       {_ratio("a.active", "s.size", 100)} AS retention_rate
FROM ({_COHORT_SIZES}) s JOIN ({_COHORT_ACTIVITY}) a ON s.cohort_month = a.cohort_month
WHERE a.month_number = 1
ORDER BY s.cohort_month"""

COHORT_MATRIX_SQL = CURRENT_TABLES_SQL + f"""
SELECT s.cohort_month, CAST(a.month_number AS INTEGER) AS month_number, CAST(a.active AS BIGINT) AS active_customers,
       {_ratio("a.active", "s.size", 100)} AS retention_rate
FROM ({_COHORT_SIZES}) s JOIN ({_COHORT_ACTIVITY}) a ON s.cohort_month = a.cohort_month
WHERE a.month_number >= 1"""
