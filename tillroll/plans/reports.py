"""Report jobs: one function per report, each taking (spark, folder).

``folder`` holds the landed raw extracts (``raw_<table>.parquet``). Each job
cleans and merges the tables it needs into current tables, reading only the
columns the report uses, and returns the report as a lazy DataFrame. A
``RetailData`` over current tables that are already written may stand in for
the folder; the report then merges nothing.

Reports that depend on a reporting date take ``as_of``; by default it is the
latest order date among the current orders, so results over a fixed set of
extracts are reproducible. Pass ``F.current_date()`` for figures as of today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import accounts, audience, baskets, cohorts, cube, customers, products, repurchase, restatements, revenue, reviews, statistics
from tillroll.plans.common import as_of_date
from tillroll.plans.warehouse import RetailData
from tillroll.session import scratch_folder
from tillroll.sources.tables import read_table, write_table

Source = str | RetailData

ORDER_HEADER = ["order_id", "order_date", "customer_id", "order_amount"]
LINE_VALUE = ["order_id", "product_id", "quantity", "unit_price"]
LINE_REVENUE = ["order_id", "quantity", "unit_price"]


def _orders(d: RetailData, columns: list[str] = ORDER_HEADER, reuse: bool = False) -> DataFrame:
    return d.current("orders", columns, reuse)


def _lines(d: RetailData, columns: list[str] = LINE_VALUE) -> DataFrame:
    return d.current("order_items", columns)


def _products(d: RetailData) -> DataFrame:
    return d.current("products", ["product_id", "product_name", "category", "cost"])


# --- customers -------------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return customers.customer_lifetime_value(
        d.current("customers", ["customer_id"]), _orders(d, ["order_id", "customer_id"]), _lines(d, LINE_REVENUE))


def repeat_buyer_pct(spark: SparkSession, folder: Source, more_than: int = 3) -> DataFrame:
    return customers.repeat_buyer_pct(_orders(RetailData.of(spark, folder), ["order_id", "customer_id"]), more_than)


def purchase_gaps(spark: SparkSession, folder: Source) -> DataFrame:
    return customers.purchase_gaps(_orders(RetailData.of(spark, folder), ["order_id", "customer_id", "order_date"]))


def churned_customers(spark: SparkSession, folder: Source, as_of: str | Column | None = None,
                      months: int = 3) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "customer_id", "order_date"], reuse=as_of is None)
    return customers.churned_customers(orders, as_of_date(orders, as_of), months)


def customer_order_summary(spark: SparkSession, folder: Source) -> DataFrame:
    return customers.customer_order_summary(_orders(RetailData.of(spark, folder)))


def customer_rfm(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    d = RetailData.of(spark, folder)
    orders = _orders(d, reuse=as_of is None)
    return customers.customer_rfm(d.current("customers", ["customer_id", "name"]), orders,
                                  as_of_date(orders, as_of))


def rfm_segments(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    return customers.rfm_segments(customer_rfm(spark, folder, as_of))


def rfm_segment_summary(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    return customers.rfm_segment_summary(rfm_segments(spark, folder, as_of))


def top_customers(spark: SparkSession, folder: Source) -> DataFrame:
    return customers.top_customers(_orders(RetailData.of(spark, folder), ["order_id", "customer_id", "order_amount"]))


def pareto_customers(spark: SparkSession, folder: Source, fraction: float = 0.1) -> DataFrame:
    return customers.pareto_customers(top_customers(spark, folder), fraction)


def customer_revenue_deciles(spark: SparkSession, folder: Source) -> DataFrame:
    return customers.customer_revenue_deciles(
        customers.customer_spend(_orders(RetailData.of(spark, folder), ["order_id", "customer_id", "order_amount"])))


def lifetime_value_distribution(spark: SparkSession, folder: Source) -> DataFrame:
    return customers.lifetime_value_distribution(customer_lifetime_value(spark, folder))


def customer_360(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    d = RetailData.of(spark, folder)
    people = d.current("customers", ["customer_id", "name", "email", "country", "signup_date"], reuse=True)
    orders = _orders(d, reuse=True)
    clv = customers.customer_lifetime_value(people, orders, _lines(d, LINE_REVENUE))
    segments = customers.rfm_segments(customers.customer_rfm(people, orders, as_of_date(orders, as_of)))
    rated = d.current("reviews", ["review_id", "customer_id", "rating"])
    return customers.customer_360(people, orders, clv, rated, segments)


# --- revenue ---------------------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.monthly_revenue(_orders(d, ["order_id", "order_date"]), _lines(d, LINE_REVENUE))


def revenue_growth(spark: SparkSession, folder: Source) -> DataFrame:
    return revenue.revenue_growth(monthly_revenue(spark, folder))


def aov_by_category(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.aov_by_category(_orders(d, ["order_id"]), _lines(d), _products(d))


def aov_by_region(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.aov_by_region(d.current("customers", ["customer_id", "country"]),
                                 _orders(d, ["order_id", "customer_id"]), _lines(d, LINE_REVENUE))


def aov_by_customer_type(spark: SparkSession, folder: Source, more_than: int = 3) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.aov_by_customer_type(_orders(d, ["order_id", "customer_id"]), _lines(d, LINE_REVENUE), more_than)


def monthly_revenue_by_category(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.monthly_revenue_by_category(_orders(d, ["order_id", "order_date"]), _lines(d), _products(d))


def new_vs_returning_revenue(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.new_vs_returning_revenue(_orders(d, ["order_id", "order_date", "customer_id"]), _lines(d, LINE_REVENUE))


def daily_sales_kpis(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.daily_sales_kpis(_orders(d), _lines(d, LINE_REVENUE))


def monthly_active_customers(spark: SparkSession, folder: Source) -> DataFrame:
    return revenue.monthly_active_customers(_orders(RetailData.of(spark, folder), ["order_id", "order_date", "customer_id"]))


def payment_share(spark: SparkSession, folder: Source, method: str = "COD") -> DataFrame:
    return revenue.payment_share(_orders(RetailData.of(spark, folder), ["order_id", "payment_method"]), method)


def revenue_by_payment_method(spark: SparkSession, folder: Source) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "payment_method", "order_amount"], reuse=True)
    return revenue.revenue_by_payment_method(orders)


def order_status_breakdown(spark: SparkSession, folder: Source) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "order_status", "payment_method"])
    return revenue.order_status_breakdown(orders)


def order_amount_reconciliation(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return revenue.order_amount_reconciliation(_orders(d, ["order_id", "order_amount"]), _lines(d, LINE_REVENUE))


# --- products ----------------------------------------------------------------------

def product_performance(spark: SparkSession, folder: Source, n: int = 10) -> DataFrame:
    d = RetailData.of(spark, folder)
    return products.product_performance(_orders(d, ["order_id", "customer_id"]), _lines(d), _products(d), n)


def worst_products(spark: SparkSession, folder: Source, n: int = 10) -> DataFrame:
    d = RetailData.of(spark, folder)
    return products.worst_products(_orders(d, ["order_id", "customer_id"]), _lines(d), _products(d), n)


def top_products_per_category(spark: SparkSession, folder: Source, k: int = 3) -> DataFrame:
    d = RetailData.of(spark, folder)
    return products.top_products_per_category(_orders(d, ["order_id"]), _lines(d), _products(d), k)


def product_margin(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return products.product_margin(_orders(d, ["order_id"]), _lines(d), _products(d))


# --- cohorts -----------------------------------------------------------------------

def cohort_retention(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return cohorts.cohort_retention(d.current("customers", ["customer_id", "signup_date"]),
                                    _orders(d, ["order_id", "customer_id", "order_date"]))


def cohort_matrix(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return cohorts.cohort_matrix(d.current("customers", ["customer_id", "signup_date"]),
                                 _orders(d, ["order_id", "customer_id", "order_date"]))


# --- reviews -----------------------------------------------------------------------

def review_rating_by_category(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return reviews.review_rating_by_category(d.current("reviews", ["review_id", "order_id", "rating"]),
                                             _lines(d), _products(d))


def monthly_review_summary(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return reviews.monthly_review_summary(
        d.current("reviews", ["review_id", "rating", "review_text", "review_date"]))


# --- statistics --------------------------------------------------------------------

def order_statistics(spark: SparkSession, folder: Source) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "customer_id", "order_amount"], reuse=True)
    return statistics.order_statistics(orders)


def approx_order_amount_median(spark: SparkSession, folder: Source) -> DataFrame:
    return statistics.approx_order_amount_median(_orders(RetailData.of(spark, folder), ["order_id", "order_amount"]))


def approx_lifetime_value_quantiles(spark: SparkSession, folder: Source) -> DataFrame:
    return statistics.approx_lifetime_value_quantiles(customer_lifetime_value(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: Source) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "order_date", "customer_id"])
    return statistics.approx_monthly_active_customers(orders)


def approx_product_unique_customers(spark: SparkSession, folder: Source) -> DataFrame:
    d = RetailData.of(spark, folder)
    return statistics.approx_product_unique_customers(_orders(d, ["order_id", "customer_id"]),
                                                      _lines(d), _products(d))


def products_bought_together(spark: SparkSession, folder: Source) -> DataFrame:
    return baskets.products_bought_together(_lines(RetailData.of(spark, folder), ["order_id", "product_id"]))


def recommend_products(spark: SparkSession, folder: Source, count: int = 10) -> DataFrame:
    from tillroll.models import recommendations

    d = RetailData.of(spark, folder)
    bought = recommendations.purchases(_orders(d, ["order_id", "customer_id"]), _lines(d, ["order_id", "product_id"]))
    return recommendations.recommend_products(d.current("customers", ["customer_id"]), d.current("products", ["product_id", "product_name"]), bought, count)


def revenue_restatements(spark: SparkSession, folder: str, close_days: int = 5) -> DataFrame:
    """Needs the raw extracts: current tables no longer hold the versions that an earlier close saw."""
    d = RetailData(spark, folder)
    return restatements.revenue_restatements(d.clean("orders"), d.clean("order_items"), close_days)


def link_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Needs the raw extracts: current tables no longer hold the emails that accounts had earlier."""
    return accounts.link_accounts(RetailData(spark, folder).clean("customers"))


def repurchase_curve(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    orders = _orders(RetailData.of(spark, folder), ["order_id", "order_date", "customer_id"], reuse=True)
    return repurchase.repurchase_curve(orders, as_of_date(orders, as_of))


def sales_cube(spark: SparkSession, folder: Source, target: str | None = None) -> DataFrame:
    """Write the summary as table sales_cube under ``target``; return it."""
    d = RetailData.of(spark, folder)
    summary = cube.sales_cube(d.current("customers", ["customer_id", "country"]), _orders(d, ["order_id", "order_date", "customer_id"]),
                              d.current("order_items", LINE_VALUE, reuse=True), _products(d))
    target = target or scratch_folder(spark, "sales-cube")
    write_table(summary, target, "sales_cube")
    return read_table(spark, target, "sales_cube")


def buyers_across_periods(spark: SparkSession, folder: Source, periods: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Store each day's buyers under ``target`` and compare ``periods`` by them; by default every two months."""
    orders = _orders(RetailData.of(spark, folder), ["order_id", "order_date", "customer_id"])
    daily = audience.store_daily_buyers(orders, target or scratch_folder(spark, "daily-buyers"))
    return audience.buyers_across(daily, audience.month_pairs(daily) if periods is None else periods)


# --- models --------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, folder: Source, as_of: str | Column | None = None,
                             k: int = 4) -> DataFrame:
    from tillroll.models.segments import customer_segments_kmeans as segments

    return segments(customer_rfm(spark, folder, as_of), k)


def review_sentiment(spark: SparkSession, folder: Source, target: str | None = None) -> DataFrame:
    """Write the sentiment of every review with text as table review_sentiment under ``target``; return it."""
    from tillroll.models.sentiment import review_sentiment as sentiment

    d = RetailData.of(spark, folder)
    scores = sentiment(d.current("reviews", ["review_id", "rating", "review_text"], reuse=True))
    target = target or scratch_folder(spark, "review-sentiment")
    write_table(scores, target, "review_sentiment")
    return read_table(spark, target, "review_sentiment")


def churn_risk_scores(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    from tillroll.models.churn import churn_risk_scores as churn

    d = RetailData.of(spark, folder)
    orders = _orders(d, reuse=True)
    return churn(d.current("customers", ["customer_id"]), orders, as_of_date(orders, as_of))


def product_demand_forecast(spark: SparkSession, folder: Source, as_of: str | Column | None = None) -> DataFrame:
    """Units per product in the three months up to ``as_of``, forecast from the orders dated before them."""
    from tillroll.models.demand import forecast_demand

    d = RetailData.of(spark, folder)
    orders = _orders(d, ["order_id", "order_date"], reuse=True)
    cutoff = spark.range(1).select(F.add_months(as_of_date(orders, as_of), -3)).first()[0]
    return forecast_demand(orders, _lines(d, ["order_id", "product_id", "quantity"]), cutoff)
