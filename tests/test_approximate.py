"""Approximate reports stay within their stated error of the exact figures."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_percentiles
from tillroll.plans import reports


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def percentile_band(df, column, q, width=0.01):
    exact = {r.quantile: r.value for r in exact_percentiles(df, column, [q - width, q + width]).collect()}
    return exact[q - width], exact[q + width]


def test_approximate_median_lies_between_exact_percentiles(spark, folder):
    from tillroll.plans.warehouse import RetailData

    orders = RetailData(spark, folder).current("orders", ["order_id", "order_amount"])
    low, high = percentile_band(orders, "order_amount", 0.5)
    got = reports.approx_order_amount_median(spark, folder).first().median_order
    assert low <= got <= high


def test_approximate_lifetime_value_deciles(spark, folder):
    clv = reports.customer_lifetime_value(spark, folder)
    got = {r.quantile: r.value for r in reports.approx_lifetime_value_quantiles(spark, folder).collect()}
    assert len(got) == 9
    for q, value in got.items():
        low, high = percentile_band(clv, "lifetime_value", q)
        assert low <= value <= high, (q, value, low, high)


def test_approximate_distinct_buyers_per_month(spark, folder):
    exact = {r.month: r.active_customers for r in reports.monthly_active_customers(spark, folder).collect()}
    approx = {r.month: r.estimated_customers for r in reports.approx_monthly_active_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approximate_distinct_buyers_per_product(spark, folder):
    exact = (reports.product_performance(spark, folder, n=1_000_000)
             .select("product_id", F.col("unique_customers").alias("exact")))
    approx = reports.approx_product_unique_customers(spark, folder)
    pairs = approx.join(exact, "product_id", "full").collect()
    assert pairs and all(p.exact is not None and p.estimated_customers is not None for p in pairs)
    assert all(abs(p.estimated_customers - p.exact) <= 0.05 * p.exact for p in pairs)
