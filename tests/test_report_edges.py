"""Reports on rows at the edge of what they allow. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.models.segments import FEATURES, kmeans_segments
from tillroll.plans import products, reports, reviews, statistics
from tillroll.sources.tables import committed_versions


def values(df):
    return [tuple(row) for row in df.collect()]


def test_one_huge_rating_does_not_stop_a_report(spark):
    rated = spark.createDataFrame([("r1", 4.5, "good", dt.date(2024, 1, 2)), ("r2", 4.0, "", dt.date(2024, 1, 3)),
                                   ("r3", 1e39, "odd", dt.date(2024, 2, 1)), ("r4", 2e15, "odd", dt.date(2024, 3, 1))],
                                  "review_id string, rating double, review_text string, review_date date")
    got = {row.month.month: row.avg_rating for row in reviews.monthly_review_summary(rated).collect()}
    assert got == {1: D("4.25"), 2: None, 3: D("2000000000000000.00")}


@pytest.mark.parametrize("amounts", [[10, 20], [5], [1, 2, 4, 8, 16], list(range(50))])
def test_approximate_percentiles_of_few_values_are_interpolated(spark, amounts):
    orders = spark.createDataFrame([(float(x),) for x in amounts], "order_amount double")
    assert statistics.approx_order_amount_median(orders).first()[0] == pytest.approx(np.quantile(amounts, 0.5))
    found = statistics.approx_lifetime_value_quantiles(orders.toDF("lifetime_value")).collect()
    assert [x.value for x in found] == pytest.approx([np.quantile(amounts, x.quantile) for x in found])


def test_approximate_percentiles_without_values(spark):
    empty = spark.createDataFrame([(None,)], "order_amount double")
    assert values(statistics.approx_order_amount_median(empty)) == [(None,)]


def test_variation_of_tiny_amounts(spark):
    orders = spark.createDataFrame([("1", "1", D("0.00000001")), ("2", "1", D("0.00000003"))],
                                   "order_id string, customer_id string, order_amount decimal(18,8)")
    assert statistics.order_statistics(orders).first().cv_percent == D("70.71")


def test_many_segments_keep_every_point_at_its_nearest_mean(spark):
    draw = np.random.default_rng(3).normal(size=(300, 3))
    points = spark.createDataFrame([(str(i), *map(float, row)) for i, row in enumerate(draw)],
                                   "customer_id string, " + ", ".join(f"{x} double" for x in FEATURES))
    label = {row.customer_id: row.cluster for row in kmeans_segments(points, k=20).collect()}
    labels = np.array([label[str(i)] for i in range(len(draw))])
    means = np.array([draw[labels == x].mean(axis=0) for x in range(20)])
    distances = ((draw[:, None] - means[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(draw)), labels] <= distances.min(axis=1) + 1e-9).all()


def test_sentiment_scores_are_written(spark, small, scratch):
    scores = reports.review_sentiment(spark, small, scratch)
    assert len(committed_versions(spark, scratch, "review_sentiment")) == 1
    assert scores.where("positive_score between 0 and 1").count() == scores.count() > 0


def test_worst_products_and_margin(spark):
    orders = spark.createDataFrame([("1", "a"), ("2", "b")], "order_id string, customer_id string")
    goods = spark.createDataFrame([("p1", "Pen", "Office", D("1.00")), ("p2", "Pad", "Office", D("9.00"))],
                                  "product_id string, product_name string, category string, cost decimal(18,2)")
    lines = spark.createDataFrame([("1", "p1", 3, D("2.00")), ("2", "p2", 1, D("8.00")), ("2", "p1", 1, D("1.00"))],
                                  "order_id string, product_id string, quantity int, unit_price decimal(18,2)")
    assert [(x.product_id, x.total_revenue) for x in products.worst_products(orders, lines, goods).collect()] == [
        ("p1", D("7.00")), ("p2", D("8.00"))]
    margins = {x.product_id: (x.margin, x.margin_pct) for x in products.product_margin(orders, lines, goods).collect()}
    assert margins == {"p1": (D("3.00"), D("42.86")), "p2": (D("-1.00"), D("-12.50"))}
