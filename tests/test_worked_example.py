"""The twelve core analyses on a small hand-worked shop, with expected answers.

All rows are made up for the test. Customer 4 never orders, product p4 never
sells, order 10 has no date, and line i8 points at no order.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.plans import cohorts, products, statistics

def as_of():
    return F.lit("2023-05-31").cast("date")


def d(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def shop(spark):
    people = spark.createDataFrame(
        [("1", "Ann", d("2023-01-10")), ("2", "Bo", d("2023-01-20")), ("3", "Cy", d("2023-02-05")),
         ("4", "Di", d("2023-01-31")), ("5", "Ed", None)],
        "customer_id string, name string, signup_date date")
    goods = spark.createDataFrame(
        [("p1", "Pen", "Office"), ("p2", "Pad", "Office"), ("p3", "Mug", "Home"), ("p4", "Rug", "Home")],
        "product_id string, product_name string, category string")
    orders = spark.createDataFrame(
        [("1", d("2023-01-15"), "1", D("20.00"), "COD"), ("2", d("2023-01-15"), "1", D("10.00"), "Card"),
         ("3", d("2023-02-14"), "1", D("30.00"), "Card"), ("4", d("2023-05-15"), "1", D("40.00"), "COD"),
         ("5", d("2023-02-27"), "2", D("100.00"), "Unknown"), ("6", d("2023-02-10"), "3", D("10.00"), "Card"),
         ("7", d("2023-02-20"), "3", D("20.00"), "COD"), ("8", d("2023-02-28"), "3", D("10.00"), "Card"),
         ("9", d("2023-03-01"), "5", D("5.00"), "Card"), ("10", None, "5", D("5.00"), "Card")],
        "order_id string, order_date date, customer_id string, order_amount decimal(18,2), payment_method string")
    lines = spark.createDataFrame(
        [("i1", "1", "p1", 2, D("5.00")), ("i2", "1", "p2", 1, D("10.00")), ("i3", "3", "p3", 3, D("10.00")),
         ("i4", "5", "p1", 4, D("5.00")), ("i5", "5", "p3", 8, D("10.00")), ("i6", "6", "p2", 1, D("10.00")),
         ("i7", "10", "p1", 1, D("5.00")), ("i8", "99", "p1", 1, D("5.00"))],
        "order_item_id string, order_id string, product_id string, quantity int, unit_price decimal(18,2)")
    return people, goods, orders, lines


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_statistics(shop):
    _, _, orders, _ = shop
    assert rows(statistics.order_statistics(orders)) == [
        (D("100.00"), D("5.00"), D("25.00"), 15.0, D("28.67"), D("250.00"), 10, 4, D("114.70"), D("10.00"))]


def test_products_and_cohorts(shop):
    people, goods, orders, lines = shop
    assert rows(products.product_performance(orders, lines, goods)) == [
        ("p3", "Mug", "Home", 2, 11, D("110.00"), D("55.00")),
        ("p1", "Pen", "Office", 3, 7, D("35.00"), D("11.67")),
        ("p2", "Pad", "Office", 2, 2, D("20.00"), D("10.00"))]
    assert rows(cohorts.cohort_retention(people, orders)) == [
        (d("2023-01-01"), 1, D("33.33")), (d("2023-02-01"), 1, D("100.00"))]
