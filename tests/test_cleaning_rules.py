"""Cleaning rules on small made-up values, including the awkward ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    clean_text,
    normalize_identifier,
    parse_day_first_date,
    parse_integral,
    parse_money,
    parse_number,
    rounded_ratio,
)
from tillroll.operators.cleaning import clean_customers, clean_orders


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_rule_trims_all_white_space_and_nulls_missing_tokens(spark):
    values = [" a b\t", "", " ", "nan", " NaN ", "null", "N/A", "Nancy", "NAN", "　x ", "\x1cy\x85", None]
    assert one_column(spark, values, clean_text) == [
        "a b", None, None, None, None, None, None, "Nancy", "NAN", "x", "y", None]


def test_identifier_rule(spark):
    values = ["7", "007", "7.0", "000", "A007", "P000007", "7.5", None]
    assert one_column(spark, values, normalize_identifier) == [
        "7", "7", "7", "0", "A007", "P000007", "7.5", None]


def test_day_first_dates(spark):
    good = ["03/04/2021", "3-4-2021", "3.4.2021", "2021-04-03", "03/04/2021 10:00", "2021-4-3"]
    bad = ["31/02/2021", "04/25/2021", "3/4/21", "junk", "3/4-2021", "12021-4-3"]
    assert one_column(spark, good, parse_day_first_date) == [dt.date(2021, 4, 3)] * len(good)
    assert one_column(spark, bad, parse_day_first_date) == [None] * len(bad)


def test_money_rounds_half_away_from_zero_exactly(spark):
    values = ["12.5", "12.500", "-0.005", "0.0049", "0.005", "$12.50", "12,50", "two", None]
    assert one_column(spark, values, parse_money) == [
        Decimal("12.50"), Decimal("12.50"), Decimal("-0.01"), Decimal("0.00"), Decimal("0.01"),
        None, None, None, Decimal("0.00")]


def test_quantity_and_rating(spark):
    assert one_column(spark, ["2", "2.0", "-1", "2.5", "two", None, "+3"], parse_integral) == [
        2, 2, -1, None, None, 0, 3]
    assert one_column(spark, ["4", "4.5", "9", "five", "4d", "NaN", None], parse_number) == [
        4.0, 4.5, 9.0, None, None, None, None]


def test_rounded_ratio_is_exact(spark):
    df = spark.createDataFrame([(Decimal("50.00"), 10001), (Decimal("1.00"), 8), (Decimal("-1.00"), 8),
                                (Decimal("5.00"), 0), (None, 3)], "n decimal(18,2), d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.00"), Decimal("0.13"), Decimal("-0.13"), None, None]


def test_order_rules_in_order(spark):
    # (payment, status) pairs, made up for the test
    pairs = [("COD", None), ("Card", None), ("cod", None), (None, None), ("Card", "Shipped"),
             (None, "Shipped"), (None, "Delivered"), ("COD", "Delivered")]
    raw = spark.createDataFrame(
        [(str(i), "01/01/2021", "1", "1.00", p, s, "f.csv", i, dt.datetime(2021, 1, 2))
         for i, (p, s) in enumerate(pairs)],
        "order_id string, order_date string, customer_id string, order_amount string, payment_method string, "
        "order_status string, src_file string, src_line long, extracted_at timestamp")
    got = [(r.payment_method, r.order_status) for r in clean_orders(raw).orderBy(F.col("src_line")).collect()]
    assert got == [("COD", "Shipped"), ("Card", "Pending"), ("cod", "Pending"), ("Unknown", "Pending"),
                   ("COD", "Shipped"), ("COD", "Shipped"), ("Unknown", "Delivered"), ("COD", "Delivered")]


def test_customer_rules_and_name_backfill(spark):
    # made-up customer rows
    rows = [("1", None, "Ann.Lee@Example.com", "Unknown"), ("2", None, "nobody", "unknown"),
            ("3", None, "@x.org", "F"), ("4", None, None, None), ("5", "Bo", "B@x.org", "")]
    raw = spark.createDataFrame(
        [(i, n, e, None, None, None, None, None, g, "c.csv", k, dt.datetime(2021, 1, 1))
         for k, (i, n, e, g) in enumerate(rows)],
        "customer_id string, name string, email string, signup_date string, city string, state string, "
        "country string, dob string, gender string, src_file string, src_line long, extracted_at timestamp")
    got = [(r.name, r.email, r.gender) for r in clean_customers(raw).orderBy("src_line").collect()]
    assert got == [("ann.lee", "ann.lee@example.com", None), ("nobody", "nobody", "unknown"),
                   ("", "@x.org", "F"), (None, None, None), ("Bo", "b@x.org", None)]


def test_generic_table_operators(spark):
    from pyspark.sql import types as T

    from tillroll.operators.cleaning import fill_numeric, normalize_missing, retype_column, strip_strings
    from tillroll.sources.raw import apply_schema

    df = spark.createDataFrame([(" NA ", " x ", None, "1"), ("nan", "y", 2.5, "x")],
                               "country string, note string, amount double, n string")
    stripped = strip_strings(df)
    assert [r.country for r in stripped.collect()] == ["NA", "nan"]
    kept = normalize_missing(stripped, per_column={"country": ["nan"]})
    assert [r.country for r in kept.collect()] == ["NA", None]
    assert [r.amount for r in fill_numeric(df).collect()] == [0.0, 2.5]
    typed = apply_schema(df, T.StructType([T.StructField("n", T.IntegerType()),
                                           T.StructField("extra", T.DateType())]), keep_unknown=False)
    assert typed.columns == ["n", "extra"] and [r.n for r in typed.collect()] == [1, None]
    assert retype_column(df.where(F.col("n") == "1"), "n", "int").first().n == 1
    with pytest.raises(Exception):
        retype_column(df, "n", "int").collect()


def test_identifier_zeros_and_rating_operator(spark):
    from tillroll.operators.cleaning import coerce_rating, normalize_identifiers

    df = spark.createDataFrame([(" 007 ", " 4.5 ")], "order_id string, rating string")
    assert normalize_identifiers(df).first().order_id == "7"
    assert normalize_identifiers(df, keep_zeros=True).first().order_id == "007"
    assert coerce_rating(df).first().rating == 4.5
