"""Stored bucketed tables give the same reports, and join orders with their lines where they lie."""

import os
import uuid

import pytest

from tillroll.plans import reports
from tillroll.plans.common import order_line_totals
from tillroll.plans.warehouse import RetailData, store_bucketed

from helpers import rows_of


@pytest.fixture()
def stored(spark, odd, scratch):
    database = f"retail_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch, database)}'")
    return store_bucketed(RetailData(spark, odd), database, buckets=4)


def test_reports_agree(spark, odd, stored):
    for report in (reports.customer_lifetime_value, reports.monthly_revenue, reports.review_rating_by_category):
        assert rows_of(report(spark, stored).collect()) == rows_of(report(spark, odd).collect())


def test_orders_meet_their_lines_without_a_shuffle(spark, stored):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.current("orders", ["customer_id"]).join(order_line_totals(stored.current("order_items", ["order_id", "quantity", "unit_price"])), "order_id")
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_an_existing_table_is_not_replaced(spark, odd, stored):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_ALREADY_EXISTS|already exists"):
        store_bucketed(RetailData(spark, odd), stored.database, buckets=4)
