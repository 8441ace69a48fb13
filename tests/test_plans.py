"""Plan checks: reports stay in the JVM and read only the columns they use."""

import re

import pytest

from tillroll.operators.checks import check_primary_keys
from tillroll.plans import reports, sales
from tillroll.plans.loads import clean_selected, incremental_load
from tillroll.plans.warehouse import RetailData
from tillroll.sources.raw import read_raw_tables

JOBS = ["customer_lifetime_value", "repeat_buyer_pct", "purchase_gaps", "churned_customers", "monthly_revenue",
        "aov_by_category", "order_statistics", "payment_share", "product_performance", "cohort_retention",
        "monthly_revenue_by_category", "new_vs_returning_revenue", "daily_sales_kpis", "review_rating_by_category"]


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation_in_report_plans(spark, small, capsys, name):
    plan = plan_of(getattr(reports, name)(spark, small), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small, capsys):
    plan = plan_of(reports.customer_lifetime_value(spark, small), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    orders = [s for s in schemas if "order_amount" in s or ("customer_id" in s and "order_id" in s
                                                            and "email" not in s and "rating" not in s)]
    assert schemas, plan
    for schema in schemas:
        fields = {f.split(":")[0] for f in schema.split(",")}
        assert not fields & {"order_amount", "payment_method", "order_status", "order_date", "email", "city",
                             "product_id", "review_text"}, schema
    assert orders


def test_lines_are_aggregated_before_joining_orders(spark, small, capsys):
    plan = plan_of(reports.monthly_revenue(spark, small), capsys)
    assert "partial_sum" in plan


def test_reports_read_current_tables_that_a_load_has_written(spark, small, scratch, capsys):
    incremental_load(spark, read_raw_tables(spark, small), scratch)
    written = RetailData(spark, small, tables=scratch)
    for job in (reports.customer_lifetime_value, reports.order_statistics, reports.product_performance):
        report = job(spark, written)
        assert "raw_" not in plan_of(report, capsys)
        assert report.collect() == job(spark, small).collect()


def test_the_sales_table_moves_its_lines_once(spark, small, capsys):
    sold = spark.range(9).selectExpr("string(id) order_item_id", "string(id) order_id", "string(id) product_id", "1 quantity", "1.00BD unit_price",
                                     "date_add(date'2024-01-01', int(id)) order_date", "'7' customer_id", "'COD' payment_method", "'Shipped' order_status", "'DE' country")
    data = RetailData(spark, small)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(sales.sales_facts(sold, data.current("products"), data.clean("products")), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"Exchange\s*\nInput \[\d+\]: \[order_item_id", plan)) == 1


def test_key_check_deals_more_rows_to_more_tasks(spark):
    keys = spark.range(3000).selectExpr("if(id < 1200, null, string(id - id % 2 * int(id < 1300))) AS order_id")
    found = check_primary_keys({"orders": keys}, rows_per_task=100)
    assert found.rdd.getNumPartitions() > 30
    rows = {row.key_value: row.n_rows for row in found.collect()}
    assert rows == {None: 1200} | {str(key): 2 for key in range(1200, 1300, 2)}


def test_loads_of_all_years_share_the_compiled_cleaning(spark, small, capsys):
    raw = read_raw_tables(spark, small)["orders"]

    def cleaning_code(end):
        clean_selected(raw.where(f"extracted_at < timestamp'{end}'"), "orders").explain("codegen")
        return max(capsys.readouterr().out.split("Generated code:"), key=len).split("== Subtree")[0]

    assert "processNext" in cleaning_code("2022-01-01")
    assert cleaning_code("2022-01-01") == cleaning_code("2023-01-01")
