"""Load jobs: full load with failure isolation, incremental loads, views, database export."""

import glob

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.cleaning import clean_table
from tillroll.operators.current import current_table
from tillroll.plans import loads
from tillroll.plans.loads import incremental_load, publish_report_views, run_retail_etl
from tillroll.sources.jdbc import export_tables
from tillroll.sources.raw import read_raw_tables
from tillroll.sources.tables import committed_versions, read_table, table_buckets

from helpers import rows_of


def test_full_load_reports_and_isolates_a_failing_table(spark, small, scratch):
    raw = read_raw_tables(spark, small)
    raw["products"] = raw["products"].withColumn("price", F.raise_error(F.lit("unreadable extract")))
    report = {r.table_name: r for r in run_retail_etl(spark, raw, scratch).collect()}
    assert report["products"].rows_written is None and report["products"].error
    for table in ("customers", "orders", "order_items", "reviews"):
        row = report[table]
        assert row.error is None and row.rows_read == row.rows_written == raw[table].count()
        assert rows_of(read_table(spark, scratch, table).collect()) == rows_of(
            clean_table(raw[table], table).collect())
    assert read_table(spark, scratch, "products") is None


def test_rerun_writes_a_new_complete_version(spark, small, scratch):
    raw = read_raw_tables(spark, small)
    first = sorted(run_retail_etl(spark, raw, scratch).collect())
    second = sorted(run_retail_etl(spark, raw, scratch).collect())
    assert first == second
    assert len(committed_versions(spark, scratch, "orders")) == 2


def test_incremental_runs_equal_one_merge(spark, small, scratch):
    raw = read_raw_tables(spark, small)
    for until in ("2022-01-01 00:00:00", "2023-06-30 00:00:00", None, None):
        summary = {r.table_name: r for r in incremental_load(spark, raw, scratch, until).collect()}
    for table in schemas.TABLES:
        want = current_table(clean_table(raw[table], table), table)
        assert rows_of(read_table(spark, scratch, f"current_{table}").collect()) == rows_of(want.collect())
        assert summary[table].current_rows == want.count()
        assert summary[table].files_loaded == raw[table].select("src_file").distinct().count()


def test_a_load_writes_only_what_new_files_touch(spark, small, scratch):
    def buckets():
        return {(t, b): path for t in schemas.TABLES for b, path in table_buckets(spark, scratch, f"current_{t}").items()}

    raw = read_raw_tables(spark, small)
    incremental_load(spark, raw, scratch)
    before, files = buckets(), sorted(glob.glob(f"{scratch}/**", recursive=True))
    incremental_load(spark, raw, scratch)
    assert sorted(glob.glob(f"{scratch}/**", recursive=True)) == files

    # one order sent again with another amount, made up for the test
    late = raw["orders"].where("order_id rlike '^[0-9]+$'").orderBy("src_file", "src_line").limit(1).withColumns({
        "order_amount": F.lit("123.45"), "src_file": F.lit("orders_late.csv"), "extracted_at": F.lit("2030-01-01").cast("timestamp")})
    raw["orders"] = raw["orders"].unionByName(late)
    incremental_load(spark, raw, scratch)
    changed = [key for key, path in buckets().items() if before.get(key) != path]
    assert [table for table, _ in changed] == ["orders"]
    want = current_table(clean_table(raw["orders"], "orders"), "orders")
    assert rows_of(read_table(spark, scratch, "current_orders").collect()) == rows_of(want.collect())


def test_report_views_are_readable_by_name(spark, small):
    counts = {r.view_name: r.rows for r in publish_report_views(spark, small).collect()}
    assert counts["vw_statics"] == 1 and counts["vw_productcust"] <= 10
    for name, rows in counts.items():
        assert spark.table(name).count() == rows


def test_export_reports_long_identifiers_and_failures_per_table(spark, small):
    raw = read_raw_tables(spark, small)
    tables = {t: clean_table(raw[t], t) for t in ("customers", "order_items")}
    tables["order_items"] = tables["order_items"].withColumn(
        "order_item_id", F.concat(F.col("order_item_id"), F.lit("-" * 60)))
    # deliberately unreachable address: no database is started by the tests
    report = {r.table_name: r for r in export_tables(
        spark, tables, "jdbc:unreachable://nowhere/none", {"user": "none"}).collect()}
    assert "VARCHAR(50)" in report["order_items"].error
    assert report["customers"].rows_written is None and report["customers"].error


def test_report_views_can_be_dropped(spark, small):
    from tillroll.plans.loads import REPORT_VIEWS, drop_report_views

    publish_report_views(spark, small).collect()
    drop_report_views(spark)
    assert not any(spark.catalog.tableExists(name) for name in REPORT_VIEWS)


def test_rows_of_new_files_are_picked_without_a_shuffle(spark, small, scratch, monkeypatch):
    plans, upsert = [], loads.upsert_table

    def noted(updates, *args):
        plans.append(updates._jdf.queryExecution().executedPlan().toString())
        upsert(updates, *args)

    monkeypatch.setattr(loads, "upsert_table", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # as if the tables were too large to be broadcast by themselves
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        incremental_load(spark, read_raw_tables(spark, small), scratch)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == len(schemas.TABLES) and not any("SortMergeJoin" in plan for plan in plans)
