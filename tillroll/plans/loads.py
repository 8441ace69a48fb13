"""Load jobs: the full extract-clean-load run, report views and incremental loads."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import utc_date
from tillroll.operators.cleaning import clean_table
from tillroll.operators.current import upsert_table
from tillroll.plans import reports
from tillroll.plans.warehouse import RetailData
from tillroll.session import checkpoint_root, scratch_folder
from tillroll.sources.raw import read_raw_tables
from tillroll.sources.retention import TableStore, stored_versions
from tillroll.sources.tables import append_table, read_table, write_table

ETL_REPORT = "table_name string, rows_read bigint, rows_written bigint, error string"


def _load_one(raw: DataFrame, table: str, target: str) -> tuple[int, int]:
    """Clean and write one table; return rows read and rows in the committed table."""
    _, written = write_table(clean_table(raw, table), target, table, count_rows=True)
    return raw.count(), written


def run_retail_etl(spark: SparkSession, raw: dict[str, DataFrame], target: str,
                   parallel: bool = True) -> DataFrame:
    """Clean and load every raw table into ``target``, one new table version each.

    The tables are independent, so their jobs are submitted together from a
    small thread pool and share the cluster. A table's failure is reported and
    the remaining tables are still loaded. Each write is all or nothing for
    readers (see ``sources.tables``), so a stopped run can simply be started
    again: it writes complete new versions and reports the same counts. The
    report is one row per table, in a fixed order.
    """
    def load(table: str) -> tuple:
        try:
            rows_read, rows_written = _load_one(raw[table], table, target)
            return table, rows_read, rows_written, None
        except Exception as exc:
            try:
                rows_read = raw[table].count()
            except Exception:
                rows_read = None
            return table, rows_read, None, f"{type(exc).__name__}: {exc}"

    # threads inherit the caller's job group and properties, so cancelling the caller stops them too
    task = inheritable_thread_target(spark)(load)
    with ThreadPoolExecutor(max_workers=len(schemas.TABLES) if parallel else 1) as pool:
        report = list(pool.map(task, schemas.TABLES))
    return spark.createDataFrame(report, ETL_REPORT)


def run_retail_etl_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return run_retail_etl(spark, read_raw_tables(spark, folder), target or scratch_folder(spark, "retail-etl"))


# --- loads by year -----------------------------------------------------------------

# More partitions than any table has, so that coalesce merges none.
ALL_PARTITIONS = 1_000_000


def clean_selected(rows: DataFrame, table: str) -> DataFrame:
    """Clean raw rows that were selected by a constant, such as a year, that differs from load to load.

    Constants are part of the code that Spark compiles. ``coalesce`` ends a
    compiled unit, so the selection gets one of its own, and the far larger
    one for the cleaning is compiled once and stays fast for all loads.
    """
    return clean_table(rows.coalesce(ALL_PARTITIONS), table)


# --- appending loads ---------------------------------------------------------------

APPEND_REPORT = "table_name string, load_year int, rows_appended bigint, total_rows bigint"


def append_extracts(spark: SparkSession, raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Load the extracts year by year, each run adding its cleaned rows to the tables in ``target``.

    Years are those of ``extracted_at`` in UTC. Tables that do not exist start
    empty with their declared columns. A year already added is not added
    again, so a stopped load can be started again. Returns, per table and
    year, the rows added and the table's rows after that run.
    """
    dated = {t: df.withColumn("load_year", F.year(utc_date(F.col("extracted_at")))) for t, df in raw.items()}
    found = [df.select("load_year").distinct() for df in dated.values()]
    years = sorted({row.load_year for df in found for row in df.collect()})

    def load(table: str) -> list[tuple]:
        if read_table(spark, target, table) is None:
            write_table(spark.createDataFrame([], schemas.clean_schema(table)), target, table)
        report, total = [], 0
        for year in years:
            rows = dated[table].where(F.col("load_year") == year)
            path = append_table(clean_selected(rows, table), target, table, f"year{year}")
            added = spark.read.schema(schemas.clean_schema(table)).parquet(path).count()
            total += added
            report.append((table, year, added, total))
        return report

    with ThreadPoolExecutor(max_workers=len(schemas.TABLES)) as pool:
        reports_by_table = list(pool.map(inheritable_thread_target(spark)(load), schemas.TABLES))
    return spark.createDataFrame([row for report in reports_by_table for row in report], APPEND_REPORT)


def append_extracts_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return append_extracts(spark, read_raw_tables(spark, folder), target or scratch_folder(spark, "appended"))


# --- report views ----------------------------------------------------------------

REPORT_VIEWS = ("vw_statics", "vw_customer_rfm", "vw_top_customers", "vw_productcust", "vw_cohort_retention")


def publish_report_views(spark: SparkSession, folder: str, as_of=None, target: str | None = None) -> DataFrame:
    """Create or replace the five dashboard views; return each view's row count.

    The current tables are merged and written once, all five reports are
    written from them, and the views read what was written. So they agree with
    each other until the next publication, whatever lands meanwhile. Views are
    session temporary views, readable by name through ``spark.table`` and
    ``spark.sql``. Republish after every load.
    """
    root = target or scratch_folder(spark, "report-views")
    landed = RetailData(spark, folder)

    def merge(table: str) -> None:
        write_table(landed.current(table), root, f"current_{table}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(inheritable_thread_target(spark)(merge), ("customers", "products", "orders", "order_items")))
    data = RetailData(spark, folder, tables=root)
    views = {
        "vw_statics": reports.order_statistics(spark, data),
        "vw_customer_rfm": reports.customer_rfm(spark, data, as_of),
        "vw_top_customers": reports.top_customers(spark, data),
        "vw_productcust": reports.product_performance(spark, data),
        "vw_cohort_retention": reports.cohort_retention(spark, data),
    }
    written = {name: write_table(df, root, name, count_rows=True) for name, df in views.items()}
    for name, (path, _) in written.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.createDataFrame([(name, written[name][1]) for name in REPORT_VIEWS], "view_name string, rows bigint")


def drop_report_views(spark: SparkSession) -> None:
    """Drop the dashboard views, for example before their tables are reloaded."""
    for name in REPORT_VIEWS:
        spark.catalog.dropTempView(name)


def publish_report_views_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_report_views(spark, folder)


# --- incremental loads ---------------------------------------------------------------

LOADED_FILES = "loaded_files"
INCREMENTAL_REPORT = "table_name string, files_loaded bigint, current_rows bigint"


def incremental_load(spark: SparkSession, raw: dict[str, DataFrame], state: str,
                     until: str | None = None) -> DataFrame:
    """Merge extract files not loaded before (up to ``until``) into the current tables.

    The log of loaded files lives beside the current tables under ``state``.
    New files are found from the lineage columns alone. Then only rows extracted
    since the oldest new file are scanned, and only the key buckets that new
    rows fall into are rewritten; without new files nothing is. The log is
    extended last. A stop before that makes the next run merge those files
    again, which changes nothing because the merge keeps the maximum version.
    Returns files loaded and current rows per table.
    """
    checkpoint_root(spark)
    log = read_table(spark, state, LOADED_FILES)
    if until is not None:
        raw = {t: rows.where(F.col("extracted_at") <= F.lit(until).cast("timestamp")) for t, rows in raw.items()}
    landed = [rows.groupBy(F.lit(t).alias("table_name"), "src_file").agg(F.min(F.unix_micros("extracted_at")).alias("since"))
              for t, rows in raw.items()]
    new = reduce(DataFrame.unionByName, landed)
    if log is not None:
        new = new.join(log, ["table_name", "src_file"], "left_anti")
    new = new.checkpoint()
    since = {row.table_name: row.since for row in new.groupBy("table_name").agg(F.min("since").alias("since")).collect()}

    def merge_table(table: str) -> None:
        name = f"current_{table}"
        if table in since:
            files = new.where(F.col("table_name") == table).select("src_file")
            rows = raw[table].where(F.col("extracted_at") >= F.timestamp_micros(F.lit(since[table])))
            # file names are few beside their rows, which so need no shuffle to be picked
            upsert_table(clean_table(rows.join(F.broadcast(files), "src_file", "left_semi"), table), state, name, schemas.KEYS[table])
        elif read_table(spark, state, name) is None:
            write_table(spark.createDataFrame([], schemas.clean_schema(table)), state, name)

    # the five merges are independent jobs; the log is extended only after all of them are written
    with ThreadPoolExecutor(max_workers=len(schemas.TABLES)) as pool:
        list(pool.map(inheritable_thread_target(spark)(merge_table), schemas.TABLES))
    if since or log is None:
        added = new.select("table_name", "src_file")
        write_table(added if log is None else log.unionByName(added), state, LOADED_FILES)
    return incremental_summary(spark, state)


def incremental_summary(spark: SparkSession, state: str) -> DataFrame:
    log = read_table(spark, state, LOADED_FILES)
    files = log.groupBy("table_name").agg(F.count(F.lit(1)).alias("files_loaded"))
    sizes = None
    for table in schemas.TABLES:
        count = read_table(spark, state, f"current_{table}").agg(F.count(F.lit(1)).alias("current_rows"))
        one = count.select(F.lit(table).alias("table_name"), "current_rows")
        sizes = one if sizes is None else sizes.unionByName(one)
    return (sizes.join(files, "table_name", "left")
            .select("table_name", F.coalesce("files_loaded", F.lit(0)).cast("long").alias("files_loaded"),
                    F.col("current_rows").cast("long")))


def daily_incremental_load_job(spark: SparkSession, folder: str, batches: int = 3,
                               state: str | None = None) -> DataFrame:
    """Load the landing folder in ``batches`` runs by extract time, then once more with nothing new.

    Cut points are extract-time quantiles of the orders extracts; the last
    run takes every remaining file, and the extra run shows that a rerun
    without new files changes nothing.
    """
    raw = read_raw_tables(spark, folder)
    root = state or scratch_folder(spark, "incremental")
    times = raw["orders"].select(F.unix_micros("extracted_at").cast("double").alias("t"))
    cuts = times.approxQuantile("t", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    for cut in cuts:
        until = spark.range(1).select(F.timestamp_micros(F.lit(int(cut))).cast("string")).first()[0]
        incremental_load(spark, raw, root, until)
    incremental_load(spark, raw, root)
    return incremental_load(spark, raw, root)



# --- repeated full loads -------------------------------------------------------------

YEARLY_REPORT = "table_name string, load_year int, current_rows long, reader_rows long, versions_left long"


def reload_by_year(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace all five tables once per year of extracts, keeping only one version of each in storage.

    Each load holds everything extracted up to the end of its year. Readers
    that opened the tables before a load still get the rows they opened after
    it, and replaced versions go as soon as nobody reads them. Returns a row
    per table and load with its rows, the rows its reader got and the versions left.
    """
    raw = read_raw_tables(spark, folder)
    store = TableStore(spark, target or scratch_folder(spark, "yearly-loads"))
    extracted = reduce(DataFrame.unionByName, [rows.select(F.year(utc_date(F.col("extracted_at"))).alias("year")) for rows in raw.values()])
    # one row per year
    years = sorted(row.year for row in extracted.dropna().distinct().collect())

    def load(table: str, year: int) -> tuple:
        reader = store.open(table) if year != years[0] else None
        end = int(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        rows = raw[table].where(F.col("extracted_at") < F.timestamp_micros(F.lit(end)))
        path = store.write(clean_selected(rows, table), table)
        store.remove_replaced(table)
        seen = None
        if reader:
            with reader:
                seen = reader.rows.count()
            store.remove_replaced(table)
        return table, year, spark.read.parquet(path).count(), seen, stored_versions(spark, store.root, table)

    report = []
    for year in years:
        with ThreadPoolExecutor(max_workers=len(schemas.TABLES)) as pool:
            report += pool.map(inheritable_thread_target(spark)(load), schemas.TABLES, [year] * len(schemas.TABLES))
    return spark.createDataFrame(report, YEARLY_REPORT)


def reload_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return reload_by_year(spark, folder)
