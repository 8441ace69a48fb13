"""Table jobs: write cleaned and current tables, and run the data checks.

Each job takes (spark, folder) with ``folder`` holding the raw extracts and
an optional ``target`` root for the written tables; without one the tables
go to a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import checks, history
from tillroll.operators.cleaning import clean_customers
from tillroll.operators.current import merge_into_current
from tillroll.plans import sales
from tillroll.plans.warehouse import RetailData
from tillroll.session import scratch_folder
from tillroll.sources.tables import read_table, write_table


def write_clean_table(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Clean one raw table, write it as a new table version and return what was written."""
    root = target or scratch_folder(spark, "clean-tables")
    path, _ = write_table(RetailData(spark, folder).clean(table), root, table)
    return spark.read.parquet(path)


def upsert_current_table(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Upsert the cleaned rows of ``table`` into its current table under ``target``.

    The newest version of each key wins, against the rows already in the
    current table as well; rerunning over the same extracts changes nothing.
    """
    root = target or scratch_folder(spark, "current-tables")
    name = f"current_{table}"
    existing = read_table(spark, root, name)
    merged = merge_into_current(existing, RetailData(spark, folder).clean(table), schemas.KEYS[table])
    path, _ = write_table(merged, root, name)
    return spark.read.parquet(path)


def clean_customers_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_clean_table(spark, folder, "customers", target)


def clean_products_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_clean_table(spark, folder, "products", target)


def clean_orders_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_clean_table(spark, folder, "orders", target)


def clean_order_items_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_clean_table(spark, folder, "order_items", target)


def clean_reviews_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return write_clean_table(spark, folder, "reviews", target)


def merge_current_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return upsert_current_table(spark, folder, "customers", target)


def merge_current_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return upsert_current_table(spark, folder, "products", target)


def merge_current_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return upsert_current_table(spark, folder, "orders", target)


def merge_current_order_items(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return upsert_current_table(spark, folder, "order_items", target)


def merge_current_reviews(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return upsert_current_table(spark, folder, "reviews", target)


# --- checks --------------------------------------------------------------------

def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    d = RetailData(spark, folder)
    return checks.check_primary_keys(
        {t: d.clean(t).select(schemas.KEYS[t]) for t in schemas.TABLES})


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    d = RetailData(spark, folder)
    needed = {t: {schemas.KEYS[t]} for t in schemas.TABLES}
    for _, child, ref, _ in checks.FOREIGN_KEYS:
        needed[child].add(ref)
    return checks.check_foreign_keys({t: d.current(t, sorted(cols)) for t, cols in needed.items()})


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    d = RetailData(spark, folder)
    return checks.profile_columns({t: d.clean(t) for t in schemas.TABLES})


def quarantine_unparseable_values(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the quarantine table of unconvertible raw values and return it."""
    d = RetailData(spark, folder)
    found = checks.quarantine_unparseable_values({t: d.raw(t) for t in schemas.TABLES})
    path, _ = write_table(found, target or scratch_folder(spark, "quarantine"), "quarantine")
    return spark.read.parquet(path)


def recover_unread_dates(spark: SparkSession, folder: str,
                         formats: tuple[str, ...] = ("d/M/yy", "M/d/yyyy")) -> DataFrame:
    """Quarantined dates read again by the given formats; cleaning takes those that prove right as date_formats."""
    d = RetailData(spark, folder)
    return checks.recover_unread_dates({t: d.raw(t) for t in schemas.TABLES}, formats)


def current_table_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every version of each customer and product with its validity period, and return the table."""
    d = RetailData(spark, folder)
    versions = history.history_table({t: d.clean(t) for t in ("customers", "products")})
    path, _ = write_table(versions, target or scratch_folder(spark, "history"), "record_history")
    return spark.read.parquet(path)


def sales_fact_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the wide sales table, one row per current order line, and return it."""
    d = RetailData(spark, folder)
    orders = d.current("orders", ["order_id", "order_date", "customer_id", "payment_method", "order_status"])
    lineage = ("src_file", "src_line", "extracted_at")
    placed = orders.drop(*lineage).join(d.current("customers", ["customer_id", "country"]).drop(*lineage), "customer_id", "left")
    root = target or scratch_folder(spark, "sales")
    pinned, _ = write_table(d.current("order_items").drop(*lineage).join(placed, "order_id", "left"), scratch_folder(spark, "sold-lines"), "sold_lines")
    facts = sales.sales_facts(spark.read.parquet(pinned), d.current("products", ["product_id", "product_name", "category"]), d.clean("products"))
    path, _ = write_table(facts, root, "sales_facts")
    return spark.read.parquet(path)


def check_identifier_length(spark: SparkSession, folder: str) -> DataFrame:
    d = RetailData(spark, folder)
    return checks.check_identifier_length({t: d.clean(t) for t in schemas.TABLES})


def duplicate_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    d = RetailData(spark, folder)
    return checks.duplicate_file_rows({t: d.raw(t).select("src_file", "src_line") for t in schemas.TABLES})


def customers_missing_names(spark: SparkSession, folder: str) -> DataFrame:
    return checks.customers_missing_names(clean_customers(RetailData(spark, folder).raw("customers"),
                                                          backfill=False))
