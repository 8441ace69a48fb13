"""Histories of records: every version of a key with the time it was valid, and values as they were on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import utc_date
from tillroll.operators.current import CURRENT_TABLES_SQL


def record_versions(clean: DataFrame, key: str) -> DataFrame:
    """Every version of each non-null ``key`` with ``valid_from`` and ``valid_to`` (null for the newest).

    Rows in a row (by ``extracted_at``) with equal business columns are one
    version. Of a key's rows with one extract time only the greatest
    (src_file, src_line) counts, so repeated deliveries change nothing, and a
    late file takes its place in time. That pick combines map-side; the window
    then holds one row per key and extract.
    """
    business = [c for c in clean.columns if c != key and c not in ("src_file", "src_line", "extracted_at")]
    pick = F.max(F.struct("src_file", "src_line", F.struct(*business).alias("record"))).alias("pick")
    picked = (clean.where(F.col(key).isNotNull()).groupBy(key, "extracted_at").agg(pick)
              .select(key, "extracted_at", "pick.record"))
    in_time = Window.partitionBy(key).orderBy("extracted_at")
    versions = (picked.withColumn("before", F.lag("record").over(in_time))
                .where(~F.col("record").eqNullSafe(F.col("before"))))
    return versions.select(key, F.col("extracted_at").alias("valid_from"),
                           F.lead("extracted_at").over(in_time).alias("valid_to"), "record.*")


def history_table(clean: dict[str, DataFrame]) -> DataFrame:
    """The versions of several tables in one: table_name, record_key, validity, and the business columns of all."""
    history = None
    for table, rows in clean.items():
        key = schemas.KEYS[table]
        versions = record_versions(rows, key).withColumnRenamed(key, "record_key")
        named = versions.select(F.lit(table).alias("table_name"), "*")
        history = named if history is None else history.unionByName(named, allowMissingColumns=True)
    return history


def values_on_date(pairs: DataFrame, clean: DataFrame, key: str, date: str, columns: list[str]) -> DataFrame:
    """For each distinct (``key``, ``date``) the ``columns`` of the latest row extracted on or before that date.

    Dates to look up and known rows are put in one order per key, and each
    date takes the last row before it. So a key costs one row per day on
    either side, never a product of dates and versions.
    """
    version = F.struct("extracted_at", "src_file", "src_line", *columns)
    known = (clean.where(F.col(key).isNotNull()).groupBy(key, utc_date(F.col("extracted_at")).alias(date))
             .agg(F.max(version).alias("known")).withColumn("asked", F.lit(False)))
    asked = pairs.select(key, date).where(F.col(key).isNotNull() & F.col(date).isNotNull()).distinct()
    both = known.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(date, "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("last", F.last("known", ignorenulls=True).over(so_far)).where("asked")
            .select(key, date, *[F.col(f"last.{c}") for c in columns]))


# --- reference SQL -------------------------------------------------------------

def _history_sql(table: str, columns: str) -> str:
    key = schemas.KEYS[table]
    business = [c for c in schemas.business_columns(table) if c != key]
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in business)
    return f"""
SELECT '{table}' AS table_name, {key} AS record_key, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY {key} ORDER BY extracted_at) AS valid_to, {columns}
FROM (SELECT *, row_number() OVER w = 1 OR {changed} AS starts
      FROM (SELECT * FROM clean_{table} WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, extracted_at ORDER BY src_file DESC, src_line DESC) = 1)
      WINDOW w AS (PARTITION BY {key} ORDER BY extracted_at))
WHERE starts"""


CURRENT_TABLE_HISTORY_SQL = CURRENT_TABLES_SQL + _history_sql(
    "customers", "name, email, signup_date, city, state, country, dob, gender, NULL AS product_name, "
    "NULL AS category, NULL AS price, NULL AS cost") + "\nUNION ALL\n" + _history_sql(
    "products", "NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, product_name, category, price, cost")
