"""Data checks on cleaned and raw tables; they report and never drop rows.

Each check returns a DataFrame of findings. All are narrow projections
followed by one aggregate or anti-join, so they run in one or two stages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import clean_text, email_local_part, parse_date_format, strip_text, utc_date
from tillroll.operators.cleaning import typed_value
from tillroll.operators.current import CURRENT_TABLES_SQL


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by("key_value").aggregate([([], "count_all")])
        yield from counts.select(["key_value", "count_all"]).rename_columns(["key_value", "n_rows"]).to_batches()


def check_primary_keys(clean: dict[str, DataFrame], rows_per_task: int = 500_000) -> DataFrame:
    """Per table, key values that are null or held by more than one cleaned row.

    Nearly every key is a group of its own, so a task needs memory for each of
    its rows. Keys are therefore dealt to more tasks the more rows there are.
    Rows are counted per small batch first, so that a key held by very many
    rows does not send them all to one task.
    """
    frames = []
    for table, df in clean.items():
        tasks = df.count() // rows_per_task + 1
        counted = df.select(F.col(schemas.KEYS[table]).alias("key_value")).mapInArrow(_count_in_batches, "key_value string, n_rows long")
        counts = counted.repartition(tasks, "key_value").groupBy("key_value").agg(F.sum("n_rows").alias("n_rows"))
        frames.append(counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
                      .select(F.lit(table).alias("table_name"), "key_value", "n_rows"))
    return _union(frames)


# (relation, child table, reference column, parent table)
FOREIGN_KEYS = [
    ("orders.customer_id", "orders", "customer_id", "customers"),
    ("order_items.order_id", "order_items", "order_id", "orders"),
    ("order_items.product_id", "order_items", "product_id", "products"),
    ("reviews.order_id", "reviews", "order_id", "orders"),
    ("reviews.customer_id", "reviews", "customer_id", "customers"),
]


def check_foreign_keys(current: dict[str, DataFrame]) -> DataFrame:
    """Current child rows whose non-null reference matches no current parent key.

    The distinct references are checked first (a map-side distinct, so a hot
    reference such as a shared guest account is one row), and only the child
    rows holding a missing reference are then fetched with a semi join.
    """
    frames = []
    for relation, child, ref, parent in FOREIGN_KEYS:
        child_key = schemas.KEYS[child]
        keys = current[parent].select(F.col(schemas.KEYS[parent]).alias(ref))
        rows = current[child].where(F.col(ref).isNotNull()).select(child_key, ref)
        missing = rows.select(ref).distinct().join(keys, ref, "left_anti")
        orphans = rows.join(missing, ref, "left_semi")
        frames.append(orphans.select(F.lit(relation).alias("relation"),
                                     F.col(child_key).alias("child_key"),
                                     F.col(ref).alias("missing_key")))
    return _union(frames)


def profile_columns(clean: dict[str, DataFrame]) -> DataFrame:
    """Per table and declared column: its type and the number of null rows."""
    frames = []
    for table, df in clean.items():
        fields = schemas.clean_schema(table).fields
        counts = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f.name).alias("null_count")) for f in fields])
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(entries)))
    return _union(frames)


def quarantine_unparseable_values(raw: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw values present after the text rule whose conversion gave null.

    One row per raw row position and typed column; copies of a raw row give
    one row. The raw text is kept untrimmed for review. ``keep`` names further
    lineage columns to carry.
    """
    frames = []
    for table, df in raw.items():
        typed = [c for c in schemas.business_columns(table) if c in schemas.TYPED_COLUMNS]
        entries = F.array(*[F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw_value"),
            (clean_text(F.col(c)).isNotNull() & typed_value(c, clean_text(F.col(c))).isNull()).alias("_bad"))
            for c in typed])
        exploded = df.select(F.lit(table).alias("table_name"), "src_file", "src_line", *keep, F.inline(entries))
        frames.append(exploded.where("_bad").drop("_bad"))
    return _union(frames).distinct()


def recover_unread_dates(raw: dict[str, DataFrame], formats: tuple[str, ...] = ("d/M/yy", "M/d/yyyy")) -> DataFrame:
    """Quarantined dates with the first of ``formats`` that reads them, and the date; both null if none does."""
    dated = {t: df for t, df in raw.items() if set(schemas.business_columns(t)) & set(schemas.DATE_COLUMNS)}
    unread = (quarantine_unparseable_values(dated, keep=("extracted_at",))
              .where(F.col("column_name").isin(*schemas.DATE_COLUMNS)))
    seen = F.year(utc_date(F.col("extracted_at")))
    readings = F.array(*[F.struct(F.lit(f).alias("date_format"),
                                  parse_date_format(strip_text(F.col("raw_value")), f, seen).alias("read_date"))
                         for f in formats])
    first = F.get(F.filter(readings, lambda reading: reading.read_date.isNotNull()), F.lit(0))
    return (unread.withColumn("_reading", first)
            .select("table_name", "src_file", "src_line", "column_name", "raw_value", "_reading.*"))


def check_identifier_length(clean: dict[str, DataFrame],
                            limit: int = schemas.IDENTIFIER_MAX_LENGTH) -> DataFrame:
    """Cleaned identifiers longer than ``limit`` characters, per raw row position."""
    frames = []
    for table, df in clean.items():
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in schemas.IDENTIFIERS if c in df.columns])
        found = df.select("src_file", "src_line", F.inline(entries)).where(F.char_length("value") > limit)
        frames.append(found.select(F.lit(table).alias("table_name"), "column_name", "src_file", "src_line", "value",
                                   F.char_length("value").cast("int").alias("length")))
    return _union(frames).distinct()


def duplicate_file_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw row positions (src_file, src_line) present more than once in a table."""
    frames = []
    for table, df in raw.items():
        copies = df.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("copies"))
        frames.append(copies.where(F.col("copies") > 1).select(
            F.lit(schemas.raw_table_name(table)).alias("table_name"), "src_file", "src_line", "copies"))
    return _union(frames)


def customers_missing_names(unnamed: DataFrame) -> DataFrame:
    """Cleaned customer rows (before the backfill) with an email but no name."""
    return (unnamed.where(F.col("name").isNull() & F.col("email").isNotNull())
            .select("customer_id", "email", "src_file", "src_line",
                    email_local_part(F.col("email")).alias("backfilled_name"))
            .distinct())


# --- reference SQL -------------------------------------------------------------
# Independent DuckDB formulations over the clean_/current_ expressions of
# CURRENT_TABLES_SQL and the raw tables.

def clean_table_sql(table: str) -> str:
    return CURRENT_TABLES_SQL + f"SELECT * FROM clean_{table}"


def current_table_sql(table: str) -> str:
    return CURRENT_TABLES_SQL + f"SELECT * FROM current_{table}"


CHECK_PRIMARY_KEYS_SQL = CURRENT_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM clean_{t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in schemas.KEYS.items())

CHECK_FOREIGN_KEYS_SQL = CURRENT_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, c.{schemas.KEYS[child]} AS child_key, c.{ref} AS missing_key "
    f"FROM current_{child} c WHERE c.{ref} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM current_{parent} p WHERE p.{schemas.KEYS[parent]} = c.{ref})"
    for rel, child, ref, parent in FOREIGN_KEYS)

PROFILE_COLUMNS_SQL = CURRENT_TABLES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count FROM clean_{t}"
    for t in schemas.TABLES for f in schemas.clean_schema(t).fields)

QUARANTINE_UNPARSEABLE_VALUES_SQL = CURRENT_TABLES_SQL + "\nUNION\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, r.src_file, r.src_line, '{c}' AS column_name, r.{c} AS raw_value "
    f"FROM raw_{t} r JOIN t_{t} x ON x.src_file = r.src_file AND x.src_line = r.src_line "
    f"JOIN clean_{t} y ON y.src_file = r.src_file AND y.src_line = r.src_line "
    f"WHERE x.{c} IS NOT NULL AND y.{c} IS NULL"
    for t in schemas.TABLES for c in schemas.business_columns(t) if c in schemas.TYPED_COLUMNS)

CHECK_IDENTIFIER_LENGTH_SQL = CURRENT_TABLES_SQL + "\nUNION\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, src_file, src_line, {c} AS value, "
    f"CAST(length({c}) AS INTEGER) AS length FROM clean_{t} WHERE length({c}) > 50"
    for t in schemas.TABLES for c in schemas.IDENTIFIERS if c in schemas.business_columns(t))

DUPLICATE_FILE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'raw_{t}' AS table_name, src_file, src_line, CAST(count(*) AS BIGINT) AS copies "
    f"FROM raw_{t} GROUP BY src_file, src_line HAVING count(*) > 1"
    for t in schemas.TABLES)

CUSTOMERS_MISSING_NAMES_SQL = CURRENT_TABLES_SQL + """
SELECT DISTINCT customer_id, email, src_file, src_line, split_part(email, '@', 1) AS backfilled_name
FROM clean_customers_unnamed WHERE name IS NULL AND email IS NOT NULL"""
