"""Declared schemas of the five retail tables, raw and cleaned.

Raw extracts hold every business column as text, exactly as it stood in the
file, followed by three lineage columns. Cleaned tables keep the same columns
with real types. Nothing is inferred: every reader applies these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = ("customers", "products", "orders", "order_items", "reviews")

LINEAGE = (
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
)

MONEY = T.DecimalType(18, 2)

# Business columns of each table with their cleaned types; the first is the key.
CLEAN_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("customer_id", T.StringType()), ("name", T.StringType()),
        ("email", T.StringType()), ("signup_date", T.DateType()),
        ("city", T.StringType()), ("state", T.StringType()),
        ("country", T.StringType()), ("dob", T.DateType()),
        ("gender", T.StringType()),
    ],
    "products": [
        ("product_id", T.StringType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("cost", MONEY),
    ],
    "orders": [
        ("order_id", T.StringType()), ("order_date", T.DateType()),
        ("customer_id", T.StringType()), ("order_amount", MONEY),
        ("payment_method", T.StringType()), ("order_status", T.StringType()),
    ],
    "order_items": [
        ("order_item_id", T.StringType()), ("order_id", T.StringType()),
        ("product_id", T.StringType()), ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
    ],
    "reviews": [
        ("review_id", T.StringType()), ("order_id", T.StringType()),
        ("customer_id", T.StringType()), ("rating", T.DoubleType()),
        ("review_text", T.StringType()), ("review_date", T.DateType()),
    ],
}

KEYS = {table: cols[0][0] for table, cols in CLEAN_COLUMNS.items()}

# Identifier columns, normalised to canonical text and limited to 50 characters
# in the relational export.
IDENTIFIERS = ("customer_id", "order_id", "order_item_id", "product_id", "review_id")
IDENTIFIER_MAX_LENGTH = 50

DATE_COLUMNS = ("signup_date", "dob", "order_date", "review_date")
MONEY_COLUMNS = ("price", "cost", "order_amount", "unit_price")
TYPED_COLUMNS = DATE_COLUMNS + MONEY_COLUMNS + ("quantity", "rating")


def business_columns(table: str) -> list[str]:
    return [name for name, _ in CLEAN_COLUMNS[table]]


def raw_schema(table: str, lineage: bool = True) -> T.StructType:
    """All-text schema of a raw extract, optionally with the lineage columns."""
    fields = [T.StructField(name, T.StringType()) for name, _ in CLEAN_COLUMNS[table]]
    if lineage:
        fields.extend(LINEAGE)
    return T.StructType(fields)


def clean_schema(table: str) -> T.StructType:
    fields = [T.StructField(name, dtype) for name, dtype in CLEAN_COLUMNS[table]]
    return T.StructType(fields + list(LINEAGE))


def raw_table_name(table: str) -> str:
    return f"raw_{table}"
