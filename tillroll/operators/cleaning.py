"""Cleaning: raw extract rows → typed rows, one output row per input row.

Every step is a narrow projection (no shuffle, no UDF), so a whole table is
cleaned inside one whole-stage-codegen span and cleaning keeps the row count.
The order per table is: text rule on every business column, identifier rule,
dates, numbers, then the table's own repair rules, then the name backfill.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import (
    null_missing_token,
    strip_text,
    email_local_part,
    normalize_identifier,
    parse_date_format,
    parse_day_first_date,
    parse_integral,
    parse_money,
    parse_number,
    utc_date,
)

LINEAGE = [f.name for f in schemas.LINEAGE]


def _replace(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    """Replace some columns in place, keeping column order."""
    return df.select([changes[c].alias(c) if c in changes else F.col(c) for c in df.columns])


# --- generic rules -----------------------------------------------------------

def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def strip_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing white space of any kind from every text column."""
    return _replace(df, {c: strip_text(F.col(c)) for c in _string_columns(df)})


def normalize_missing(df: DataFrame, tokens: list[str] | None = None,
                      per_column: dict[str, list[str]] | None = None) -> DataFrame:
    """Null out missing-value spellings in every text column.

    ``per_column`` overrides the token list for single columns, for example
    to keep 'NA' where it is a real country code.
    """
    overrides = per_column or {}
    return _replace(df, {c: null_missing_token(F.col(c), overrides.get(c, tokens))
                         for c in _string_columns(df)})


def fill_numeric(df: DataFrame, value: int = 0, exclude: Iterable[str] = ()) -> DataFrame:
    """Fill nulls (and NaN) in numeric columns with ``value``, except ``exclude``."""
    skip = set(exclude)
    numeric = [f.name for f in df.schema.fields if f.name not in skip and f.dataType.typeName() in
               ("integer", "long", "short", "byte", "float", "double", "decimal")]
    return df.na.fill(value, numeric) if numeric else df


def retype_column(df: DataFrame, column: str, dtype: str) -> DataFrame:
    """Change a column's type with a strict cast: a value that does not convert raises."""
    return _replace(df, {column: F.col(column).cast(dtype)})


def normalize_identifiers(df: DataFrame, columns: Iterable[str] | None = None,
                          keep_zeros: bool = False) -> DataFrame:
    """Identifier columns as trimmed text; numeric keys lose leading zeros unless ``keep_zeros``."""
    cols = [c for c in (columns or schemas.IDENTIFIERS) if c in df.columns]
    if keep_zeros:
        return _replace(df, {c: strip_text(F.col(c).cast("string")) for c in cols})
    return _replace(df, {c: normalize_identifier(strip_text(F.col(c).cast("string"))) for c in cols})


def parse_dates(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    cols = [c for c in (columns or schemas.DATE_COLUMNS) if c in df.columns]
    return _replace(df, {c: parse_day_first_date(F.col(c)) for c in cols})


def typed_value(column: str, text: Column) -> Column:
    """The cleaned value of typed ``column`` from its text after the text rule."""
    if column in schemas.DATE_COLUMNS:
        return parse_day_first_date(text)
    if column in schemas.MONEY_COLUMNS:
        return parse_money(text)
    if column == "quantity":
        return parse_integral(text)
    if column == "rating":
        return parse_number(text)
    raise ValueError(f"{column} is not a typed column")


# --- table rules ---------------------------------------------------------------
# Each rule is a column function; clean_expressions puts them together, so that a
# whole table is cleaned in one projection.

def imputed_status(status: Column, payment: Column) -> Column:
    """Null status → 'Shipped' when paid exactly 'COD', otherwise 'Pending'."""
    return F.coalesce(status, F.when(payment == "COD", F.lit("Shipped")).otherwise(F.lit("Pending")))


def repaired_payment(status: Column, payment: Column) -> Column:
    """Null payment → 'Unknown'; then every order with status exactly 'Shipped' → 'COD'.

    ``status`` is the status after imputation.
    """
    return F.when(status == "Shipped", F.lit("COD")).otherwise(F.coalesce(payment, F.lit("Unknown")))


def unknown_gender_to_null(gender: Column) -> Column:
    return F.when(gender == "Unknown", F.lit(None).cast("string")).otherwise(gender)


def backfilled_name(name: Column, email: Column) -> Column:
    """Null name → the (lower-cased) email's text before its first '@'."""
    return F.coalesce(name, email_local_part(email))


def coerce_rating(df: DataFrame) -> DataFrame:
    """Rating text → number; missing spellings and junk ('five', '4d') → null, never 0."""
    return _replace(df, {"rating": parse_number(null_missing_token(strip_text(F.col("rating"))))})


# --- per table -----------------------------------------------------------------

# Raw columns a cleaned column is computed from, where it is more than itself.
RAW_INPUTS = {
    ("orders", "order_status"): ("order_status", "payment_method"),
    ("orders", "payment_method"): ("order_status", "payment_method"),
    ("customers", "name"): ("name", "email"),
}


def raw_inputs(table: str, column: str) -> tuple[str, ...]:
    return RAW_INPUTS.get((table, column), (column,))


def apply_text_stage(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The text rule as two projections: trim, then null out missing tokens.

    Kept apart so that each later reference to a trimmed value is a column
    read; Spark does not merge a projection into the next one when that would
    evaluate a costly expression more than once.
    """
    cols = [c for c in columns if c in df.columns]
    trimmed = _replace(df, {c: strip_text(F.col(c)) for c in cols})
    return _replace(trimmed, {c: null_missing_token(F.col(c)) for c in cols})


def clean_expressions(table: str, backfill: bool = True, date_formats: Iterable[str] = ()) -> dict[str, Column]:
    """Cleaned value of every business column, over the text-ruled columns.

    Each expression depends only on its own row (see ``raw_inputs``), so a
    table can be cleaned right after the text stage, before or after a merge.
    ``date_formats`` are tried in order on dates that the standard rule cannot read.
    """
    text = {c: F.col(c) for c in schemas.business_columns(table)}
    out: dict[str, Column] = {}
    for name, _ in schemas.CLEAN_COLUMNS[table]:
        value = text[name]
        if name in schemas.IDENTIFIERS:
            value = normalize_identifier(value)
        elif name in schemas.TYPED_COLUMNS:
            value = typed_value(name, value)
        if name in schemas.DATE_COLUMNS:
            seen = F.year(utc_date(F.col("extracted_at")))
            value = F.coalesce(value, *[parse_date_format(text[name], f, seen) for f in date_formats])
        out[name] = value
    if table == "orders":
        status = imputed_status(text["order_status"], text["payment_method"])
        out["order_status"] = status
        out["payment_method"] = repaired_payment(status, text["payment_method"])
    elif table == "customers":
        out["email"] = F.lower(text["email"])
        out["gender"] = unknown_gender_to_null(text["gender"])
        out["name"] = backfilled_name(text["name"], out["email"]) if backfill else text["name"]
    elif table == "reviews":
        out["review_text"] = F.coalesce(text["review_text"], F.lit(""))
    return out


def clean_table(raw: DataFrame, table: str, backfill: bool = True, date_formats: Iterable[str] = ()) -> DataFrame:
    """Clean one raw table into its declared typed schema, one row per raw row."""
    business = schemas.business_columns(table)
    exprs = clean_expressions(table, backfill, date_formats)
    texted = apply_text_stage(raw.select(business + LINEAGE), business)
    return texted.select([exprs[c].alias(c) for c in business] + LINEAGE)


def clean_customers(raw: DataFrame, backfill: bool = True) -> DataFrame:
    return clean_table(raw, "customers", backfill)


def clean_products(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "products")


def clean_orders(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "orders")


def clean_order_items(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "order_items")


def clean_reviews(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "reviews")


# --- reference SQL -------------------------------------------------------------
# The same cleaning written independently as DuckDB SQL over the raw tables;
# tests compare the Spark operators with it. Each entry of CLEAN_TABLES_SQL is
# a common table expression named clean_<table>.

# Code points of the white space the text rule trims.
_WS_CODE_POINTS = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
                   8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
                   8232, 8233, 8239, 8287, 12288]
_WS_SQL = " || ".join(f"chr({cp})" for cp in _WS_CODE_POINTS)
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])


def _text_sql(col: str) -> str:
    return (f"CASE WHEN trim({col}, {_WS_SQL}) IN ({_TOKENS_SQL}) THEN NULL "
            f"ELSE trim({col}, {_WS_SQL}) END")


def _id_sql(col: str) -> str:
    return f"regexp_replace({col}, '^0*([0-9]+)(\\.0+)?$', '\\1')"


def _date_sql(col: str) -> str:
    bare = (f"regexp_replace({col}, '(\\s+|T)[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?"
            f"(\\s*[AaPp][Mm])?$', '')")
    parts = []
    for sep in ("/", "-", "\\."):
        pat = f"'^([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}([0-9]{{4}})$'"
        parts.append(
            f"WHEN regexp_matches({bare}, {pat}) THEN try_cast(regexp_extract({bare}, {pat}, 3) || '-' || "
            f"regexp_extract({bare}, {pat}, 2) || '-' || regexp_extract({bare}, {pat}, 1) AS DATE)")
    iso = "'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'"
    parts.append(f"WHEN regexp_matches({bare}, {iso}) THEN try_cast({bare} AS DATE)")
    return "CASE " + " ".join(parts) + " END"


_NUMERAL_SQL = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"


def _money_sql(col: str) -> str:
    head = f"regexp_extract({col}, '^([+-]?[0-9]+(\\.[0-9]{{1,3}})?)', 1)"
    return (f"CASE WHEN {col} IS NULL THEN CAST(0 AS DECIMAL(18,2)) "
            f"WHEN regexp_matches({col}, {_NUMERAL_SQL}) "
            f"THEN try_cast(round(try_cast({head} AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END")


def _quantity_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 0 WHEN regexp_matches({col}, '^[+-]?[0-9]+(\\.0+)?$') "
            f"THEN try_cast(regexp_extract({col}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _rating_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_NUMERAL_SQL}) THEN try_cast({col} AS DOUBLE) END"


def _texted_sql(table: str) -> str:
    cols = ", ".join(f"{_text_sql(c)} AS {c}" for c in schemas.business_columns(table))
    return f"t_{table} AS (SELECT {cols}, src_file, src_line, extracted_at FROM raw_{table})"


_LINEAGE_SQL = "src_file, CAST(src_line AS BIGINT) AS src_line, CAST(extracted_at AS TIMESTAMP) AS extracted_at"

CLEAN_TABLES_SQL = {
    "customers": _texted_sql("customers") + f""",
clean_customers_unnamed AS (SELECT {_id_sql('customer_id')} AS customer_id, name, lower(email) AS email,
  {_date_sql('signup_date')} AS signup_date, city, state, country, {_date_sql('dob')} AS dob,
  CASE WHEN gender = 'Unknown' THEN NULL ELSE gender END AS gender, {_LINEAGE_SQL} FROM t_customers),
clean_customers AS (SELECT customer_id, coalesce(name, split_part(email, '@', 1)) AS name, email,
  signup_date, city, state, country, dob, gender, src_file, src_line, extracted_at
  FROM clean_customers_unnamed)""",
    "products": _texted_sql("products") + f""",
clean_products AS (SELECT {_id_sql('product_id')} AS product_id, product_name, category,
  {_money_sql('price')} AS price, {_money_sql('cost')} AS cost, {_LINEAGE_SQL} FROM t_products)""",
    "orders": _texted_sql("orders") + f""",
typed_orders AS (SELECT {_id_sql('order_id')} AS order_id, {_date_sql('order_date')} AS order_date,
  {_id_sql('customer_id')} AS customer_id, {_money_sql('order_amount')} AS order_amount,
  payment_method, order_status, {_LINEAGE_SQL} FROM t_orders),
status_orders AS (SELECT order_id, order_date, customer_id, order_amount, payment_method,
  CASE WHEN order_status IS NOT NULL THEN order_status
       WHEN payment_method = 'COD' THEN 'Shipped' ELSE 'Pending' END AS order_status,
  src_file, src_line, extracted_at FROM typed_orders),
clean_orders AS (SELECT order_id, order_date, customer_id, order_amount,
  CASE WHEN order_status = 'Shipped' THEN 'COD' ELSE coalesce(payment_method, 'Unknown') END AS payment_method,
  order_status, src_file, src_line, extracted_at FROM status_orders)""",
    "order_items": _texted_sql("order_items") + f""",
clean_order_items AS (SELECT {_id_sql('order_item_id')} AS order_item_id, {_id_sql('order_id')} AS order_id,
  {_id_sql('product_id')} AS product_id, {_quantity_sql('quantity')} AS quantity,
  {_money_sql('unit_price')} AS unit_price, {_LINEAGE_SQL} FROM t_order_items)""",
    "reviews": _texted_sql("reviews") + f""",
clean_reviews AS (SELECT {_id_sql('review_id')} AS review_id, {_id_sql('order_id')} AS order_id,
  {_id_sql('customer_id')} AS customer_id, {_rating_sql('rating')} AS rating,
  coalesce(review_text, '') AS review_text, {_date_sql('review_date')} AS review_date,
  {_LINEAGE_SQL} FROM t_reviews)""",
}

# clean_customers before the name backfill, for the missing-name report.
CLEAN_CUSTOMERS_UNNAMED_SQL = CLEAN_TABLES_SQL["customers"]
