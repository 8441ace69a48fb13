"""Small shared pieces of the analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import round_half_away

AMOUNT = "decimal(38,2)"


def line_revenue() -> Column:
    """unit_price × quantity, exact; null when either is null."""
    return F.col("unit_price") * F.col("quantity")


def month_of(col: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def money(col: Column) -> Column:
    return col.cast(AMOUNT)


def round2(col: Column) -> Column:
    """Round an exact decimal half away from zero to two places, as decimal(38,2)."""
    return round_half_away(col, 2).cast(AMOUNT)


def as_of_date(orders: DataFrame, as_of: str | dt.date | Column | None) -> Column:
    """The reporting date as a date column.

    ``None`` means the latest order date among ``orders``, evaluated once as a
    scalar subquery, so a report over a fixed set of extracts is reproducible.
    Pass ``F.current_date()`` for figures as of today.
    """
    if as_of is None:
        return orders.agg(F.max("order_date")).scalar()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order_id of the lines: ``revenue`` (sum of line revenue), ``n_lines``.

    Aggregating lines to one row per order before joining anything keeps
    later joins one-to-one and lets the aggregate combine map-side.
    """
    return items.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"))
