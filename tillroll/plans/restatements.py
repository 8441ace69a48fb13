"""How late and corrected records changed a month's revenue after the month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import rounded_ratio, utc_date
from tillroll.functions.numbers import rounded_ratio_sql as _ratio
from tillroll.operators.current import CURRENT_TABLES_SQL, VERSION_ORDER
from tillroll.plans.common import line_revenue, month_of, round2

_EVER = "9999-12-01"


def versions_by_close(clean: DataFrame, key: str, close_days: int) -> DataFrame:
    """The versions of each key that were the latest at some month's close, with the months where they were.

    A month closes ``close_days`` whole days (UTC) after its last day. A row is
    known from the close of month ``known_from`` on, until ``known_to``, when a
    newer version is known; the current version is known until the year 9999.
    Only the latest row per key and close can matter, and that maximum
    combines map-side, so a key sent a million times is one row per month here.
    """
    rest = [c for c in clean.columns if c != key and c not in VERSION_ORDER]
    known = month_of(F.date_sub(utc_date(F.col("extracted_at")), close_days))
    latest = (clean.where(F.col(key).isNotNull()).groupBy(key, known.alias("known_from"))
              .agg(F.max(F.struct(*VERSION_ORDER, *rest)).alias("record")))
    newer = F.lead("known_from").over(Window.partitionBy(key).orderBy("known_from"))
    return latest.select(key, "known_from", F.coalesce(newer, F.lit(_EVER).cast("date")).alias("known_to"), *[F.col(f"record.{c}").alias(c) for c in rest])


def revenue_restatements(orders: DataFrame, items: DataFrame, close_days: int = 5) -> DataFrame:
    """Per order month: line revenue as known at its close and as known now, the change, and the change in percent.

    ``orders`` and ``items`` hold every cleaned row, not only current ones. One
    join serves all closes: an order version meets the line versions of its
    order, and the pair counts at its month's close if both were known then,
    and now if both are current. Lines are summed per order and period first.
    """
    dated = (versions_by_close(orders.select("order_id", "order_date", *VERSION_ORDER), "order_id", close_days)
             .where(F.col("order_date").isNotNull()).withColumn("month", month_of("order_date")).drop("order_date"))
    lines = versions_by_close(items.select("order_item_id", "order_id", "quantity", "unit_price", *VERSION_ORDER), "order_item_id", close_days)
    sums = (lines.where(F.col("order_id").isNotNull())
            .groupBy("order_id", F.col("known_from").alias("lines_from"), F.col("known_to").alias("lines_to"))
            .agg(F.sum(line_revenue()).alias("revenue")))
    met = dated.join(sums, "order_id")
    ever = F.lit(_EVER).cast("date")
    at_close = ((F.greatest("known_from", "lines_from") <= F.col("month")) & (F.col("month") < F.least("known_to", "lines_to")))
    now = F.least("known_to", "lines_to") == ever
    monthly = (met.where(at_close | now).groupBy("month")
               .agg(round2(F.sum(F.when(at_close, F.col("revenue")))).alias("closing_revenue"),
                    round2(F.sum(F.when(now, F.col("revenue")))).alias("current_revenue")))
    zero = F.lit(0).cast("decimal(38,2)")
    change = F.coalesce("current_revenue", zero) - F.coalesce("closing_revenue", zero)
    return monthly.select("month", "closing_revenue", "current_revenue", change.cast("decimal(38,2)").alias("change"),
                          rounded_ratio(change, F.col("closing_revenue"), factor=100).cast("decimal(38,2)").alias("change_pct"))


# --- reference SQL -------------------------------------------------------------


def _known_sql(table: str, key: str) -> str:
    """The latest row per key and close among those extracted before it."""
    return (f"SELECT c.closed, r.* FROM closes c JOIN clean_{table} r ON r.extracted_at < c.close_at "
            f"WHERE r.{key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY c.closed, r.{key} "
            "ORDER BY r.extracted_at DESC, r.src_file DESC, r.src_line DESC) = 1")


# Records as known at every close, one close at a time; the year 9999 stands for what is known now.
REVENUE_RESTATEMENTS_SQL = CURRENT_TABLES_SQL + f""",
months AS (SELECT DISTINCT order_date - (day(order_date) - 1)::INTEGER AS first_day FROM clean_orders WHERE order_date IS NOT NULL),
closes AS (SELECT first_day AS closed, CAST(first_day + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AS close_at FROM months
           UNION ALL SELECT DATE '9999-01-01', TIMESTAMP '9999-01-01'),
orders_then AS ({_known_sql("orders", "order_id")}),
lines_then AS ({_known_sql("order_items", "order_item_id")}),
worth AS (SELECT closed, order_id, sum(quantity * unit_price) AS value FROM lines_then GROUP BY ALL),
known AS (SELECT m.first_day AS month, sum(w.value) FILTER (WHERE o.closed = m.first_day) AS at_close,
                 sum(w.value) FILTER (WHERE o.closed > m.first_day) AS by_now
          FROM months m JOIN orders_then o ON o.order_date - (day(o.order_date) - 1)::INTEGER = m.first_day AND o.closed IN (m.first_day, DATE '9999-01-01')
          JOIN worth w ON w.closed = o.closed AND w.order_id = o.order_id GROUP BY m.first_day)
SELECT month, CAST(round(at_close, 2) AS DECIMAL(38,2)), CAST(round(by_now, 2) AS DECIMAL(38,2)),
       CAST(coalesce(round(by_now, 2), 0) - coalesce(round(at_close, 2), 0) AS DECIMAL(38,2)),
       {_ratio("coalesce(round(by_now, 2), 0) - coalesce(round(at_close, 2), 0)", "round(at_close, 2)", 100)}
FROM known"""
