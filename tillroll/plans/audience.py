"""Distinct buyers over any periods, from one stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table, write_table

DAILY_BUYERS = "daily_buyers"
# Theta sketches keep up to 2**14 hashes: a standard error of 0.8% of the buyers in either period, 128 KB at most a day.
SKETCH_BITS = 14


def store_daily_buyers(orders: DataFrame, root: str) -> DataFrame:
    """Write table ``daily_buyers`` (order_date, buyers) under ``root``: a sketch of the customers of each order date."""
    known = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    write_table(known.groupBy("order_date").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")), root, DAILY_BUYERS)
    return read_table(orders.sparkSession, root, DAILY_BUYERS)


def month_pairs(daily: DataFrame) -> DataFrame:
    """Every pair of different months with orders, the earlier one first, as periods for ``buyers_across``."""
    first = F.trunc("order_date", "month")
    months = daily.select(first.alias("first"), F.last_day("order_date").alias("last")).distinct()
    later = F.filter(F.col("months"), lambda m: m["first"] > F.col("first"))
    # One row per month with orders, so the list of all of them is short.
    together = months.crossJoin(F.broadcast(months.agg(F.collect_list(F.struct("first", "last")).alias("months"))))
    return (together.select("first", "last", F.explode(later).alias("b"))
            .select(F.col("first").alias("from_a"), F.col("last").alias("to_a"), F.col("b.first").alias("from_b"), F.col("b.last").alias("to_b")))


def buyers_across(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct buyers in either and in both of two periods, for each row of ``periods``.

    ``periods`` has dates from_a, to_a, from_b and to_b; both ends of a period
    belong to it, and the two may overlap. Only the stored ``daily`` sketches are
    read. The days of each different period are merged once, however many
    pairs it is in. A period without orders has no buyers.
    """
    pairs = periods.select("from_a", "to_a", "from_b", "to_b").distinct()
    ranges = pairs.select(F.explode(F.array(*[F.struct(F.col(f"from_{x}").alias("from"), F.col(f"to_{x}").alias("to")) for x in "ab"])).alias("r")).select("r.*").distinct()
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    begin, end = F.greatest("from", "first"), F.least("to", "last")
    days = ranges.crossJoin(F.broadcast(span)).where(begin <= end).select("from", "to", F.explode(F.sequence(begin, end)).alias("order_date"))
    merged = days.join(daily, "order_date").groupBy("from", "to").agg(F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers"))
    joined = pairs
    for x in "ab":
        joined = joined.join(merged.toDF(f"from_{x}", f"to_{x}", f"buyers_{x}"), [f"from_{x}", f"to_{x}"], "left")
    either = F.coalesce(F.theta_union("buyers_a", "buyers_b", SKETCH_BITS), "buyers_a", "buyers_b")
    estimates = [F.coalesce(F.theta_sketch_estimate(x), F.lit(0)).cast("double") for x in (either, F.theta_intersection("buyers_a", "buyers_b"))]
    return joined.select("from_a", "to_a", "from_b", "to_b", estimates[0].alias("buyers_either"), estimates[1].alias("buyers_both"))
