"""Units that each product will sell in the next three months, from its sales history.

A product's forecast is its smoothed share of all sales times the expected total. Shares move slowly and are smoothed
over up to three years of quarters; the total follows the trend of the last year. How fast older quarters lose weight is
chosen by forecasting earlier quarters from what was known before them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTERS = 12
TREND_QUARTERS = 4
TESTED_QUARTERS = 4
FORGETTING = (0.2, 0.3, 0.4, 0.5, 0.6, 0.8)


def quarterly_units(orders: DataFrame, items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per product sold by ``cutoff``: its ``units`` per quarter, newest first, and its ``age``.

    The newest quarter ends at the cutoff. ``age`` counts the quarters since
    the product's first sale, that one included, up to QUARTERS.
    """
    last = F.lit(cutoff)
    sold = (items.where((F.col("quantity") > 0) & F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity")
            .join(orders.where(F.col("order_date") <= last).select("order_id", "order_date"), "order_id"))
    ends = F.array(*[F.add_months(last, -3 * k) for k in range(1, QUARTERS + 1)])
    back = F.size(F.filter(ends, lambda end: F.col("order_date") <= end))
    sums = sold.groupBy("product_id", back.alias("back")).agg(F.sum("quantity").cast("double").alias("units"))
    quarters = F.map_from_entries(F.collect_list(F.struct("back", "units")))
    return (sums.groupBy("product_id").agg(quarters.alias("sums"), F.least(F.max("back") + 1, F.lit(QUARTERS)).alias("age"))
            .select("product_id", "age", F.transform(F.sequence(F.lit(0), F.lit(QUARTERS - 1)), lambda k: F.coalesce(F.element_at("sums", k), F.lit(0.0))).alias("units")))


def _level(start: Column, forgetting: Column) -> Column:
    """Weighted mean of a product's quarters from number ``start`` back to its first sale; newcomers have none."""
    quarters = F.col("age") - start
    summed = F.aggregate(F.reverse(F.slice("units", start + 1, F.greatest(quarters, F.lit(0)))), F.lit(0.0), lambda total, x: total * (1 - forgetting) + x)
    return F.when(quarters > 1, summed * forgetting / (1 - F.pow(1 - forgetting, quarters))).otherwise(0.0)


def _growth(totals: list[float]) -> float:
    """Quarterly growth by a straight line through the logarithms of the latest totals, newest first."""
    logs = [math.log(x) for x in totals[:TREND_QUARTERS] if x > 0]
    middle = (len(logs) - 1) / 2
    spread = sum((k - middle) ** 2 for k in range(len(logs)))
    slope = -sum((k - middle) * y for k, y in enumerate(logs)) / spread if spread else 0.0
    return math.exp(max(-0.3, min(0.3, slope)))


def forecast_demand(orders: DataFrame, items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per product sold on or before ``cutoff``: forecast_units for the three months after it.

    Only orders dated up to the cutoff are read. A product first sold in the
    last quarter has no share yet: it is expected to sell on as newcomers of
    earlier quarters did, which keeps mistyped product ids near zero.
    """
    history = quarterly_units(orders, items, cutoff).checkpoint()
    totals = {k: total for k, total in history.select(F.posexplode("units")).groupBy("pos").agg(F.sum("col")).collect()}
    trials = F.array(*[F.struct(F.lit(k).alias("start"), F.lit(a).alias("forgetting")) for k in range(TESTED_QUARTERS + 1) for a in FORGETTING])
    tried = (history.withColumn("trial", F.explode(trials)).select("age", "units", "trial.*")
             .withColumn("level", _level(F.col("start"), F.col("forgetting")))
             .withColumn("seen", F.get("units", F.col("start"))).withColumn("next", F.get("units", F.col("start") - 1)))
    new = F.col("age") - F.col("start") == 1
    sums = tried.groupBy("start", "forgetting").agg(
        F.sum("level").alias("levels"), F.sum(F.when(F.col("age") - F.col("start") > 1, F.col("seen"))).alias("sold"),
        F.sum(F.when(new, F.col("seen"))).alias("first"), F.sum(F.when(new, F.col("next"))).alias("then")).collect()
    scales = {(x.start, x.forgetting): (x.sold or 0.0) / x.levels * _growth([totals[k] for k in range(x.start, QUARTERS)]) if x.levels else 0.0 for x in sums}
    scale = F.element_at(F.create_map(*[F.lit(x) for (k, a), value in scales.items() for x in (f"{k} {a}", value)]), F.concat_ws(" ", "start", "forgetting"))
    missed = (tried.where("start > 0").groupBy("forgetting").agg(F.sum(F.abs(F.col("level") * scale - F.col("next"))).alias("error"))
              .orderBy("error", "forgetting").first()) if scales else None
    best = missed.forgetting if missed else FORGETTING[0]
    earlier = [x for x in sums if x.start > 0 and x.forgetting == best]
    before = sum(x.first or 0.0 for x in earlier)
    carried = sum(x.then or 0.0 for x in earlier) / before if before else 1.0
    level = _level(F.lit(0), F.lit(best)) * scales.get((0, best), 0.0)
    return history.select("product_id", F.when(F.col("age") == 1, F.get("units", F.lit(0)) * carried).otherwise(level).alias("forecast_units"))
