"""Demand forecasts: better than repeating the last quarter, and blind to what comes after the cutoff."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.models.demand import forecast_demand
from tillroll.plans import reports
from tillroll.plans.warehouse import RetailData

CUTOFF = dt.date(2024, 9, 30)


def test_forecast_beats_repeating_the_last_quarter(spark, data_root):
    folder = f"{data_root}/sf0.01"
    d = RetailData(spark, folder)
    orders, lines = d.current("orders", ["order_date"]), d.current("order_items", ["order_id", "product_id", "quantity"])
    sold = lines.where("quantity > 0 and product_id is not null").join(orders, "order_id").select("product_id", "order_date", "quantity")

    def units(after, until):
        return F.sum(F.when((F.col("order_date") > F.lit(after)) & (F.col("order_date") <= F.lit(until)), F.col("quantity")).otherwise(0))

    seen = sold.groupBy("product_id").agg(units(CUTOFF, dt.date(2024, 12, 31)).alias("actual"), units(dt.date(2024, 6, 30), CUTOFF).alias("before"), F.min("order_date").alias("first"))
    both = reports.product_demand_forecast(spark, folder).join(seen.where(F.col("first") <= F.lit(CUTOFF)), "product_id", "full").toPandas()
    assert both.notna().all(axis=None) and (both.forecast_units >= 0).all()
    assert (both.forecast_units - both.actual).abs().sum() <= 0.97 * (both.before - both.actual).abs().sum()


def test_later_orders_change_nothing_and_short_histories_work(spark):
    lines = spark.createDataFrame([("1", "a", 5), ("2", "a", 7), ("3", "b", 2), ("4", "a", 900), ("5", "a", -4), ("6", "c", 3)], "order_id string, product_id string, quantity int")
    orders = spark.createDataFrame([("1", dt.date(2024, 3, 1)), ("2", dt.date(2024, 8, 1)), ("3", dt.date(2024, 9, 30)), ("4", dt.date(2024, 10, 1)), ("5", dt.date(2024, 9, 1)), ("6", None)],
                                   "order_id string, order_date date")
    got = {r.product_id: r.forecast_units for r in forecast_demand(orders, lines, CUTOFF).collect()}
    assert set(got) == {"a", "b"} and all(0 <= x < 100 for x in got.values())
    assert got == {r.product_id: r.forecast_units for r in forecast_demand(orders, lines.where("order_id != '4'"), CUTOFF).collect()}
    assert forecast_demand(orders, lines.limit(0), CUTOFF).count() == 0
