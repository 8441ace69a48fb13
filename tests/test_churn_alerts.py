"""Alerts on silent customers, from streams that are late, corrected and stopped."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.lapses import CHURN_ALERTS_SQL, first_day_beyond
from tillroll.streaming import alerts

D = dt.date.fromisoformat


def land(spark, folder, day, *orders):
    """One extract file of made-up orders (order_id, customer_id, order_date)."""
    rows = [(o, c, d, f"orders_{day}.csv", at, dt.datetime(2024, 1, day)) for at, (o, c, d) in enumerate(orders, 1)]
    frame = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, src_file string, src_line int, extracted_at timestamp")
    typed = [(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.raw_schema("orders").fields]
    frame.select(typed).coalesce(1).write.mode("append").parquet(folder)


def test_alert_date_is_the_first_beyond_the_months(spark):
    days = spark.sql("SELECT explode(sequence(date'2023-01-01', date'2024-12-31')) AS day")
    for months in (1, 3, 12):
        got = days.select("day", first_day_beyond(F.col("day"), months).alias("alert"))
        back = F.add_months("alert", -months)
        assert got.where((back <= F.col("day")) | (F.add_months(F.date_sub("alert", 1), -months) > F.col("day"))).isEmpty()
    assert days.where("day = '2023-02-28'").select(first_day_beyond(F.col("day"), 3)).first()[0] == D("2023-06-01")


def test_alerts_come_with_time_and_go_with_late_orders(spark, scratch):
    source, state = os.path.join(scratch, "orders"), os.path.join(scratch, "state")

    def stream():
        rows = alerts.stream_churn_alerts(spark, source, state, buckets=3).collect()
        return sorted((r.customer_id, str(r.last_order_date), r.returned_on and str(r.returned_on)) for r in rows)

    land(spark, source, 1, ("1", "7", "05/01/2024"), ("2", "8", "10/01/2024"), ("3", None, "11/01/2024"), ("4", "9", None))
    assert stream() == []
    land(spark, source, 2, ("5", "8", "06/04/2024"))
    assert stream() == [("7", "2024-01-05", None)]
    land(spark, source, 3, ("6", "7", "20/05/2024"))
    assert stream() == [("7", "2024-01-05", "2024-05-20")]
    # A late order closes the gap, and another customer takes over the only order of customer 8 since.
    land(spark, source, 4, ("7", "7", "01/03/2024"), ("5", "9", "06/04/2024"))
    assert stream() == [("8", "2024-01-10", None)]
    land(spark, source, 5, ("2", None, "10/01/2024"))
    assert stream() == []


@pytest.mark.parametrize("writes", range(1, 5))
def test_a_batch_stopped_after_any_write_loses_nothing(spark, scratch, monkeypatch, writes):
    source, state = os.path.join(scratch, "orders"), os.path.join(scratch, "state")
    land(spark, source, 1, ("1", "7", "05/01/2024"), ("2", "8", "10/06/2024"))
    assert [r.customer_id for r in alerts.stream_churn_alerts(spark, source, state).collect()] == ["7"]
    land(spark, source, 2, ("1", "9", "05/01/2024"))
    done = []

    def stopping(write):
        def stop(*args):
            write(*args)
            done.append(args)
            if len(done) == writes:
                raise RuntimeError("stopped for the test")
        return stop

    with monkeypatch.context() as patch:
        for name in ("write_table", "upsert_table", "write_buckets"):
            patch.setattr(alerts, name, stopping(getattr(alerts, name)))
        with pytest.raises(Exception, match="stopped for the test"):
            alerts.stream_churn_alerts(spark, source, state)
    assert [r.customer_id for r in alerts.stream_churn_alerts(spark, source, state).collect()] == ["9"]
