"""Buyers of two periods, estimated from daily summaries, against exact sets."""

import datetime as dt
import random

from tillroll.plans.audience import buyers_across, month_pairs, store_daily_buyers


def test_estimates_for_any_two_periods(spark, scratch):
    draw, day = random.Random(3), dt.date(2023, 1, 1)
    orders = [(f"c{int(draw.paretovariate(0.4)) % 60000}", day + dt.timedelta(draw.randrange(200))) for _ in range(120000)]
    rows = [*orders, (None, day), ("c1", None)]
    daily = store_daily_buyers(spark.createDataFrame(rows, "customer_id string, order_date date"), scratch)
    assert daily.count() == 200
    asked = []
    for _ in range(20):
        a, b = (day + dt.timedelta(draw.randrange(-20, 200)) for _ in "ab")
        asked.append((a, a + dt.timedelta(draw.randrange(90)), b, b + dt.timedelta(draw.randrange(90))))
    asked.append((dt.date(1990, 1, 1), dt.date(1990, 2, 1), day, day))
    periods = spark.createDataFrame(asked, "from_a date, to_a date, from_b date, to_b date")
    got = buyers_across(daily, periods).collect()
    assert len(got) == len(set(asked))
    for row in got:
        one, two = ({c for c, d in orders if begin <= d <= end} for begin, end in ((row[0], row[1]), (row[2], row[3])))
        assert abs(row.buyers_either - len(one | two)) <= 0.05 * len(one | two)
        assert abs(row.buyers_both - len(one & two)) <= 0.05 * len(one | two)


def test_months_are_paired_once(spark, scratch):
    days = [dt.date(2024, 2, 3), dt.date(2024, 2, 9), dt.date(2024, 1, 5), dt.date(2024, 5, 1)]
    daily = store_daily_buyers(spark.createDataFrame([("a", d) for d in days], "customer_id string, order_date date"), scratch)
    got = sorted(tuple(x.isoformat() for x in r) for r in month_pairs(daily).collect())
    jan, feb, may = ("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"), ("2024-05-01", "2024-05-31")
    assert got == [jan + feb, jan + may, feb + may]
