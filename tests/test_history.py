"""Record histories, appended loads and dates read by supplied formats. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas
from tillroll.operators.checks import recover_unread_dates
from tillroll.operators.cleaning import clean_table
from tillroll.operators.history import record_versions, values_on_date
from tillroll.plans.loads import append_extracts
from tillroll.sources.raw import read_raw_tables
from tillroll.sources.tables import read_table

from helpers import rows_of


def day(text):
    return dt.datetime.fromisoformat(text)


def prices(spark, rows):
    return spark.createDataFrame(rows, "product_id string, price decimal(18,2), src_file string, src_line long, extracted_at timestamp")


ROWS = [("p", D("1.00"), "a", 1, day("2023-01-01")), ("p", D("1.00"), "b", 1, day("2023-01-02")),
        ("p", None, "c", 1, day("2023-01-03")), ("p", D("1.00"), "d", 1, day("2023-01-04")),
        ("p", D("9.00"), "d", 0, day("2023-01-04")), (None, D("5.00"), "d", 3, day("2023-01-04"))]


def test_versions_with_returning_values_and_repeated_files(spark):
    found = record_versions(prices(spark, ROWS + ROWS[2:4]), "product_id").collect()
    assert sorted((x.valid_from.day, x.valid_to and x.valid_to.day, x.price) for x in found) == [
        (1, 3, D("1.00")), (3, 4, None), (4, None, D("1.00"))]


def test_value_known_on_a_date(spark):
    asked = spark.createDataFrame([("p", dt.date(2022, 12, 31)), ("p", dt.date(2023, 1, 3)), ("p", dt.date(2023, 2, 1)),
                                   ("q", dt.date(2023, 2, 1)), (None, None)], "product_id string, on date")
    found = values_on_date(asked, prices(spark, ROWS), "product_id", "on", ["price"]).collect()
    assert {(x.product_id, str(x.on), x.price) for x in found} == {
        ("p", "2022-12-31", None), ("p", "2023-01-03", None), ("p", "2023-02-01", D("1.00")), ("q", "2023-02-01", None)}


def test_dates_by_supplied_formats(spark):
    texts = {"7/3/22": "2022-03-07", "7/3/45": "1945-03-07", " 12/25/2022 10:00": "2022-12-25", "31/02/2022": None,
             "TBD": None, "29/2/23": None}
    rows = [("1", text, None, None, None, None, "f", at, day("2023-06-01")) for at, text in enumerate([*texts, "1/2/2022"])]
    raw = spark.createDataFrame(rows, schemas.raw_schema("orders"))
    found = {x.raw_value: x.read_date and str(x.read_date) for x in recover_unread_dates({"orders": raw}).collect()}
    assert found == texts
    cleaned = clean_table(raw, "orders", date_formats=("d/M/yy", "M/d/yyyy")).collect()
    assert [x.order_date and str(x.order_date) for x in sorted(cleaned, key=lambda x: x.src_line)] == [*texts.values(), "2022-02-01"]


def test_appended_years_make_up_the_clean_tables_once(spark, odd, scratch):
    raw = read_raw_tables(spark, odd)
    first = append_extracts(spark, raw, scratch).collect()
    assert sorted(first) == sorted(append_extracts(spark, raw, scratch).collect())
    for table, rows in raw.items():
        assert rows_of(read_table(spark, scratch, table).collect()) == rows_of(clean_table(rows, table).collect())
        last = max((x for x in first if x.table_name == table), key=lambda x: x.load_year)
        assert last.total_rows == rows.count() == sum(x.rows_appended for x in first if x.table_name == table)
