"""Replaced table versions go, but none that someone reads."""

import pytest

from tillroll.plans.loads import reload_by_year
from tillroll.sources.retention import TableReader, TableStore, stored_versions
from tillroll.sources.tables import read_table, write_table


def test_readers_keep_their_version_and_storage_stays_flat(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "t")
    with TableReader(spark, scratch, "t") as early:
        for size in range(4, 10):
            store.write(spark.range(size), "t")
            store.remove_replaced("t")
            assert stored_versions(spark, scratch, "t") == 2
        assert early.rows.count() == 3
    assert store.remove_replaced("t") == 1
    assert stored_versions(spark, scratch, "t") == 1
    assert read_table(spark, scratch, "t").count() == 9


def test_a_stopped_write_is_cleared_and_foreign_versions_stay(spark, scratch):
    write_table(spark.range(1), scratch, "t")
    store = TableStore(spark, scratch)
    store.write(spark.range(2), "t")
    with pytest.raises(Exception):
        store.write(spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id"), "t")
    store.remove_replaced("t")
    # The version that another writer made is not this store's to remove.
    assert stored_versions(spark, scratch, "t") == 2
    assert read_table(spark, scratch, "t").count() == 2


def test_yearly_loads_leave_one_version(spark, small, scratch):
    report = reload_by_year(spark, small, scratch).collect()
    assert {r.versions_left for r in report} == {1}
    for table in {r.table_name for r in report}:
        loads = sorted((r for r in report if r.table_name == table), key=lambda r: r.load_year)
        assert [r.reader_rows for r in loads] == [None, *(r.current_rows for r in loads[:-1])]
        assert read_table(spark, scratch, table).count() == loads[-1].current_rows
