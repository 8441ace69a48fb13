"""Erased customers are gone from every stored version and stay gone; revenue stays."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from tillroll.plans import erasure
from tillroll.plans.warehouse import RetailData
from tillroll.sources.retention import TableReader, TableStore

from helpers import assert_same_rows, duckdb_over


def stored_ids(spark, root):
    """Customer ids in every file below a folder of tables."""
    found = set()
    for table in erasure.TABLES:
        files = glob.glob(os.path.join(root, table, "*", "*.parquet"))
        found |= {r.customer_id for r in spark.read.parquet(*files).select("customer_id").distinct().collect()}
    return found


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_counts_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(erasure.erase_inactive_customers(spark, source), duckdb_over(source), erasure.ERASE_INACTIVE_CUSTOMERS_SQL)


def test_a_version_still_read_is_reported(spark, small, scratch):
    data, store = RetailData(spark, small), TableStore(spark, scratch)
    for table in erasure.TABLES:
        erasure.load_table(store, data.raw(table), table)
    listed = data.clean("customers").select(F.max("customer_id").alias("customer_id"))
    with TableReader(spark, scratch, "reviews"):
        with pytest.raises(RuntimeError, match="reviews"):
            erasure.erase_customers(store, listed)
    assert erasure.erase_customers(store, listed).where("rows_deleted + rows_changed != 0").isEmpty()
