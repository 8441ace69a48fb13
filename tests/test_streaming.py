"""Streams equal the batch results whatever the file order, batch size and restarts."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from tillroll.operators.cleaning import clean_table
from tillroll.operators.current import current_table, upsert_table
from tillroll.sources.raw import read_raw
from tillroll.sources.tables import read_table

from helpers import rows_of

PARTS = 4


def land(spark, raw, landing, staging, parts):
    """Copy the chosen slices (whole extract files each) into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for part in parts:
        out = os.path.join(staging, f"slice{part}")
        (raw.where(F.pmod(F.hash("src_file"), F.lit(PARTS)) == part)
         .coalesce(1).write.mode("overwrite").parquet(out))
        for i, path in enumerate(glob.glob(os.path.join(out, "*.parquet"))):
            shutil.copy(path, os.path.join(landing, f"slice{part}-{i}.parquet"))


def test_updates_without_keys_start_an_empty_table(spark, small, scratch):
    orders = clean_table(read_raw(spark, small, "orders"), "orders")
    upsert_table(orders.withColumn("order_id", F.lit(None).cast("string")), scratch, "current_orders", "order_id")
    assert read_table(spark, scratch, "current_orders").count() == 0
    upsert_table(orders, scratch, "current_orders", "order_id")
    assert rows_of(read_table(spark, scratch, "current_orders").select(orders.columns).collect()) == rows_of(current_table(orders, "orders").collect())
