"""Distributed rank, ntile and exact percentiles equal the single-task built-ins."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_percentiles, with_ntile, with_rank


def sample_rows(n, seed, distinct=7, null_every=9):
    rnd = random.Random(seed)
    return [(f"c{i:04d}", None if i % null_every == 0 else Decimal(rnd.randrange(distinct)) / 4)
            for i in range(n)]


@pytest.mark.parametrize("n,parts,seed", [(0, 3, 1), (1, 3, 2), (7, 4, 3), (60, 5, 4), (400, 8, 5),
                                          (400, 1, 6)])
def test_rank_matches_builtin(spark, n, parts, seed):
    df = spark.createDataFrame(sample_rows(n, seed), "id string, v decimal(10,2)")
    mine = with_rank(df, F.col("v").desc_nulls_first(), "v", [F.col("id").asc()], "r", partitions=parts)
    builtin = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).cast("long"))
    assert sorted(mine.collect()) == sorted(builtin.collect())


def test_rank_with_one_value_holding_most_rows(spark):
    rows = [(f"c{i:04d}", Decimal("5.00") if i % 10 else Decimal(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, v decimal(10,2)")
    mine = with_rank(df, F.col("v").desc(), "v", [F.col("id").asc()], "r", partitions=6)
    builtin = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())).cast("long"))
    assert sorted(mine.collect()) == sorted(builtin.collect())


@pytest.mark.parametrize("n,buckets,parts", [(0, 5, 3), (3, 5, 2), (5, 5, 2), (59, 5, 4), (401, 10, 7)])
def test_ntile_matches_builtin(spark, n, buckets, parts):
    df = spark.createDataFrame(sample_rows(n, n), "id string, v decimal(10,2)")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    mine = with_ntile(df, order, buckets, "t", partitions=parts)
    builtin = df.withColumn("t", F.ntile(buckets).over(Window.orderBy(*order)))
    assert sorted(mine.collect()) == sorted(builtin.collect())


@pytest.mark.parametrize("n,parts", [(0, 2), (1, 2), (2, 3), (10, 3), (333, 6)])
def test_exact_percentiles_match_interpolated_definition(spark, n, parts):
    rnd = random.Random(n)
    values = [Decimal(rnd.randrange(1000)) / 100 for _ in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,2)")
    qs = [i / 10 for i in range(11)]
    got = {r.quantile: r.value for r in exact_percentiles(df, "v", qs, partitions=parts).collect()}
    ordered = sorted(float(v) for v in values if v is not None)
    for q in qs:
        if not ordered:
            assert got[q] is None
            continue
        h = (len(ordered) - 1) * Decimal(str(q)) + 1
        lo = int(h)
        hi = min(lo + 1, len(ordered))
        want = ordered[lo - 1] + float(h - lo) * (ordered[hi - 1] - ordered[lo - 1])
        assert got[q] == pytest.approx(want)


def test_rank_windows_run_per_range_partition(spark, capsys):
    df = spark.createDataFrame(sample_rows(100, 9), "id string, v decimal(10,2)")
    with_rank(df, F.col("v").desc(), "v", [F.col("id").asc()], "r").explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(_range_part" in plan
    assert "BroadcastExchange" in plan
