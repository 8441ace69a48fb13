"""Global ordering without a single-partition window.

``F.rank().over(Window.orderBy(x))`` and ``F.ntile`` without ``partitionBy``
move every row to one task, and an exact median merges every distinct value
in one buffer. Here the rows are range-partitioned on a total order instead.
The partitioning is then pinned with a reliable ``checkpoint()``: range
bounds come from sampling, so recomputing the shuffle after a lost executor
could draw other bounds, and the per-partition counts would no longer match
the rows. Each partition numbers its own rows with a partitioned window. A
summary with one row per range partition (its size is bounded by the
partition count, never by the data) gives every partition its offset and is
broadcast back. Ties for ``rank`` may span partitions; the summary carries the
start of a tie group into the partitions it continues into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

PART = "_range_part"


def pin_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order`` and checkpoint it with its partition id.

    Without an explicit ``partitions`` the range count follows
    ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring ranges to its advisory partition size; merged partitions are
    still contiguous and in order, which is all the offsets need.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def _offsets(summary: DataFrame) -> DataFrame:
    """Add ``_offset`` (rows in earlier partitions) and ``_total`` to a per-partition summary."""
    ordered = Window.orderBy(PART)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (summary
            .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_total", F.sum("_n").over(Window.partitionBy())))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order).

    ``total`` names an optional column holding the row count of ``df``.
    """
    pinned = pin_ranges(df, order, partitions)
    summary = _offsets(pinned.groupBy(PART).agg(F.count(F.lit(1)).alias("_n")))
    local = F.row_number().over(Window.partitionBy(PART).orderBy(*order))
    numbered = pinned.withColumn("_local", local).join(F.broadcast(summary), PART)
    out = numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop(PART, "_local", "_n", "_offset", "_total")


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) of a 1-based position among ``total`` rows.

    Buckets differ in size by at most one row, the larger ones first: with
    b = total div buckets and m = total mod buckets, the first m buckets hold
    b + 1 rows.
    """
    b = F.floor(total / F.lit(buckets))
    m = total - b * F.lit(buckets)
    big = m * (b + 1)
    head = F.floor((position - 1) / (b + 1)) + 1
    tail = m + F.floor((position - 1 - big) / F.greatest(b, F.lit(1))) + 1
    return F.when(position <= big, head).otherwise(tail).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add NTILE(buckets) over a total ``order`` of all rows of ``df``."""
    positioned = with_position(df, order, "_position", partitions, total="_count")
    return (positioned
            .withColumn(name, ntile_from_position(F.col("_position"), F.col("_count"), buckets))
            .drop("_position", "_count"))


def ntile_by_cuts(df: DataFrame, key: Column, buckets: int) -> Column:
    """NTILE(buckets) by ascending ``key``, a struct that differs between rows, as a column for the rows of ``df``.

    Only the keys are put in order; the first key of each further bucket (at
    most ``buckets`` - 1 of them) then places every row by comparison. ``df``
    is read twice, so pass it pinned.
    """
    placed = with_position(df.select(key.alias("_key")), [F.col("_key").asc()], "_position", total="_count")
    bucket, previous = (ntile_from_position(F.col("_position") - back, F.col("_count"), buckets) for back in (0, 1))
    cuts = (placed.where((F.col("_position") > 1) & (bucket > previous))
            .agg(F.collect_list("_key").alias("cuts")).scalar())
    reached = [F.coalesce((F.get(cuts, F.lit(at)) <= key).cast("int"), F.lit(0)) for at in range(buckets - 1)]
    return sum(reached, F.lit(1))


def with_rank(df: DataFrame, value: Column, value_name: str, tiebreak: Sequence[Column],
              name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add RANK() by the sort expression ``value`` (on column ``value_name``).

    Rows with equal values share the rank and leave a gap after them. The
    ``tiebreak`` columns make the order total so that range partitions stay
    balanced even when one value is held by a large share of the rows.
    """
    order = [value, *tiebreak]
    pinned = pin_ranges(df, order, partitions)
    v = F.col(value_name)
    local = (pinned
             .withColumn("_pos", F.row_number().over(Window.partitionBy(PART).orderBy(*order)))
             .withColumn("_lrank", F.rank().over(Window.partitionBy(PART).orderBy(value))))
    summary = local.groupBy(PART).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(v, F.col("_pos")).alias("_first"),
        F.max_by(v, F.col("_pos")).alias("_last"),
        F.max_by(F.col("_lrank"), F.col("_pos")).alias("_last_start"))
    ordered = Window.orderBy(PART)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    summary = _offsets(summary)
    continues = (F.lag(PART).over(ordered).isNotNull()
                 & F.col("_first").eqNullSafe(F.lag("_last").over(ordered)))
    whole_group = F.col("_first").eqNullSafe(F.col("_last"))
    own_start = F.when(~(F.col("_cont") & whole_group), F.col("_offset") + F.col("_last_start"))
    summary = (summary
               .withColumn("_cont", continues)
               .withColumn("_own", own_start)
               .withColumn("_group", F.last("_own", ignorenulls=True).over(upto))
               .withColumn("_carry", F.lag("_group").over(ordered))
               .select(PART, "_offset", "_first", "_cont", "_carry"))
    joined = local.join(F.broadcast(summary), PART)
    carried = F.col("_cont") & v.eqNullSafe(F.col("_first"))
    rank = F.when(carried, F.col("_carry")).otherwise(F.col("_offset") + F.col("_lrank"))
    return (joined.withColumn(name, rank.cast("long"))
            .drop(PART, "_pos", "_lrank", "_offset", "_first", "_cont", "_carry"))


def exact_percentiles(values: DataFrame, column: str, quantiles: Sequence[float],
                      partitions: int | None = None) -> DataFrame:
    """Exact interpolated percentiles of the non-null ``column`` of ``values``.

    With n sorted values and h = (n - 1) q + 1 the percentile is
    v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]). Values are first
    reduced to (value, count) pairs with a map-side aggregate, so a value held
    by many rows costs one row; the cumulative counts are then formed over
    range partitions. Returns one row per quantile: ``quantile``, ``value``
    (double; null when there are no values).
    """
    spark = values.sparkSession
    v = F.col(column)
    counts = values.where(v.isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    pinned = pin_ranges(counts, [v.asc()], partitions)
    running = F.sum("_c").over(Window.partitionBy(PART).orderBy(v.asc())
                               .rowsBetween(Window.unboundedPreceding, 0))
    local = pinned.withColumn("_cum", running)
    summary = _offsets(pinned.groupBy(PART).agg(F.sum("_c").alias("_n")))
    spans = (local.join(F.broadcast(summary), PART)
             .select(v.cast("double").alias("_v"),
                     (F.col("_offset") + F.col("_cum") - F.col("_c")).alias("_start"),
                     (F.col("_offset") + F.col("_cum")).alias("_end")))
    total = summary.agg(F.sum("_n")).scalar()
    # h is formed in exact decimals: (n - 1) * 0.3 in doubles can land just below a whole number
    rows = [(float(q), str(q)) for q in quantiles]
    targets = (spark.createDataFrame(rows, "quantile double, _q string")
               .withColumn("_h", (total - 1) * F.col("_q").cast("decimal(20,10)") + 1)
               .withColumn("_lo", F.floor("_h"))
               .withColumn("_hi", F.least(F.col("_lo") + 1, total))
               .withColumn("_frac", F.col("_h") - F.col("_lo")))
    want = targets.select("quantile", F.explode(F.array("_lo", "_hi")).alias("_k")).distinct()
    found = (F.broadcast(want)
             .join(spans, (F.col("_start") < F.col("_k")) & (F.col("_k") <= F.col("_end")))
             .select("quantile", "_k", "_v"))
    lo = found.select("quantile", F.col("_k").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = found.select("quantile", F.col("_k").alias("_hi"), F.col("_v").alias("_vhi"))
    result = (targets.join(lo, ["quantile", "_lo"], "left").join(hi, ["quantile", "_hi"], "left")
              .select("quantile",
                      (F.col("_vlo") + F.col("_frac").cast("double")
                       * (F.col("_vhi") - F.col("_vlo"))).alias("value")))
    return result
