"""Equi-joins that stay spread over tasks when a few keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one row in HOT_SHARE, so there are fewer hot keys than that.
HOT_SHARE = 1000
SALTS = 64


def hot_keys(rows: DataFrame, key: str, share: int = HOT_SHARE) -> list:
    """The values of ``key`` on more than one in ``share`` of the rows; always fewer than ``share`` values."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    everything = rows.agg(F.count(F.lit(1))).scalar()
    return [r[0] for r in counts.where(F.col("_n") * share > everything).select(key).collect()]


def join_spread(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join ``rows`` with ``facts``, which has one row per ``key``, dealing the rows of hot keys to ``salts`` parts.

    Only the facts of hot keys are repeated, once per part, which adds at most
    HOT_SHARE * salts rows. A row's part follows from its own values, so a
    task that runs again deals it the same way. ``rows`` is read twice, once to
    count its keys: pass a pinned or stored table. ``how`` is inner or left.
    Rows without a key match nothing; a left join deals them to the parts too.
    """
    hot = hot_keys(rows, key)
    if not hot and how == "inner":
        return rows.join(facts, key, how)
    others = [F.col(c) for c in rows.columns if c != key] or [F.col(key)]
    part = F.when(F.col(key).isNull() | F.col(key).isin(hot), F.pmod(F.xxhash64(*others), F.lit(salts))).otherwise(0)
    parts = F.when(F.col(key).isin(hot), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    dealt = rows.withColumn("_part", part.cast("long"))
    return dealt.join(facts.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part")
