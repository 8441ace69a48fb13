"""Connected components of a graph that is given by its links, for ids of any type that can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_spread
from tillroll.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """One row (id, root) for every linked id except the smallest of its component, which is the root.

    ``links`` has two id columns in any order; links to null or to itself say
    nothing. A round first hangs each id's larger neighbours on the smallest
    id known to it, then its smaller ones, so a chain shrinks by half or more
    and a hub passes on one minimum per neighbour. Hubs are dealt to several
    tasks. Every round is cut off by a reliable checkpoint, and the last one
    changes nothing.
    """
    checkpoint_root(links.sparkSession)
    one, two = (F.col(c) for c in links.columns)
    linked = links.where(one != two).select(F.greatest(one, two).alias("id"), F.least(one, two).alias("root"))
    stars, before = linked.distinct().checkpoint(), None
    while True:
        mass = F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))
        state = tuple(stars.agg(F.count(F.lit(1)), mass).first())
        if state == before or not state[0]:
            return stars
        before = state
        lowest = stars.groupBy("id").agg(F.min("root").alias("low"))
        raised = (join_spread(stars.select(F.col("root").alias("id"), F.col("id").alias("member")), lowest, "id", "left")
                  .select(F.col("member").alias("id"), F.coalesce("low", "id").alias("root")).distinct().checkpoint())
        lowest = raised.groupBy("id").agg(F.min("root").alias("low")).checkpoint()
        lowered = (join_spread(raised, lowest, "id").where("root != low")
                   .select(F.col("root").alias("id"), F.col("low").alias("root")))
        stars = lowered.unionByName(lowest.withColumnRenamed("low", "root")).distinct().checkpoint()
