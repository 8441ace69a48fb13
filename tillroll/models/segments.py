"""Behavioural customer segments: k-means over log-scaled, standardised RFM values.

Spark ML's k-means (k-means|| start) gives the first assignment. It stops on
a centre-movement tolerance, so its centres are not exactly the means of its
clusters. Lloyd steps then follow until no point changes cluster: each step
computes the k cluster means (k rows to the driver, a bound set by the
parameter) and reassigns every point to its nearest mean as a JVM expression,
keeping its own cluster on ties. At that fixed point every point is at least
as close to its own cluster's mean as to any other mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_points(rfm: DataFrame) -> DataFrame:
    """Points with log-scaled features standardised to mean 0 and population std 1."""
    valid = rfm.where(F.col("recency").isNotNull() & (F.col("recency") >= 0)
                      & F.col("monetary").isNotNull() & (F.col("monetary") >= 0))
    logged = valid.select(
        "customer_id",
        F.log1p(F.col("recency").cast("double")).alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.col("monetary").cast("double")).alias("f_monetary"))
    stats = logged.agg(*[F.avg(f).alias(f"{f}_mean") for f in FEATURES],
                       *[F.stddev_pop(f).alias(f"{f}_std") for f in FEATURES]).first()

    def standard(f: str) -> Column:
        mean, std = stats[f"{f}_mean"], stats[f"{f}_std"]
        if not std:
            return F.lit(0.0)
        return (F.col(f) - F.lit(mean)) / F.lit(std)

    return logged.select("customer_id", *[standard(f).alias(f) for f in FEATURES])


def _distance(center: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, center)])


def _nearest(centers: dict[int, list[float]]) -> Column:
    """Label of the nearest centre; the current label wins ties."""
    # Structs compare by distance, then by whether the label is another one, then by label.
    choices = [F.struct(_distance(center).alias("distance"), (F.col("cluster") != label).alias("other"),
                        F.lit(label).alias("label")) for label, center in centers.items()]
    return F.array_min(F.array(*choices))["label"]


def _means(points: DataFrame) -> dict[int, list[float]]:
    rows = points.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()
    return {r["cluster"]: [r[f] for f in FEATURES] for r in rows}


def kmeans_segments(points: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster label (0 to k - 1) per point, at a Lloyd fixed point."""
    distinct = points.select(*FEATURES).distinct().count()
    if distinct == 0:
        return points.select("customer_id", F.lit(0).cast("int").alias("cluster")).limit(0)
    clusters = min(k, distinct)
    points = points.checkpoint(eager=True)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-9, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    current = model.transform(vectors).select("customer_id", *FEATURES, F.col("cluster").cast("int"))
    current = current.checkpoint(eager=True)
    while True:
        centers = _means(current)
        if len(centers) < clusters:
            current = _split_farthest(current, centers, clusters)
            continue
        moved = current.withColumn("_next", _nearest(centers).cast("int"))
        moved = moved.checkpoint(eager=True)
        if moved.where(F.col("_next") != F.col("cluster")).limit(1).count() == 0:
            break
        current = moved.select("customer_id", *FEATURES, F.col("_next").alias("cluster"))
    return current.select("customer_id", F.col("cluster").cast("int"))


def _split_farthest(current: DataFrame, centers: dict[int, list[float]], clusters: int) -> DataFrame:
    """Give the point farthest from its centre an unused label (an emptied cluster)."""
    free = min(set(range(clusters)) - set(centers))
    own = F.lit(None).cast("double")
    for label, center in centers.items():
        own = F.when(F.col("cluster") == label, _distance(center)).otherwise(own)
    far = current.withColumn("_d", own).orderBy(F.col("_d").desc(), F.col("customer_id")).limit(1)
    far_id = far.select("customer_id").first()[0]
    relabelled = current.withColumn(
        "cluster", F.when(F.col("customer_id") == far_id, F.lit(free)).otherwise(F.col("cluster")))
    return relabelled.checkpoint(eager=True)


def customer_segments_kmeans(rfm: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """customer_id, cluster for customer_rfm rows with usable recency and monetary value."""
    return kmeans_segments(rfm_points(rfm), k, seed)
