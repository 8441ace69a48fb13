"""Churn risk: the chance that a customer places no order in the next three months.

Features describe a customer's orders up to a snapshot date: days since the
last and the first order, order count, spend, orders and spend in the last
90 days, and the mean gap between orders. Training rows come from earlier
snapshots (cutoff minus 3, 6, 9 and 12 months), each labelled by whether the
customer ordered in the three months after it, so no label looks past the
cutoff. A gradient-boosted tree model trained on them scores every current
customer who has ordered by the cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_MONTHS = 3
FEATURES = ["recency_days", "tenure_days", "orders", "spend", "recent_orders", "recent_spend", "mean_gap"]


def snapshot_features(orders: DataFrame, at: Column) -> DataFrame:
    """Per customer with an order dated on or before ``at``: the feature columns."""
    dated = orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
                         & (F.col("order_date") <= at))
    recent = F.col("order_date") > F.date_sub(at, 90)
    amount = F.coalesce(F.col("order_amount").cast("double"), F.lit(0.0))
    per = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum(amount).alias("spend"),
        F.count_if(recent).cast("double").alias("recent_orders"),
        F.sum(F.when(recent, amount).otherwise(0.0)).alias("recent_spend"))
    tenure = F.datediff(F.col("_last"), F.col("_first")).cast("double")
    return per.select(
        "customer_id",
        F.datediff(at, F.col("_last")).cast("double").alias("recency_days"),
        F.datediff(at, F.col("_first")).cast("double").alias("tenure_days"),
        "orders", "spend", "recent_orders", "recent_spend",
        (tenure / F.greatest(F.col("orders") - 1, F.lit(1.0))).alias("mean_gap"))


def churn_labels(orders: DataFrame, start: Column) -> DataFrame:
    """1.0 for customers with no order dated in (start, start + horizon], else 0.0."""
    end = F.add_months(start, HORIZON_MONTHS)
    window = F.col("order_date").isNotNull() & (F.col("order_date") > start) & (F.col("order_date") <= end)
    return orders.groupBy("customer_id").agg(
        F.when(F.count_if(window) > 0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"))


def churn_risk_scores(customers: DataFrame, orders: DataFrame, as_of: Column,
                      history: int = 4, seed: int = 5) -> DataFrame:
    """customer_id, churn_score for current customers with an order on or before the cutoff."""
    cutoff = F.add_months(as_of, -HORIZON_MONTHS)
    known = customers.select("customer_id")
    # every snapshot reads the same orders: pin them once in the shared checkpoint folder
    orders = orders.select("customer_id", "order_date", "order_amount").checkpoint(eager=True)
    training = None
    for step in range(1, history + 1):
        at = F.add_months(cutoff, -HORIZON_MONTHS * step)
        rows = (snapshot_features(orders, at).join(known, "customer_id")
                .join(churn_labels(orders, at), "customer_id"))
        training = rows if training is None else training.unionByName(rows)
    # the boosted trees pass over the training rows once per tree
    training = training.checkpoint(eager=True)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed),
    ]).fit(training)
    scoring = snapshot_features(orders, cutoff).join(known, "customer_id")
    scored = model.transform(scoring)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))
