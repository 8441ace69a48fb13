"""Model jobs: the k-means fixed-point law, held-out sentiment accuracy, churn AUC."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tillroll.models.churn import churn_risk_scores
from tillroll.models.segments import FEATURES, kmeans_segments, rfm_points
from tillroll.models.sentiment import score_sentiment, sentiment_labels, train_sentiment
from tillroll.plans import reports
from tillroll.plans.common import as_of_date
from tillroll.plans.warehouse import RetailData


def test_kmeans_points_are_nearest_their_own_cluster_mean(spark, small):
    points = rfm_points(reports.customer_rfm(spark, small)).toPandas()
    labels = kmeans_segments(spark.createDataFrame(points), k=4).toPandas()
    merged = points.merge(labels, on="customer_id")
    assert len(merged) == len(points)
    used = merged.cluster.unique()
    assert 1 <= len(used) <= 4
    assert len(used) >= min(4, len(points[list(FEATURES)].drop_duplicates()))
    means = merged.groupby("cluster")[list(FEATURES)].mean()
    for _, row in merged.iterrows():
        dist = ((means - row[list(FEATURES)].astype(float)) ** 2).sum(axis=1)
        assert dist[row.cluster] <= dist.min() + 1e-9


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0, 0.0), ("b", 0.0, 0.0, 0.0), ("c", 1.0, 1.0, 1.0)],
                                   "customer_id string, f_recency double, f_frequency double, f_monetary double")
    labels = {r.customer_id: r.cluster for r in kmeans_segments(points, k=4).collect()}
    assert labels["a"] == labels["b"] != labels["c"]


def test_sentiment_holds_up_on_reviews_it_did_not_see(spark, data_root):
    reviews = RetailData(spark, os.path.join(data_root, "sf0.01")).current(
        "reviews", ["review_id", "rating", "review_text"])
    labelled = sentiment_labels(reviews)
    # a split by key hash stays the same however the rows are ordered
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(10))
    train, test = labelled.where(bucket < 7), labelled.where(bucket >= 7)
    model = train_sentiment(reviews.join(train.select("review_id"), "review_id", "left_semi"))
    scored = score_sentiment(model, test.select("review_id", "review_text"))
    agree = scored.join(test, "review_id").select(
        F.avg(((F.col("sentiment") == "positive").cast("double") == F.col("label")).cast("double"))).first()[0]
    assert agree >= 0.8, agree


def test_churn_scores_rank_churners_first(spark, data_root):
    d = RetailData(spark, os.path.join(data_root, "sf0.01"))
    orders = d.current("orders", ["order_id", "order_date", "customer_id", "order_amount"])
    as_of = as_of_date(orders, None)
    scores = churn_risk_scores(d.current("customers", ["customer_id"]), orders, as_of)
    cut = F.add_months(as_of, -3)
    later = (F.col("order_date") > cut) & (F.col("order_date") <= as_of)
    truth = orders.groupBy("customer_id").agg(
        F.when(F.count_if(later) > 0, 0).otherwise(1).alias("truth"))
    frame = scores.join(truth, "customer_id").toPandas()
    assert frame.churn_score.between(0, 1).all()
    ranks = frame.churn_score.rank()
    positive = frame.truth == 1
    auc = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert auc >= 0.8, pd.Series({"auc": auc})
