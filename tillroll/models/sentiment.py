"""Review sentiment scored by a model trained on the reviews' own star ratings.

Labels: ratings 4 to 5 are positive, 1 to 2 negative; other ratings (3,
out-of-range values, missing) give no label but are still scored. The model
is a Spark ML pipeline: a Unicode-aware tokenizer (letters and digits in any
script, lower-cased), word pairs, hashed term frequencies with IDF weights
and a logistic regression. Every review with text is scored, whole, however
long or multilingual; hashing keeps the feature space fixed as vocabulary grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18


def sentiment_labels(reviews: DataFrame) -> DataFrame:
    """Reviews with text and a usable rating, labelled 1.0 (positive) or 0.0 (negative)."""
    r = F.col("rating")
    label = F.when((r >= 4) & (r <= 5), F.lit(1.0)).when((r >= 1) & (r <= 2), F.lit(0.0))
    return (reviews.where(F.col("review_text") != "")
            .select("review_id", "review_text", label.alias("label"))
            .where(F.col("label").isNotNull()))


def sentiment_pipeline(seed: int = 11) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << FEATURE_BITS),
        IDF(inputCol="_tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def train_sentiment(reviews: DataFrame, seed: int = 11) -> PipelineModel:
    return sentiment_pipeline(seed).fit(sentiment_labels(reviews))


def score_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id, positive_score (probability of positive), sentiment, for reviews with text."""
    texts = reviews.where(F.col("review_text") != "").select("review_id", "review_text")
    scored = model.transform(texts)
    score = vector_to_array("probability")[1]
    return scored.select(
        "review_id", score.alias("positive_score"),
        F.when(score >= 0.5, F.lit("positive")).otherwise(F.lit("negative")).alias("sentiment"))


def review_sentiment(reviews: DataFrame) -> DataFrame:
    """Train on the labelled reviews, then score every review with text."""
    return score_sentiment(train_sentiment(reviews), reviews)
