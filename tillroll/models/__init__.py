"""Spark ML models: customer segments, review sentiment, churn risk."""
