"""Spark ML models, each trained on historical data and scored on held-out data."""
