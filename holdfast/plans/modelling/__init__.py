"""Churn model training, evaluation and scoring."""
