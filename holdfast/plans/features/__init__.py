"""Subscriber feature engineering, validation and preprocessing."""
