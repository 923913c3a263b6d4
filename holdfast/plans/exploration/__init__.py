"""Churn reports and descriptive statistics."""
