"""Cohorts and churn labels derived from billing."""
