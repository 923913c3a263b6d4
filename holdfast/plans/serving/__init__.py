"""Scoring requests, the prediction log and traffic metrics."""
