"""Batch jobs that read inputs from storage, apply operators and write the results."""
