"""Readers, writers and stored tables. Paths may be any URI accessible to Spark."""
