"""Predefined queries, grouped by topic. Each takes a SparkSession and a table directory and returns a DataFrame.

Queries run as of the default snapshot, and anything a job writes goes to a scratch directory
that lasts until the application ends. To persist outputs, call ``holdfast.jobs`` and
``holdfast.streaming`` with your own paths.
"""
