"""Subscriber churn and retention analytics on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

``functions``  row-level SQL expressions
``operators``  transformations from DataFrames to DataFrames or fitted state
``sources``    readers, writers and persisted tables
``jobs``       batch jobs that read from and write to storage
``streaming``  restartable Structured Streaming jobs
``plans``      predefined queries over a directory of tables
"""

__version__ = "0.1.0"
