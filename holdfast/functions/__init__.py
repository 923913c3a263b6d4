"""Row-level SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. Feature query plans contain thousands of operators;
building them as strings takes one JVM call per column instead of several per operator.
"""
