"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings (usually column names) and returns one, for use in
``selectExpr``, ``where`` or ``expr``. Strings need no SparkSession, so table definitions can be plain
constants. Nothing here depends on the session's time zone or ANSI mode.
"""
