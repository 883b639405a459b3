"""Scalar Spark SQL expression builders for domain logic.

Each function takes SQL expression strings and returns one, so calls can be composed in f-strings and used
in ``selectExpr``, ``where``, ``agg`` and ``spark.sql``. The expressions use only built-in functions and
do not depend on the session time zone or ANSI mode.
"""
