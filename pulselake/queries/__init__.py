"""Predefined jobs over a directory of input tables. Each takes ``(spark, data_dir)`` and returns its result.

Jobs that write data create a new lake in the cluster's shared working directory and return the result
read back from it. To maintain your own lake, pass it to the underlying functions in ``pulselake.plans`` and
``pulselake.streaming``.

``sql/NAME.sql`` is an independent DuckDB reference query for the job ``NAME``; see ``expected_sql``.
"""

import datetime as dt

# Default run date for single-day jobs.
DEFAULT_RUN_DATE = dt.date(2025, 1, 30)
