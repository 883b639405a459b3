"""Structured Streaming jobs. Each takes a streaming DataFrame and returns the running query.

All jobs resume from their checkpoint without losing or duplicating rows, and none drops late
records. That rules out watermarks, so job state is kept in one of two places:

* in Spark's state store, when there is one entry per account;
* in Parquet partitioned by day, when there is one entry per reading, workout or event. A micro-batch then
  scans only the day partitions, and the range of IDs or times, that it affects.

Outputs are append-only: a batch appends its partial aggregates, or a new revision of the rows that it changes.
"""
