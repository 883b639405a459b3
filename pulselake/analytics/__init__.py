"""Reports on cleaned health readings and workout sessions.

Rows are aggregated to daily grain before any per-account window function runs, so each window partition
has one row per calendar day regardless of account size. Where individual sessions must be ordered,
``pulselake.operators.running`` splits them into range buckets.
"""
