"""Batch jobs that move data between lake zones. Each is safe to interrupt and rerun."""
