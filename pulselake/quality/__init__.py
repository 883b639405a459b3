"""Data quality audits and repairs for uploads, their delivery and the cleaned zone."""
