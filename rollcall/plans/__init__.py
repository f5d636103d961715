"""Batch jobs over the stored tables, grouped by subject."""
