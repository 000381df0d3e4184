"""Reusable DataFrame operators: merges, deduplication, change logs, checks, sketches."""
