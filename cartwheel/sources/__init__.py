"""Readers of landed tables, versioned tables and incremental feeds."""
