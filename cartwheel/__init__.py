"""Retail analytics on Spark: lakehouse layers, warehouse marts, event streams,
recommendations and data-quality checks, written as DataFrame jobs."""

__version__ = "0.1.0"
