"""Ingestion, warehousing and price analytics for a register of flat resales, on Apache Spark."""

__version__ = "0.1.0"
