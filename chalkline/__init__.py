"""Chalkline: A-F school accountability ratings as Spark jobs."""

__version__ = "0.1.0"
